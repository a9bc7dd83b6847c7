"""Match texts against a phrase dictionary of any size using an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame

_HASH_LENGTH = 64


def text_key(text: Column | str) -> Column:
    """Return a compact join key: the text itself if shorter than a SHA-256 hex digest, otherwise its digest."""
    return F.coalesce(
        F.when(F.octet_length(text) >= _HASH_LENGTH, F.sha2(text, 256)), text
    )


def find_phrases(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per occurrence of a dictionary entry in a text, with token offsets ``start`` and ``end`` (exclusive).

    Both inputs must be tokenized into ``pieces``. Texts are identified by ``text_key`` to keep long strings
    out of candidate rows, and n-grams are generated only for phrase lengths present in the dictionary.
    """
    phrases = MaterializedFrame(dictionary, lengths=F.collect_set(F.size("pieces")))
    ngrams = (
        texts.withColumn(
            "length",
            F.explode(F.lit(sorted(phrases.figures["lengths"])).cast("array<int>")),
        )
        .filter(F.col("length") <= F.size("pieces"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("pieces") - F.col("length")))
        )
        .select(
            "text_key",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            F.slice("pieces", F.col("start") + 1, F.col("length")).alias("pieces"),
        )
    )
    return lookup_join(ngrams, phrases.rows, ["pieces"]).drop("pieces")
