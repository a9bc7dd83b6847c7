"""A positional inverted index over a corpus, built and searched using only built-in Spark functions.

The index is a Parquet table with one posting per word occurrence. It is partitioned by document: each task
indexes an equal share of the documents into a segment sorted by term. This avoids shuffling postings and
spreads even the most frequent word's postings across all segments. The index can be reused across searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.corpus import LookupTable, row_key, sanitize_utf8
from feedtide.storage.scratch import MaterializedFrame

# List separators individually so the JVM matches them with one table lookup. Ranges would each need a separate check.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_DOCUMENT_TYPE = "struct<doc_id: long, row_key: string, n_words: long>"
# Only a document's first posting stores its metadata. A document with no words gets one posting with a null term.
_POSTINGS_SCHEMA = (
    f"term_id long, term string, serial long, position int, document {_DOCUMENT_TYPE}"
)
# Sorted terms compress well without dictionary encoding, which would keep the dictionary in memory.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}
# Join on position buckets of this size so that a word repeated throughout a long text does not become a hot key.
_POSITION_BUCKET_SIZE = 64


def extract_words(text: Column) -> Column:
    """Extract words, defined as runs of digits, ASCII letters and non-ASCII characters."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Normalize a word to its index term by lowercasing ASCII letters only."""
    ascii_lower = F.translate(
        word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        ascii_lower
    )


class InvertedIndex:
    """An index stored in a folder. ``serial`` is a surrogate key, since document ids may be duplicated or null."""

    def __init__(self, spark: SparkSession, folder: str):
        self._postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(folder)

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> InvertedIndex:
        """Index every word in the ``(doc_id, text)`` rows and write the index to a new folder."""
        doc_metadata = F.struct("doc_id", "row_key", F.size("words")).cast(
            _DOCUMENT_TYPE
        )
        postings = (
            documents.select("doc_id", row_key(documents).alias("row_key"), "text")
            # Postings are about 20x the size of their text, so a full input split would produce too many to sort.
            .hint("rebalance", "row_key")
            .select("doc_id", "row_key", extract_words(sanitize_utf8()).alias("words"))
            .select(
                F.monotonically_increasing_id().alias("serial"),
                doc_metadata.alias("document"),
                "words",
            )
            .select(
                "serial",
                "document",
                F.posexplode_outer("words").alias("position", "word"),
            )
            .withColumn("term", term_of(F.col("word")))
            .select(
                F.when(F.col("term").isNotNull(), F.xxhash64("term")).alias("term_id"),
                "term",
                "serial",
                "position",
                F.when(F.zeroifnull("position") == 0, F.col("document")).alias(
                    "document"
                ),
            )
        )
        postings.sortWithinPartitions("term_id").write.options(**_FILE_OPTIONS).parquet(
            folder
        )
        return cls(documents.sparkSession, folder)

    @property
    def documents(self) -> DataFrame:
        """Each document's ``serial``, ``doc_id``, ``row_key`` and ``n_words``."""
        return self._postings.filter(F.col("document.n_words").isNotNull()).select(
            "serial", "document.*"
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return ``(serial, phrase_id, start, length, drift)`` for each match of the ``(phrase_id, terms)`` rows.

        ``start`` is a word position derived from the phrase's rarest term. Every other term must be within
        ``slack`` words of its expected position. ``drift`` is the largest such distance, or 0 for an exact match.

        The posting lists of the two rarest terms are intersected first. The remaining lists are then read only
        for the candidate position buckets, where terms are compared as strings.
        """
        plans = self._plans(phrases)
        postings = self._postings.select("term_id", "serial", "position")
        rarest = F.col("terms")[0]
        second_rarest = F.coalesce(F.get("terms", 1), F.col("terms")[0])
        anchor_terms = LookupTable(
            plans.rows.select(
                "phrase_id",
                rarest["term_id"].alias("term_id"),
                rarest["offset"].alias("first_offset"),
                second_rarest["term_id"].alias("second_id"),
                second_rarest["offset"].alias("offset"),
            )
        )
        second_terms = LookupTable(
            anchor_terms.rows.select(F.col("second_id").alias("term_id")).distinct()
        )
        start = F.col("position") - F.col("first_offset")
        anchors = anchor_terms.pick(postings, ["term_id"]).select(
            "serial",
            "phrase_id",
            start.alias("start"),
            F.col("second_id").alias("term_id"),
            "offset",
        )
        match_keys = ["serial", "phrase_id", "start"]
        pair_matches = _join_nearby_postings(
            anchors,
            second_terms.pick(postings, ["term_id"], "left_semi"),
            "term_id",
            slack,
        )
        candidates = MaterializedFrame(pair_matches.select(*match_keys).distinct())

        expected = plans.join(candidates.rows, ["phrase_id"]).select(
            *match_keys, "length", F.inline("terms")
        )
        candidate_buckets = LookupTable(
            _explode_position_buckets(expected, slack)
            .select("serial", "stretch")
            .distinct()
        )
        term_postings = self._postings.select(
            "term",
            "serial",
            "position",
            _position_bucket(F.col("position")).alias("stretch"),
        )
        nearby_postings = candidate_buckets.pick(
            term_postings, ["serial", "stretch"], "left_semi"
        )
        return (
            _join_nearby_postings(expected, nearby_postings, "term", slack)
            .groupBy(*match_keys, "length", "offset")
            .agg(F.min("drift").alias("drift"))
            .groupBy(*match_keys, "length")
            .agg(F.max("drift").alias("drift"), F.count("*").alias("found"))
            .filter(F.col("found") == F.col("length"))
            .drop("found")
        )

    def _plans(self, phrases: DataFrame) -> LookupTable:
        """Return the phrases whose terms are all in the index, with ``terms`` sorted by ascending frequency."""
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        phrase_terms = phrases.select(
            "phrase_id", F.size("terms").alias("length"), exploded_terms
        )
        phrase_terms = phrase_terms.withColumn("term_id", F.xxhash64("term"))
        vocabulary = LookupTable(phrase_terms.select("term_id").distinct())
        term_counts = LookupTable(vocabulary.counts_in(self._postings, "term_id")).join(
            phrase_terms, ["term_id"]
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term_id", "term"))
        )
        plans = term_counts.groupBy("phrase_id", "length").agg(
            rarest_first.alias("terms")
        )
        return LookupTable(plans.filter(F.size("terms") == F.col("length")))


def _position_bucket(position: Column) -> Column:
    return F.floor(position / _POSITION_BUCKET_SIZE)


def _explode_position_buckets(expected: DataFrame, slack: int) -> DataFrame:
    """Explode each expected term into one row per position bucket (``stretch``) it could fall in."""
    position = F.col("start") + F.col("offset")
    return expected.withColumn(
        "stretch",
        F.explode(
            F.sequence(
                _position_bucket(position - slack), _position_bucket(position + slack)
            )
        ),
    )


def _join_nearby_postings(
    expected: DataFrame, postings: DataFrame, term_col: str, slack: int
) -> DataFrame:
    """Join each term to postings within ``slack`` words of its expected position, adding the distance as ``drift``."""
    bucketed_postings = postings.withColumn(
        "stretch", _position_bucket(F.col("position"))
    )
    return (
        _explode_position_buckets(expected, slack)
        .join(bucketed_postings, ["serial", "stretch", term_col])
        .withColumn(
            "drift", F.abs(F.col("position") - F.col("start") - F.col("offset"))
        )
        .filter(F.col("drift") <= slack)
    )
