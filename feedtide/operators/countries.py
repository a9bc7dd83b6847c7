"""Assign exactly one country to each post based on its author's free-text location."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.batches import Place, find_best_places
from feedtide.functions.evaluation import evaluate_once
from feedtide.functions.text import normalize_place
from feedtide.operators.phrases import text_key
from feedtide.operators.places import (
    entry_priority_order,
    normalize_entries,
    resolve_places,
)
from feedtide.operators.sizes import collect_if_small
from feedtide.operators.skew import lookup_join

UNKNOWN = "Unknown"
TRACKED_COUNTRY = "Ukraine"


class CountryTagger:
    """Apply the matching rules of ``feedtide.operators.places`` using one of two equivalent strategies.

    A gazetteer within the size limit is broadcast as an index and rows are tagged map-side. This is
    stateless and avoids shuffles and hot keys, so it also supports streaming. A larger gazetteer is
    joined with the distinct locations, which is batch-only.
    """

    def __init__(self, gazetteer: DataFrame, max_broadcast_names: int | None = None):
        self.gazetteer = gazetteer
        self._find_place = _broadcast_lookup(gazetteer, max_broadcast_names)

    @property
    def tags_streams(self) -> bool:
        """Whether ``tag`` supports streaming DataFrames."""
        return self._find_place is not None

    def tag(self, df: DataFrame, location_col: str = "location") -> DataFrame:
        """Add a non-null ``country`` and its match ``basis``: ``named``, ``implied`` or ``none``."""
        if self._find_place:
            resolved = df.withColumn(
                "_place", evaluate_once(self._find_place(normalize_place(location_col)))
            )
        else:
            locations = df.select(F.col(location_col).alias("location")).distinct()
            places = resolve_places(locations, self.gazetteer).select(
                F.col("text_key").alias("_key"),
                F.struct("country", "named").alias("_place"),
            )
            resolved = lookup_join(
                df.withColumn("_key", text_key(location_col)), places, ["_key"], "left"
            )
        is_named = F.col("_place.named")
        tag_columns = {
            "country": F.coalesce("_place.country", F.lit(UNKNOWN)),
            "basis": F.when(is_named, "named")
            .when(~is_named, "implied")
            .otherwise("none"),
        }
        return resolved.withColumns(tag_columns).drop("_place", "_key")


def _broadcast_lookup(
    gazetteer: DataFrame, max_names: int
) -> Callable[[Column], Column] | None:
    """Build a UDF that maps normalized text to a place, or return None if the gazetteer exceeds the limit."""
    entries = collect_if_small(
        normalize_entries(gazetteer).select("place_name", *entry_priority_order()),
        max_names,
    )
    if entries is None:
        return None

    places_by_name: dict[str, Place] = {}
    max_words_by_first_word: dict[str, int] = {}
    for name, implied, *_, country in sorted(entries):
        places_by_name.setdefault(name, (country, not implied))
        words = name.split(" ")
        max_words_by_first_word[words[0]] = max(
            len(words), max_words_by_first_word.get(words[0], 0)
        )
    broadcast_index = gazetteer.sparkSession.sparkContext.broadcast(
        (places_by_name, max_words_by_first_word)
    )

    def find_place(texts: pa.Array) -> pa.Array:
        return find_best_places(texts, *broadcast_index.value)

    return F.arrow_udf(find_place, "country string, named boolean")
