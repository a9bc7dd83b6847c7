"""Match places in free text against a gazetteer of any size using joins.

Matching rules: a name matches wherever its words occur consecutively, and matches contained in a longer
match are discarded. An explicitly named country takes precedence over a city or region, then the earliest
match wins. Entries with the same name are ranked by priority descending, then country ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_place, tokenize_place
from feedtide.operators.phrases import find_phrases, text_key


def normalize_entries(gazetteer: DataFrame) -> DataFrame:
    """Add the normalized name as ``place_name`` and drop entries whose name contains no words."""
    return gazetteer.withColumn("place_name", normalize_place("name")).filter(
        F.col("place_name") != ""
    )


def entry_priority_order() -> list[Column]:
    """Return ascending sort keys that put the preferred entry first among entries with the same name."""
    return [
        (F.col("kind") != "country").alias("implied"),
        F.col("priority").isNull().alias("unranked"),
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        F.bitwise_not(F.zeroifnull("priority")).alias("rank"),
        F.col("country"),
    ]


def place_names(gazetteer: DataFrame) -> DataFrame:
    """Return, per ``place_name``, the preferred ``country``, whether it is explicitly ``named``, and all ``countries``."""
    return (
        normalize_entries(gazetteer)
        .groupBy("place_name")
        .agg(
            F.min(F.struct(*entry_priority_order())).alias("best"),
            F.collect_set("country").alias("countries"),
        )
        .select(
            "place_name",
            "best.country",
            (~F.col("best.implied")).alias("named"),
            "countries",
        )
    )


def resolve_places(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each distinct ``location``, returning one row per matched location, keyed by ``text_key``.

    Each row contains the selected ``country``, whether it is explicitly ``named``, and ``candidates``,
    the sorted countries of all matches.
    """
    matches = find_phrases(
        locations.select(
            text_key("location").alias("text_key"),
            tokenize_place("location").alias("pieces"),
        ),
        place_names(gazetteer)
        .withColumn("pieces", F.split("place_name", " "))
        .drop("place_name"),
    )
    preceding_matches = (
        Window.partitionBy("text_key")
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    match_sort_key = F.struct((~F.col("named")).alias("implied"), "start", "country")
    return (
        matches.withColumn(
            "covered", F.zeroifnull(F.max("end").over(preceding_matches))
        )
        .filter(F.col("end") > F.col("covered"))
        .groupBy("text_key")
        .agg(
            F.min(match_sort_key).alias("best"),
            F.flatten(F.collect_set("countries")).alias("candidates"),
        )
        .select(
            "text_key",
            "best.country",
            (~F.col("best.implied")).alias("named"),
            F.sort_array(F.array_distinct("candidates")).alias("candidates"),
        )
    )
