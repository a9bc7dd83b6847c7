"""Gazetteer maintenance: coverage gaps, ambiguous matches and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_place
from feedtide.operators.countries import CountryTagger
from feedtide.operators.phrases import text_key
from feedtide.operators.places import normalize_entries, resolve_places
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame, materialize

_ENTRY_KEY = ["name", "kind", "country"]
# Single-character wildcard. It never occurs in normalized text.
_WILDCARD = "*"


def find_unresolved_locations(posts: DataFrame, tagger: CountryTagger) -> DataFrame:
    """Return unmatched normalized locations with their post count, author count and share of all unmatched posts."""
    unmatched = MaterializedFrame(
        _filter_unmatched(posts.select("location", "author_id"), tagger)
        .groupBy("location", "author_id")
        .count()
        .groupBy(normalize_place("location").alias("normalized"))
        .agg(
            F.sum("count").alias("num"),
            F.count_distinct("author_id").alias("authors"),
            F.min("location").alias("example"),
        ),
        posts=F.sum("num"),
    )
    return unmatched.rows.filter(F.col("normalized") != "").withColumn(
        "share", F.col("num") / unmatched.figures["posts"]
    )


def find_ambiguous_locations(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return locations that match multiple countries, with the selected country and post count."""
    location_counts = materialize(
        posts.groupBy("location").agg(F.count("*").alias("num"))
    )
    ambiguous = resolve_places(location_counts, gazetteer).filter(
        F.size("candidates") > 1
    )
    keyed_counts = location_counts.withColumn("text_key", text_key("location"))
    return keyed_counts.join(ambiguous, "text_key").select(
        "location", "country", "candidates", "num"
    )


def find_misspelled_locations(
    posts: DataFrame, tagger: CountryTagger, min_length: int = 5
) -> DataFrame:
    """Return unmatched locations at edit distance 1 from a place name, with each country for that name."""
    unmatched = (
        _filter_unmatched(posts.groupBy("location").count(), tagger)
        .groupBy(normalize_place("location").alias("normalized"))
        .agg(F.sum("count").alias("num"))
    )
    place_names = (
        normalize_entries(tagger.gazetteer).select("place_name", "country").distinct()
    )
    return join_one_edit_apart(unmatched, place_names, min_length).select(
        "normalized", "place_name", "country", "num"
    )


def _filter_unmatched(df: DataFrame, tagger: CountryTagger) -> DataFrame:
    return tagger.tag(df).filter(F.col("basis") == "none")


def join_one_edit_apart(
    texts: DataFrame, place_names: DataFrame, min_length: int
) -> DataFrame:
    """Join each ``normalized`` text to every ``place_name`` one insertion, deletion or substitution away.

    Both sides are exploded into patterns with one wildcard inserted or substituted for a character. Two
    different strings share a pattern only at edit distance 1, so the join yields no false candidates.
    """
    eligible_names = MaterializedFrame(
        place_names.filter(F.length("place_name") >= min_length),
        longest=F.zeroifnull(F.max(F.length("place_name"))),
    )
    eligible_texts = texts.filter(
        F.length("normalized").between(
            min_length, eligible_names.figures["longest"] + 1
        )
    )
    return (
        lookup_join(
            _explode_wildcard_patterns(eligible_texts, "normalized"),
            _explode_wildcard_patterns(eligible_names.rows, "place_name"),
            ["pattern"],
        )
        .filter(F.col("normalized") != F.col("place_name"))
        .drop("pattern")
        .distinct()
    )


def _explode_wildcard_patterns(df: DataFrame, text_col: str) -> DataFrame:
    # Even slots insert the wildcard; odd slots replace a character with it.
    slot = F.col("slot")
    prefix = F.left(text_col, (slot / 2).cast("int"))
    suffix = F.substr(text_col, ((slot + 3) / 2).cast("int"))
    return (
        df.withColumn("slot", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col))))
        .withColumn("pattern", F.concat(prefix, F.lit(_WILDCARD), suffix))
        .drop("slot")
    )


def merge_changes(gazetteer: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per gazetteer key: a delete, or an upsert that replaces all its rows with one."""
    latest_changes = changes.groupBy(*_ENTRY_KEY).agg(
        F.max_by(F.col("change_type") == "delete", "change_id").alias("deleted"),
        F.max_by("priority", "change_id").alias("priority"),
    )
    unchanged = gazetteer.join(latest_changes, _ENTRY_KEY, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~F.col("deleted")).drop("deleted")
    )


def rule_accuracy(labels: DataFrame, tagger: CountryTagger) -> DataFrame:
    """Compute the tagger's precision and recall per country on hand-labelled ``location_text``."""
    labelled = labels.filter(F.col("country").isNotNull()).select(
        "location_text", F.col("country").alias("labelled")
    )
    confusion_counts = (
        tagger.tag(labelled, "location_text")
        .groupBy("labelled", F.col("country").alias("predicted"))
        .count()
        .withColumn("agrees", F.col("labelled") == F.col("predicted"))
        .unpivot(["count", "agrees"], ["labelled", "predicted"], "role", "country")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_label = F.col("role") == "labelled"
    return (
        confusion_counts.groupBy("country")
        .agg(
            count_where(is_label).alias("labelled"),
            count_where(~is_label).alias("predicted"),
            count_where(is_label & F.col("agrees")).alias("correct"),
        )
        .withColumns(
            {
                "precision_rate": F.try_divide("correct", "predicted"),
                "recall_rate": F.try_divide("correct", "labelled"),
            }
        )
    )
