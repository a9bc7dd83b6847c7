"""A location-to-country model that learns from manual labels when to override the gazetteer rule.

Four signals can suggest a different country from the rule: labels for the same text, labels for one
of its words, a place name at edit distance one, and a country name with a suffix. Training measures
how often each suggestion type is correct where the rule is wrong, and vice versa, using
leave-one-out evaluation. Only types that clearly outperform the rule are applied, so with few labels
the model falls back to the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_place
from feedtide.operators.countries import CountryTagger
from feedtide.operators.locations import join_one_edit_apart
from feedtide.operators.places import place_names
from feedtide.operators.skew import lookup_join
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import materialize

_MIN_TYPO_LENGTH = 4
_MIN_STEM_LENGTH = 4
_MAX_SUFFIX_LENGTH = 4
# Vote counts are capped at this value when determining a suggestion's strength.
_SUFFICIENT_VOTES = 4
_MIN_MAJORITY_SHARE = 0.8

_CASE_COLUMNS = ["normalized", "label", "rule_country", "basis", "examples"]
_SUGGESTION_TYPE_COLUMNS = ["basis", "signal", "strength"]
_SCHEMAS = {
    "names": "place_name string, country string, named boolean",
    "votes": "signal string, cue string, country string, votes bigint, all_votes bigint",
    "gains": "basis string, signal string, strength string, gain double",
}


class CountryModel:
    """A model persisted as three Parquet tables in a folder. No model data is held in memory."""

    def __init__(self, folder: SharedPath, tagger: CountryTagger):
        self._folder = folder
        self._tagger = tagger

    def train(self, labels: DataFrame) -> None:
        """Train on ``location_text`` and ``country``, and save the model. Labels may be noisy or conflicting."""
        cases = self._cases(
            labels.filter(F.col("country").isNotNull()), F.col("country")
        )
        self._save("names", place_names(self._tagger.gazetteer).drop("countries"))
        self._save(
            "votes",
            _explode_cues(cases)
            .groupBy("signal", "cue", F.col("label").alias("country"))
            .agg(F.sum("examples").alias("votes"))
            .withColumn(
                "all_votes", F.sum("votes").over(Window.partitionBy("signal", "cue"))
            )
            .filter(2 * F.col("votes") >= F.col("all_votes")),
        )
        wins = F.sum(
            F.when(F.col("label") == F.col("country"), F.col("examples")).otherwise(0)
        )
        losses = F.sum(
            F.when(
                F.col("label") == F.col("rule_country"), F.col("examples")
            ).otherwise(0)
        )
        # Net improvement over the rule per suggestion, minus a margin for sampling noise.
        gain = (wins - losses - F.sqrt(wins + losses)) / F.sum("examples")
        self._save(
            "gains",
            self._suggestions(cases)
            .groupBy(*_SUGGESTION_TYPE_COLUMNS)
            .agg(gain.alias("gain"))
            .filter("gain > 0"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and the rule-based baseline ``rule_country``, using only ``location_text``."""
        cases = self._cases(df, F.lit(None).cast("string"))
        overrides = self._suggestions(cases).join(
            self._load("gains"), _SUGGESTION_TYPE_COLUMNS
        )
        baseline = cases.withColumns(
            {"country": F.col("rule_country"), "gain": F.lit(0.0)}
        )
        best_country = F.max(F.struct("gain", "evidence", "country"))["country"]
        predictions = (
            overrides.unionByName(baseline, allowMissingColumns=True)
            .groupBy("normalized", "rule_country")
            .agg(best_country.alias("predicted"))
        )
        normalized_df = df.withColumn("normalized", normalize_place("location_text"))
        return lookup_join(
            normalized_df, materialize(predictions), ["normalized"]
        ).drop("normalized")

    def _cases(self, df: DataFrame, label: Column) -> DataFrame:
        """Return distinct (normalized text, label) pairs with their ``examples`` count and the rule's prediction."""
        example_counts = df.groupBy(
            normalize_place("location_text").alias("normalized"), label.alias("label")
        ).agg(F.count("*").alias("examples"))
        return materialize(
            self._tagger.tag(example_counts, "normalized").withColumnRenamed(
                "country", "rule_country"
            )
        )

    def _suggestions(self, cases: DataFrame) -> DataFrame:
        """Return each case's suggested countries that differ from the rule's, with ``signal`` and ``strength``."""
        names = self._load("names")
        suggestions = (
            _suggest_by_majority_vote(cases, self._load("votes"))
            .union(_suggest_by_typo(cases, names))
            .union(_suggest_by_stem(cases, names))
        )
        return suggestions.filter(F.col("country") != F.col("rule_country"))

    def _save(self, table: str, df: DataFrame) -> None:
        df.write.parquet(str(self._folder / table))

    def _load(self, table: str) -> DataFrame:
        return self._folder.spark.read.schema(_SCHEMAS[table]).parquet(
            str(self._folder / table)
        )


def accuracy_metrics() -> dict[str, Column]:
    """Return aggregate expressions for model and rule accuracy over labelled predictions."""
    prediction_columns = {
        "model_accuracy": "predicted",
        "rule_accuracy": "rule_country",
    }
    return {
        name: F.avg((F.col(column) == F.col("country")).cast("int"))
        for name, column in prediction_columns.items()
    }


def _build_suggestions(
    df: DataFrame, signal: Column, strength: Column, evidence: Column
) -> DataFrame:
    """Project rows to the suggestion schema. ``evidence`` breaks ties between suggestions of the same type."""
    signal_columns = {
        "signal": signal,
        "strength": strength.cast("string"),
        "evidence": evidence.cast("long"),
    }
    return df.withColumns(signal_columns).select(
        *_CASE_COLUMNS, "country", *signal_columns
    )


def _distinct_words() -> Column:
    return F.array_distinct(F.split("normalized", " "))


def _explode_cues(cases: DataFrame) -> DataFrame:
    cues = cases.select(
        "*",
        F.posexplode(F.concat(F.array("normalized"), _distinct_words())).alias(
            "position", "cue"
        ),
    )
    return cues.withColumn(
        "signal", F.when(F.col("position") == 0, "same text").otherwise("same word")
    )


def _suggest_by_majority_vote(cases: DataFrame, votes: DataFrame) -> DataFrame:
    country_votes = F.col("votes") - F.col("label").eqNullSafe(F.col("country")).cast(
        "int"
    )
    total_votes = F.col("all_votes") - F.col("label").isNotNull().cast("int")
    majority_type = F.when(
        country_votes >= _MIN_MAJORITY_SHARE * total_votes, "clear"
    ).otherwise("contested")
    strength = F.concat_ws(
        " ", F.least(country_votes, F.lit(_SUFFICIENT_VOTES)), majority_type
    )
    majorities = lookup_join(_explode_cues(cases), votes, ["signal", "cue"]).filter(
        2 * country_votes > total_votes
    )
    return _build_suggestions(majorities, F.col("signal"), strength, country_votes)


def _suggest_by_typo(cases: DataFrame, names: DataFrame) -> DataFrame:
    fuzzy_matches = join_one_edit_apart(
        cases.filter(F.col("basis") == "none"), names, _MIN_TYPO_LENGTH
    )
    # Short texts are far more likely than long ones to be one edit from a place name by chance.
    strength = F.when(F.length("normalized") > _MIN_TYPO_LENGTH + 1, "long").otherwise(
        "short"
    )
    return _build_suggestions(
        fuzzy_matches, F.lit("typing error"), strength, F.col("named")
    )


def _suggest_by_stem(cases: DataFrame, names: DataFrame) -> DataFrame:
    stems = (
        names.filter("named")
        .select(
            "country", F.regexp_replace("place_name", "[aeiouy]+$", "").alias("stem")
        )
        .withColumn("root", F.substring_index("stem", " ", -1))
        .filter(F.length("root") >= _MIN_STEM_LENGTH)
    )
    candidate_roots = (
        cases.withColumn("word", F.explode(_distinct_words()))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(_MAX_SUFFIX_LENGTH))))
        .withColumn("root", F.left("word", F.length("word") - F.col("cut")))
    )
    stem_matches = lookup_join(candidate_roots, stems, ["root"]).filter(
        F.contains("normalized", "stem")
    )
    return _build_suggestions(
        stem_matches, F.lit("ending"), F.right("word", "cut"), F.length("stem")
    )
