"""A character n-gram model that recognizes place names missing from the gazetteer.

It is pretrained without labels on gazetteer names and background text. For each character n-gram it
learns the probability that a word containing the n-gram is a place in a given country.
This detects inflections and misspellings of longer names anywhere in a location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_place, tokenize_place
from feedtide.operators.countries import CountryTagger
from feedtide.operators.skew import lookup_join
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import MaterializedFrame, materialize

NGRAM_LENGTH = 6
MIN_CONFIDENCE = 0.3

# Lower probabilities are treated as zero, so an n-gram common to all countries does not count towards any.
_MIN_PROBABILITY = 0.05
_SCHEMA = "gram string, country string, chance double, named_chance double"


class PlaceModel:
    """A model persisted as one Parquet table. Inference uses joins, so model size is not limited."""

    def __init__(self, folder: SharedPath):
        self._spark = folder.spark
        self._path = str(folder / "grams")

    def pretrain(self, gazetteer: DataFrame, texts: DataFrame) -> None:
        """Train on the distinct words in the gazetteer names and in ``text``, and save the model."""
        place_vocabulary = gazetteer.select(
            F.explode(tokenize_place("name")).alias("word"),
            "country",
            (F.col("kind") == "country").alias("named"),
        )
        text_vocabulary = texts.select(
            F.explode(tokenize_place("text")).alias("word")
        ).distinct()
        background_vocabulary = (
            text_vocabulary.join(place_vocabulary, "word", "left")
            .filter("country is null")
            .select("word")
        )
        is_place = F.col("country").isNotNull()
        ngram_counts = MaterializedFrame(
            place_vocabulary.distinct()
            .unionByName(background_vocabulary, allowMissingColumns=True)
            .transform(_explode_ngrams)
            .groupBy("gram", "country")
            .agg(F.count("*").alias("uses"), F.count_if("named").alias("named_uses")),
            in_places=F.sum(F.when(is_place, F.col("uses"))),
            in_ordinary_words=F.sum(F.when(~is_place, F.col("uses"))),
        )
        # Apply Bayes' rule with a 50% prior that a word in a location is a place.
        corpus_size = F.when(is_place, ngram_counts.figures["in_places"]).otherwise(
            ngram_counts.figures["in_ordinary_words"]
        )
        likelihood = F.col("uses") / corpus_size
        posterior = likelihood / F.sum(likelihood).over(Window.partitionBy("gram"))
        (
            ngram_counts.rows.withColumn("chance", posterior)
            .filter(is_place & (F.col("chance") >= _MIN_PROBABILITY))
            .withColumn(
                "named_chance", F.col("chance") * F.col("named_uses") / F.col("uses")
            )
            .drop("uses", "named_uses")
            .write.parquet(self._path)
        )
        ngram_counts.discard()

    def tag(
        self,
        df: DataFrame,
        tagger: CountryTagger,
        min_confidence: float = MIN_CONFIDENCE,
    ) -> DataFrame:
        """Add ``country`` and ``basis`` using the tagger, falling back to the model if no gazetteer name matches.

        The model picks the first explicitly named country, or else the first implied by a city or
        region. ``place_word`` and ``confidence`` describe its match, and are null unless the model set the country.
        """
        normalized = normalize_place(F.coalesce("location", F.lit("")))
        locations = (
            df.select("location")
            .distinct()
            .select(normalized.alias("normalized"))
            .distinct()
        )
        rule_predictions = materialize(tagger.tag(locations, "normalized"))
        words = rule_predictions.filter(F.col("basis") == "none").select(
            "normalized",
            F.posexplode(F.split("normalized", " ")).alias("position", "word"),
        )
        places = materialize(
            self._recognize(words.select("word").distinct(), min_confidence)
        )
        model_predictions = lookup_join(words, places, ["word"]).withColumnRenamed(
            "word", "place_word"
        )

        output_columns = ["country", "basis", "place_word", "confidence"]
        basis_priority = (
            F.when(F.col("basis") == "named", 0)
            .when(F.col("basis") == "implied", 1)
            .otherwise(2)
        )
        predictions = (
            rule_predictions.unionByName(model_predictions, allowMissingColumns=True)
            .groupBy("normalized")
            .agg(
                F.min(F.struct(basis_priority, "position", *output_columns)).alias(
                    "first"
                )
            )
            .select("normalized", *(f"first.{column}" for column in output_columns))
        )
        normalized_df = df.withColumn("normalized", normalized)
        return lookup_join(
            normalized_df, materialize(predictions), ["normalized"]
        ).drop("normalized")

    def _recognize(self, words: DataFrame, min_confidence: float) -> DataFrame:
        """Return each ``word`` classified as a place, with its most likely country."""
        ngrams = self._spark.read.schema(_SCHEMA).parquet(self._path)
        # Mean n-gram probability, smoothed with one extra zero-probability n-gram because short words are weak evidence.
        confidence = F.round(F.sum("chance") / (_ngram_count() + 1), 9)
        basis = F.when(2 * F.sum("named_chance") > F.sum("chance"), "named").otherwise(
            "implied"
        )
        return (
            lookup_join(_explode_ngrams(words), ngrams, ["gram"])
            .groupBy("word", "country")
            .agg(confidence.alias("confidence"), basis.alias("basis"))
            .filter(F.col("confidence") >= min_confidence)
            .groupBy("word")
            .agg(F.max(F.struct("confidence", "country", "basis")).alias("likeliest"))
            .select("word", "likeliest.*")
        )


def _ngram_count() -> Column:
    return F.greatest(F.length("word") + 3 - NGRAM_LENGTH, F.lit(1))


def _explode_ngrams(words: DataFrame) -> DataFrame:
    """Return one row per character n-gram of ``word``, padded with a space at each end to mark its boundaries."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    return (
        words.withColumn("start", F.explode(F.sequence(F.lit(1), _ngram_count())))
        .withColumn("gram", F.substr(padded, "start", F.lit(NGRAM_LENGTH)))
        .drop("start")
    )
