"""Model training and inference on the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.models import forecast, themes
from feedtide.models.country_model import CountryModel, accuracy_metrics
from feedtide.models.place_model import PlaceModel
from feedtide.plans.support import create_country_tagger
from feedtide.sources.tables import read_posts, read_table, read_timed_posts
from feedtide.storage.scratch import (
    MaterializedFrame,
    materialize,
    create_scratch_folder,
)

log = logging.getLogger(__name__)


def learned_country_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the country model, predict on held-out locations, and log model and gazetteer rule accuracy."""
    labels = read_table(spark, data_dir, "location_labels")
    model = CountryModel(
        create_scratch_folder(spark, "country-model"),
        create_country_tagger(spark, data_dir),
    )
    model.train(labels.filter(~F.col("held_out")))
    predictions = MaterializedFrame(
        model.predict(labels.filter("held_out")), **accuracy_metrics()
    )
    log.info(
        "held-out accuracy: model %(model_accuracy)s, gazetteer rule %(rule_accuracy)s",
        predictions.figures,
    )
    return predictions.rows.select("label_id", "location_text", "predicted")


def place_spelling_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post's country using the gazetteer, falling back to a place-spelling model for unmatched locations."""
    tagger = create_country_tagger(spark, data_dir)
    model = PlaceModel(create_scratch_folder(spark, "place-model"))
    model.pretrain(tagger.gazetteer, read_posts(spark, data_dir, spread=True))
    return model.tag(read_posts(spark, data_dir).select("post_id", "location"), tagger)


def hashtag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest count forecasts for established hashtags on the final hour, and log model and naive baseline error."""
    predictions = MaterializedFrame(
        forecast.backtest(read_timed_posts(spark, data_dir)), **forecast.error_metrics()
    )
    log.info(
        "total absolute error: model %(model_error)s, previous period %(repeat_error)s",
        predictions.figures,
    )
    return predictions.rows


def post_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a theme model on post text and count posts per sliding window and theme."""
    texts = read_timed_posts(spark, data_dir, spread=True).select(
        "event_time", "text", "hashtags"
    )
    posts = materialize(themes.with_terms(texts))
    return themes.theme_counts(posts, themes.fit_theme_model(posts))
