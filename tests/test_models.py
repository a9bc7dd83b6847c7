"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from feedtide.models import forecast, themes
from feedtide.models.country_model import CountryModel
from feedtide.models.place_model import PlaceModel
from feedtide.operators.countries import CountryTagger
from feedtide.operators.trends import post_counts
from feedtide.plans.models import (
    hashtag_forecast,
    learned_country_tagger,
    place_spelling_fallback,
    post_text_themes,
)
from feedtide.plans.support import create_country_tagger
from feedtide.sources.tables import read_posts, read_table, table_schema
from feedtide.storage.files import SharedPath
from tests.building import (
    GAZETTEER,
    at,
    make_df,
    make_post,
    make_posts_df,
    write_tables,
)
from tests.by_hand import resolve_country, get_hashtags, seconds_of
from tests.comparing import sort_rows, collect_rows
from tests.odd_feed import odd_tables


def held_out(spark, data_dir):
    labels_df = read_table(spark, data_dir, "location_labels").filter(
        "held_out and country is not null"
    )
    return labels_df.select(
        "label_id",
        F.col("location_text").alias("location"),
        F.col("country").alias("label"),
    )


def compute_accuracy(df, prediction_col="country"):
    return df.agg(F.avg((F.col(prediction_col) == F.col("label")).cast("int"))).first()[
        0
    ]


@pytest.mark.parametrize(("sample", "least_gain"), [("sf0.01", -0.01), ("sf0.1", 0.02)])
def test_country_model_matches_rule_baseline_and_outperforms_it_with_more_labels(
    spark, samples, sample, least_gain
):
    data_dir = str(samples / sample)
    labels_df = held_out(spark, data_dir)
    model_accuracy = compute_accuracy(
        learned_country_tagger(spark, data_dir).join(labels_df, "label_id"), "predicted"
    )
    assert (
        model_accuracy
        >= compute_accuracy(create_country_tagger(spark, data_dir).tag(labels_df))
        + least_gain
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    labels = odd_tables()["location_labels"]
    relabelled = [
        (label_id, text, "Venus" if is_held_out else country, is_held_out)
        for label_id, text, country, is_held_out in labels
    ]
    relabelled_dir = write_tables(
        tmp_path, gazetteer=GAZETTEER, location_labels=relabelled
    )
    predictions = collect_rows(learned_country_tagger(spark, odd_dir))
    assert predictions == collect_rows(learned_country_tagger(spark, relabelled_dir))
    assert [row[:2] for row in predictions] == [
        label[:2] for label in labels if label[3]
    ]
    assert len({row[1:] for row in predictions if row[2]}) == len(
        {text for _, text, _ in predictions}
    )


def test_saved_country_model_recognizes_places_from_training_labels(
    spark, folder, tagger
):
    villages = [(f"village{i}", "Poland" if i % 2 else "Ukraine") for i in range(10)]
    labels_df = make_df(
        spark,
        [*6 * villages, ("village0", "Mars")],
        "location_text string, country string",
    )
    CountryModel(folder, tagger).train(labels_df)
    expected = [
        ("", "Unknown"),
        ("Paris", "France"),
        ("VILLAGE0!", "Ukraine"),
        ("near village3", "Poland"),
    ]
    predictions_df = CountryModel(folder, tagger).predict(
        make_df(spark, expected, "location_text string")
    )
    assert collect_rows(predictions_df, "location_text", "predicted") == expected


def test_place_model_outperforms_rule_baseline_without_training_labels(
    spark, samples, folder
):
    data_dir = str(samples / "sf0.1")
    tagger = create_country_tagger(spark, data_dir)
    labels_df = held_out(spark, data_dir)
    PlaceModel(folder).pretrain(
        tagger.gazetteer, read_posts(spark, str(samples / "sf0.01"))
    )
    assert (
        compute_accuracy(PlaceModel(folder).tag(labels_df, tagger))
        >= compute_accuracy(tagger.tag(labels_df)) + 0.005
    )


def test_place_model_prefers_first_named_country_then_first_implied(
    either_spark, folder
):
    places = [
        ("Australia", "country", "Australia"),
        ("Amsterdam", "city", "Holland"),
        ("Marseille", "city", "France"),
    ]
    gazetteer_df = make_df(
        either_spark,
        [*places, ("Hamburg", "city", "Germany")],
        table_schema("gazetteer"),
    )
    texts_df = make_df(
        either_spark, [("a hamburger in Amsterdam",), (None,)], "text string"
    )
    expected = [
        (None, "Unknown", "none", None, None),
        ("Amsterdammer, Australian", "Australia", "named", "australian", 5 / 8),
        ("Australian in Marseille", "France", "implied", None, None),
        ("Marseile / Amsterdammer", "France", "implied", "marseile", 3 / 6),
        ("hamburgers", "Unknown", "none", None, None),
        ("the moon", "Unknown", "none", None, None),
    ]
    PlaceModel(folder).pretrain(gazetteer_df, texts_df)
    model = PlaceModel(SharedPath(either_spark, str(folder)))
    assert (
        collect_rows(
            model.tag(
                make_df(either_spark, expected, "location string"),
                CountryTagger(gazetteer_df),
            )
        )
        == expected
    )


def test_place_model_applies_only_when_rule_has_no_match(spark, odd_dir):
    tagged_rows = collect_rows(
        place_spelling_fallback(spark, odd_dir),
        "post_id",
        "location",
        "country",
        "basis",
        "place_word",
    )
    posts = odd_tables()["posts"]
    assert [row[:2] for row in tagged_rows] == sort_rows(
        (post["post_id"], (post["author"] or {}).get("Location")) for post in posts
    )
    for location, country, basis, place_word in {row[1:] for row in tagged_rows}:
        assert resolve_country(location) == (
            ("Unknown", "none") if place_word else (country, basis)
        )


def test_forecast_outperforms_naive_baseline(spark, samples):
    predictions_df = hashtag_forecast(spark, str(samples / "sf0.1"))
    model_error, baseline_error = predictions_df.agg(
        *forecast.error_metrics().values()
    ).first()
    assert model_error < baseline_error


def test_forecast_covers_each_eligible_hashtag_and_test_period(spark, odd_dir):
    posts = [row for row in odd_tables()["posts"] if seconds_of(row) is not None]
    period_counts = Counter(
        (hashtag, seconds_of(row) // 600)
        for row in posts
        for hashtag in get_hashtags(row)
    )
    first_test_period = max(map(seconds_of, posts)) // 600 - 5
    train_counts = Counter(
        hashtag
        for hashtag, period in period_counts.elements()
        if period < first_test_period
    )
    expected = [
        (
            hashtag,
            period * 600,
            period_counts[hashtag, period],
            period_counts[hashtag, period - 1],
        )
        for hashtag, count in train_counts.items()
        for period in range(first_test_period, first_test_period + 6)
        if count >= 10
    ]
    predictions = collect_rows(hashtag_forecast(spark, odd_dir))
    assert [row[:4] for row in predictions] == sorted(expected) != []
    assert all(0 <= row[4] < math.inf for row in predictions)


def test_forecast_has_no_lookahead_leakage(spark):
    rng = Random(9)
    posts = [
        make_post(1, at(rng.randrange(150)), hashtags=[rng.choice("aaabbc")])
        for _ in range(500)
    ]

    def get_predictions(rows):
        return {
            row[:2]: row[4]
            for row in collect_rows(forecast.backtest(make_posts_df(spark, rows)))
        }

    baseline = get_predictions(posts)
    with_spike = get_predictions(posts + 100 * [make_post(2, at(120), hashtags=["a"])])
    assert {
        key for key in baseline if not math.isclose(baseline[key], with_spike[key])
    } == {("a", at(130)), ("a", at(140))}


def test_forecast_fits_with_only_three_training_periods(spark):
    posts = [
        make_post(1, at(10 * period), hashtags=["a"])
        for period in range(4)
        for _ in range(5 * 2**period)
    ]
    assert collect_rows(
        forecast.backtest(make_posts_df(spark, posts), test_periods=1),
        "previous",
        "predicted",
    ) == [(20, pytest.approx(40, rel=0.15))]


def test_assigns_theme_when_terms_exceed_vocabulary_size(spark):
    texts = [
        (word,)
        for word in "grain harvest wheat port ship match goal team".split()
        for _ in range(3)
    ]
    posts_df = themes.with_terms(make_df(spark, texts, "text string"))
    model = themes.fit_theme_model(posts_df, themes=2, vocabulary_size=2, max_share=0.5)
    assert (
        themes.with_theme(posts_df, model).filter(F.col("theme_no").isNull()).count()
        == 0
    )


def test_theme_model_separates_subjects_on_unseen_posts(spark):
    rng = Random(10)
    subjects = [
        "grain harvest wheat port ship",
        "match goal team league coach",
        "power grid outage winter heat",
    ]

    def generate_posts_df(count):
        sampled_subjects = rng.choices(subjects, k=count)
        rows = [
            (words, f"RT @someone: the {' '.join(rng.sample(words.split(), 4))}")
            for words in sampled_subjects
        ]
        return themes.with_terms(
            make_df(
                spark,
                [*rows, ("none", None), ("none", "the")],
                "subject string, text string",
            )
        )

    model = themes.fit_theme_model(generate_posts_df(300), themes=8, max_share=0.6)
    subjects_by_theme = defaultdict(set)
    for theme_no, subject in collect_rows(
        themes.with_theme(generate_posts_df(100), model), "theme_no", "subject"
    ):
        subjects_by_theme[theme_no].add(subject)
    assert subjects_by_theme.pop(None) == {"none"}
    theme_names = themes.theme_names(model)
    for theme_no, (subject,) in subjects_by_theme.items():
        assert set(theme_names[theme_no].split()) <= set(subject.split())


def test_every_post_is_counted_under_exactly_one_theme(spark, odd_dir):
    totals_df = (
        post_text_themes(spark, odd_dir)
        .groupBy("window_start", "window_end")
        .agg(F.sum("num"))
    )
    assert collect_rows(totals_df) == collect_rows(
        post_counts(read_posts(spark, odd_dir))
    )


def test_themes_are_deterministic(spark, samples):
    first_run, second_run = (
        collect_rows(post_text_themes(spark, str(samples / "sf0.01"))) for _ in range(2)
    )
    assert first_run == second_run and len({row[3] for row in first_run}) > 10
