"""Test that stream output matches an uninterrupted run when a lookup table crosses the broadcast threshold on restart."""

from __future__ import annotations

import pytest

from feedtide.jobs.archive import build_archive_job, read_archive
from feedtide.jobs.ingest import read_subscriptions, build_subscription_job
from feedtide.jobs.tagging import tagged_records, build_tagging_job
from feedtide.operators.countries import CountryTagger
from feedtide.operators.keywords import KeywordRouter
from feedtide.operators.parsing import decode_posts
from feedtide.operators.trends import COUNTRIES
from feedtide.sources.layout import load_schema
from feedtide.sources.tables import table_schema
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.sinks import parquet_sink
from feedtide.streaming.stateful import pre_aggregated_counts
from tests.building import GAZETTEER, at, write_topic_file, make_df, make_post
from tests.comparing import collect_rows

TOO_LONG_TO_BROADCAST = "x" * 600
TAGGED_LOCATIONS = [("Berlin", "Germany"), ("Kyiv", "Ukraine"), ("Lviv", "Ukraine")]


@pytest.fixture
def runs(tmp_path):
    """Generate (topic, lookup name) for three runs, adding one post each. Only the second name is too long to broadcast."""
    posts = [
        make_post(1, at(0), "Lviv"),
        make_post(2, at(0), "Kyiv"),
        make_post(3, at(20), "Berlin"),
    ]
    return (
        (write_topic_file(tmp_path / "topic", [post]), name)
        for post, name in zip(posts, ["x", TOO_LONG_TO_BROADCAST, "x"])
    )


def create_tagger(spark, place_name: str) -> CountryTagger:
    tagger = CountryTagger(
        make_df(
            spark,
            [*GAZETTEER, (place_name, "city", "Poland", 0)],
            table_schema("gazetteer"),
        )
    )
    assert tagger.tags_streams == (place_name != TOO_LONG_TO_BROADCAST)
    return tagger


def test_archive_resumes_across_broadcast_threshold(spark, folder, runs):
    for topic, place_name in runs:
        build_archive_job(
            topic,
            create_tagger(spark, place_name),
            folder / "archive",
            folder / "state",
        ).catch_up()
    assert (
        collect_rows(read_archive(folder / "archive"), "location", "country")
        == TAGGED_LOCATIONS
    )


def test_tagging_resumes_across_broadcast_threshold(spark, folder, runs):
    for topic, place_name in runs:
        build_tagging_job(
            topic,
            create_tagger(spark, place_name),
            tagged_records(folder / "tagged"),
            folder / "state",
        ).catch_up()
    assert (
        collect_rows(tagged_records(folder / "tagged").read(), "location", "country")
        == TAGGED_LOCATIONS
    )


def test_routing_resumes_across_broadcast_threshold(spark, folder, runs):
    for topic, keyword in runs:
        router = KeywordRouter(
            make_df(
                spark,
                [("news", "ukraine"), ("other", keyword)],
                table_schema("tracked_keywords"),
            )
        )
        posts_df = decode_posts(topic.stream(spark), load_schema(), ["post_id", "text"])
        build_subscription_job(
            posts_df, router, folder / "routed", folder / "state"
        ).catch_up()
    assert collect_rows(read_subscriptions(folder / "routed"), "topic", "post_id") == [
        ("news", 1),
        ("news", 2),
        ("news", 3),
    ]


def test_windowed_count_resumes_across_broadcast_threshold(spark, folder, runs):
    for topic, place_name in runs:
        group = StreamGroup(folder / "state", 1)
        posts_df = decode_posts(topic.stream(spark), load_schema(), ["location"])
        counts_df = pre_aggregated_counts(
            group, posts_df, create_tagger(spark, place_name)
        )[COUNTRIES]
        group.add("countries", parquet_sink(counts_df, folder / "counts"))
        group.catch_up()
    assert collect_rows(
        spark.read.parquet(str(folder / "counts")), "country", "num"
    ) == 10 * [("Ukraine", 2)]
