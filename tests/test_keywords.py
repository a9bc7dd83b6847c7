"""Tests for whole-word matching of tracked keywords and the ingest job that relies on it."""

from __future__ import annotations

import json
from random import Random

from feedtide.operators.keywords import KeywordRouter, filter_by_keywords
from feedtide.plans.ingest import ingest_feed_to_topics
from feedtide.sources.layout import load_schema
from tests.building import make_df
from tests.by_hand import normalize_keyword, contains_keyword
from tests.comparing import sort_rows, collect_rows
from tests.odd_feed import odd_tables

MATCHING_TEXTS = [
    "ukraine",
    "#UKRAINE",
    "News from Ukraine: x",
    "❤️Ukraine❤️",
    "a\nukraine\nb",
    "ukraineX ukraine",
]
NON_MATCHING_TEXTS = [
    None,
    "",
    "Ukrainian",
    "2ukraine",
    "ukraine_now",
    "ukraine\u0301",
    "𝐀ukraine",
    "ukraine𝐀",
    "ukra ine",
]


def create_text_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "number long, text string")


def generate_random_strings(rng: Random, count: int, max_length: int) -> list[str]:
    characters = [*"aabBEé𝐀_1  .+#\\$\n", "\ufe0f", "\u0301"]
    return [
        "".join(rng.choices(characters, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_filter_matches_whole_words_only(spark):
    assert collect_rows(
        filter_by_keywords(create_text_df(spark, MATCHING_TEXTS + NON_MATCHING_TEXTS))
    ) == list(enumerate(MATCHING_TEXTS))


def test_filter_returns_no_posts_for_empty_or_blank_keywords(spark):
    assert [
        filter_by_keywords(create_text_df(spark, MATCHING_TEXTS), keywords).count()
        for keywords in ([], [" "])
    ] == [0, 0]


def test_filter_matches_any_keyword_and_treats_punctuation_literally(spark):
    texts, keywords = generate_random_strings(Random(4), 1500, 10), [
        "a.",
        " #B ",
        "\\",
        "$1",
        "e+",
        "𝐀é",
        "",
    ]
    expected = [
        (index, text)
        for index, text in enumerate(texts)
        if any(contains_keyword(text, keyword) for keyword in keywords)
    ]
    assert (
        collect_rows(filter_by_keywords(create_text_df(spark, texts), keywords))
        == expected
    )


def test_router_finds_all_matching_keywords_per_topic(either_spark):
    rng = Random(5)
    texts = [None, *generate_random_strings(rng, 300, 12)]
    subscriptions = [
        (rng.choice("tuT"), keyword)
        for keyword in [None, *generate_random_strings(rng, 120, 3)]
    ]
    expected = [
        (index, topic, keywords)
        for index, text in enumerate(texts)
        for topic in "Ttu"
        if (
            keywords := sorted(
                {
                    normalize_keyword(keyword)
                    for name, keyword in subscriptions
                    if name == topic and contains_keyword(text, keyword)
                }
            )
        )
    ]
    router = KeywordRouter(
        make_df(either_spark, subscriptions, "topic string, keyword string")
    )
    assert (
        collect_rows(
            router.route(create_text_df(either_spark, texts)),
            "number",
            "topic",
            "keywords",
        )
        == expected
    )


def test_ingest_publishes_matching_posts_and_all_delete_notices_as_plain_json(
    spark, odd_dir
):
    posts = [
        row
        for row in odd_tables()["posts"]
        if contains_keyword(row["text"], "c++")
        or contains_keyword(row["text"], "first")
    ]
    expected = [
        ("kept", row["post_id"], row["created_at"], row["text"]) for row in posts
    ]
    expected += [
        ("gone", post_id, None, None) for post_id, _ in odd_tables()["delete_notices"]
    ]

    allowed_keys = {"kept": set(load_schema().names), "gone": {"Id"}}
    published = []
    for topic, post_id, created_at, payload in collect_rows(
        ingest_feed_to_topics(spark, odd_dir, ["c++", "first"], "kept", "gone")
    ):
        fields = json.loads(payload)
        assert fields.keys() <= allowed_keys[topic] and (
            fields.get("Id"),
            fields.get("CreatedAt"),
        ) == (post_id, created_at)
        published.append((topic, post_id, created_at, fields.get("Text")))
    assert sort_rows(published) == sort_rows(expected)
