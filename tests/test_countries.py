"""Tests for rule-based country tagging (broadcast index and join) and gazetteer maintenance."""

from __future__ import annotations

from itertools import product
from random import Random

from feedtide.operators.countries import CountryTagger
from feedtide.operators.locations import merge_changes, join_one_edit_apart
from feedtide.sources.tables import table_schema
from tests.building import GAZETTEER, make_df
from tests.by_hand import resolve_country
from tests.comparing import sort_rows, collect_rows
from tests.odd_feed import odd_tables

EXAMPLES = [
    (None, "Unknown", "none"),
    ("", "Unknown", "none"),
    ("***", "Unknown", "none"),
    ("🇺🇦", "Unknown", "none"),
    ("Ukrainian", "Unknown", "none"),
    ("Kyiv, Ukraine", "Ukraine", "named"),
    ("УКРАЇНА", "Ukraine", "named"),
    ("❤️Ukraine", "Ukraine", "named"),
    ("Lviv", "Ukraine", "implied"),
    ("Lviv", "Ukraine", "implied"),
    ("Lviv\u0301", "Unknown", "none"),
    ("Berlin, Poland", "Poland", "named"),
    ("Germany / Ukraine", "Germany", "named"),
    ("Guinea-Bissau", "Guinea-Bissau", "named"),
    ("Paris", "France", "implied"),
    ("Berlin", "Germany", "implied"),
    ("Brest", "Belarus", "implied"),
    ("Georgia", "Georgia", "named"),
    ("New Mexico", "United States", "implied"),
    ("New Mexico City", "United States", "implied"),
    ("Paris " * 5000 + "Poland", "Poland", "named"),
]


def tagged(spark, gazetteer, locations):
    tagger = CountryTagger(make_df(spark, gazetteer, table_schema("gazetteer")))
    return collect_rows(
        tagger.tag(
            make_df(spark, [(location,) for location in locations], "location string")
        )
    )


def test_tags_example_locations(either_spark):
    assert tagged(
        either_spark, GAZETTEER, [location for location, *_ in EXAMPLES]
    ) == sort_rows(EXAMPLES)


def test_overlapping_and_nested_place_names_match_reference(either_spark):
    rng = Random(3)

    def generate_text(max_words: int) -> str:
        return rng.choice([" ", "-", ", "]).join(
            rng.choices("abcdEİΣ", k=rng.randint(1, max_words))
        )

    kinds = ["country", "region", "city", "city"]
    priorities = [None, -1, 3]
    gazetteer = [
        (
            generate_text(4),
            rng.choice(kinds),
            rng.choice("PQRs"),
            rng.choice(priorities),
        )
        for _ in range(70)
    ]
    locations = [generate_text(9) for _ in range(400)]
    expected = [
        (location, *resolve_country(location, gazetteer)) for location in locations
    ]
    assert tagged(either_spark, gazetteer, locations) == sort_rows(expected)


def test_gazetteer_is_broadcast_only_within_size_limits(spark):
    def is_broadcast(names, broadcast_limit):
        entries = [(name, "city", "Poland", 0) for name in names]
        return CountryTagger(
            make_df(spark, entries, table_schema("gazetteer")), broadcast_limit
        ).tags_streams

    assert is_broadcast(["a", "b"], 2)
    assert not is_broadcast(["a", "b", "c"], 2)
    assert not is_broadcast(["a" * 1000], 2)


def test_join_returns_each_pair_at_edit_distance_one_exactly_once(either_spark):
    def generate_single_edits(text: str) -> set[str]:
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            left + char + suffix
            for left, right in splits
            for suffix in (right, right[1:])
            for char in ("", "a", "𝐀")
        }

    texts = [
        "".join(letters)
        for length in range(2, 6)
        for letters in product("a𝐀", repeat=length)
    ]
    texts_df = make_df(either_spark, [(text,) for text in texts], "normalized string")
    expected = [
        (a, b)
        for a, b in product(texts, texts)
        if a != b and b in generate_single_edits(a) and min(len(a), len(b)) >= 3
    ]
    matches_df = join_one_edit_apart(
        texts_df, texts_df.toDF("place_name"), min_length=3
    )
    assert collect_rows(matches_df, "normalized", "place_name") == sorted(expected)


def test_merge_changes_is_idempotent(spark):
    gazetteer_df, changes_df = (
        make_df(spark, odd_tables()[t], table_schema(t))
        for t in ("gazetteer", "gazetteer_changes")
    )
    merged_df = merge_changes(gazetteer_df, changes_df)
    assert (
        collect_rows(merge_changes(merged_df, changes_df))
        == collect_rows(merged_df)
        != collect_rows(gazetteer_df)
    )
