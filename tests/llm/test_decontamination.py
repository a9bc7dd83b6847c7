"""Tests for the inverted index and benchmark contamination detection, checked against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from feedtide.llm import queries
from feedtide.llm.corpus import SCHEMAS
from feedtide.llm.decontamination import drop_contaminated, find_contamination
from feedtide.llm.inverted_index import InvertedIndex
from tests.building import make_df
from tests.comparing import assert_same_table, sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(text: str | None, items, window_words: int) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        length = min(len(item_words), window_words)
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(doc_words)):
            if doc_words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, items, SCHEMAS["benchmark"]))


def test_contamination_matches_brute_force_scan(either_spark):
    rng = random.Random(7)

    def random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "B,", "b_", "é\n", "É ", "7."], k=rng.randrange(word_limit)
            )
        )

    items = [
        *((item_id, random_text(9)) for item_id in range(3, 12)),
        (20, "la la la la la"),
        (21, None),
        (22, "?"),
    ]
    items += [
        (23, "ΟΔΟΣ Σ İSTANBUL"),
        (23, "ΟΔΟΣ Σ İSTANBUL"),
        (None, "X"),
        (24, "a never seen"),
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 20_000, *(random_text(150) for _ in range(60))]
    rows = [*enumerate(texts), (3, "x"), (3, "clean"), (None, "La la, LA la")]
    result = find_contamination(
        documents(either_spark, rows), benchmark(either_spark, items), window_words=4
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert collect_rows(result.drop("n_near")) == sort_rows(expected)


def test_persisted_index_finds_phrases_within_slack(spark, tmp_path):
    texts = [
        "rare b c d",
        "b rare b x c d",
        "x " * 62 + "rare x b x c d",
        "rare b x x x c d",
        "rare b c",
        "b c d " * 9,
    ]
    InvertedIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = InvertedIndex(spark, str(tmp_path / "index"))
    phrases = make_df(
        spark, [(1, ["rare", "b", "c", "d"])], "phrase_id long, terms array<string>"
    )
    matches = index.search(phrases, slack=2).join(index.documents, "serial")
    assert collect_rows(matches, "doc_id", "start", "drift") == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 62, 2),
    ]


def test_drops_only_contaminated_documents(spark):
    item_words = generate_words(1, 30)
    clean = [
        (1, " ".join(item_words[:9])),
        (2, None),
        (None, "other"),
        (4, "twice"),
        (4, "twice"),
    ]
    contaminated = [
        (1, " ".join(item_words[5:15]).upper()),
        (None, f"see {', '.join(item_words)}"),
    ]
    result = drop_contaminated(
        documents(spark, clean + contaminated),
        benchmark(spark, [(1, " ".join(item_words))]),
    )
    assert collect_rows(result) == collect_rows(documents(spark, clean))


def test_drops_near_matches_of_full_length_windows(either_spark):
    # The benchmark item and its edits are synthetic.
    item_words = generate_words(2, 12)
    rows = [
        (count, " ".join([*item_words[:6], *["um"] * count, *item_words[6:]]))
        for count in range(4)
    ]
    corpus = documents(either_spark, [*rows, (4, "red old fox"), (5, "a red fox")])
    items = benchmark(either_spark, [(1, " ".join(item_words)), (2, "red fox")])
    assert collect_rows(drop_contaminated(corpus, items), "doc_id") == [(3,), (4,)]
    assert collect_rows(drop_contaminated(corpus, items, slack=0), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_rows(result) == [(doc_id, 2, 0, [], False, 0) for doc_id, _ in rows]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(queries.load_sql("exact_contamination"), corpus_dir)
    assert_same_table(
        queries.benchmark_contamination(spark, corpus_dir).drop("n_near").toArrow(),
        expected,
    )
    assert any(expected["contaminated"].to_pylist())
