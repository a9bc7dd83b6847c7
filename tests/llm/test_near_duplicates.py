"""Tests for near-duplicate detection against a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedtide.llm import queries
from feedtide.llm.kernels.minhash import CirculantMinHash, compute_shingle_sets
from feedtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_table_rows,
)


def reference_duplicate_groups(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles.items(), key=lambda entry: len(entry[1])), 2
    ):
        if (
            left
            and 5 * len(left) >= 4 * len(right)
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    )


def make_edge_case_texts() -> list[str | None]:
    """Build near-duplicate chains, variants on both sides of the threshold, and texts that share a passage."""
    rng = random.Random(5)
    chain_words = generate_words(1, 400)
    base = generate_words(2, 100)
    passage = generate_words(3, 60)
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    variants = [
        [word if rng.random() > 0.05 else f"v{seed}" for word in base]
        for seed in range(150)
    ]
    overlapping = [
        passage + generate_words(seed, rng.randint(4, 30)) for seed in range(100, 220)
    ]
    at_threshold = [
        generate_words(seed, 11)[:count]
        for seed in range(300, 340)
        for count in (11, 9 - seed % 2)
    ]
    long_doc = generate_words(4, 60_000)
    texts = [
        " ".join(words)
        for words in chain
        + variants
        + overlapping
        + at_threshold
        + [long_doc, long_doc[3_000:]]
    ]
    return [*texts, *[texts[0].upper()] * 50, *EDGE_CASE_TEXTS * 2, "É", "é", " X\n"]


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(252)
    estimates = []
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(100)]
        left, right = compute_shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
        )
        estimates.append(np.mean(minhash.signature(left) == minhash.signature(right)))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.var(estimates) < 1.3 * 0.8 * 0.2 / 252


def test_groups_match_pairwise_reference(either_spark):
    texts = make_edge_case_texts()
    rows = list(zip(random.Random(6).sample(range(-100, 1_000), len(texts)), texts))
    assert collect_rows(
        find_near_duplicate_groups(documents(either_spark, rows), SimilarityConfig(2))
    ) == reference_duplicate_groups(rows, 2)


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 60)) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, f"{text_a} more"),
        (None, text_b),
        (9, text_c),
        (5, ""),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    assert collect_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 7, False),
        *[(5, 5, True)] * 2,
        *[(7, 7, True)] * 2,
        (9, 7, False),
        (9, 9, True),
    ]
    assert collect_rows(drop_near_duplicates(docs_df)) == collect_rows(
        documents(spark, [(7, text_a), *rows[4:]])
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == reference_duplicate_groups(rows, 5)


def test_query_matches_pairwise_reference(spark, corpus_dir):
    expected = reference_duplicate_groups(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_rows(queries.near_duplicates(spark, corpus_dir)) == expected
