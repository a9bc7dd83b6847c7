"""Tests for sequence packing against a sequential best-fit decreasing reference."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from feedtide.llm import packing, queries
from feedtide.llm.packing import (
    pack_best_fit,
    chunk_documents,
    fill_sequences,
    pack_documents,
)
from feedtide.llm.vocabulary import Vocabulary
from tests.building import make_df
from tests.comparing import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def reference_sequence_count(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(free_space, length)
        insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else capacity
            )
            - length,
        )
    return len(free_space)


def reference_pieces(rows, vocabulary: Vocabulary, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return sort_rows(chunks)


def validate_and_count_sequences(layout, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.randint(1, 100),
    "ties": lambda rng: 33,
    "short": lambda rng: rng.randint(12, 25),
    "tiny beside long": lambda rng: rng.choice([1] * 60 + [51, 99]),
    "two to a gap": lambda rng: rng.choice([51, 51, 21, 22, 24, 25]),
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_sequence_count_is_close_to_best_fit_decreasing(cramped_spark, shape):
    rng = random.Random(4)
    items = [(i, LENGTH_DISTRIBUTIONS[shape](rng)) for i in range(2_000)]
    layout = pack_best_fit(
        with_conflicting_columns(
            make_df(cramped_spark, items, "number long, length int")
        ),
        100,
    ).collect()
    assert sorted(row[:2] for row in layout) == items
    assert validate_and_count_sequences(layout, 100) <= 1.01 * reference_sequence_count(
        [length for _, length in items], 100
    )


def test_packs_short_items_in_few_rounds(spark, monkeypatch):
    rng = random.Random(5)
    next_round_spy = Mock(wraps=packing._next_round)
    monkeypatch.setattr(packing, "_next_round", next_round_spy)
    lengths = [rng.randint(1, 50) for _ in range(8_000)]
    layout = pack_best_fit(make_df(spark, zip(lengths), "length int"), 1024).collect()
    assert validate_and_count_sequences(layout, 1024) <= 1 + reference_sequence_count(
        lengths, 1024
    )
    assert next_round_spy.call_count <= 8


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_item_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(make_df(spark, [(5,), (length,)], "length int"), 10)


def test_chunks_and_packs_edge_case_documents_into_sequences(spark):
    vocabulary = Vocabulary.load(queries.BYTE_VOCABULARY)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "no id"),
        (20, " a" * 7),
        (21, " a" * 8),
        (22, " word" * 20_000),
    ]
    docs_df = documents(spark, rows)
    layout_df = pack_documents(docs_df, vocabulary, 8, 2)
    layout = layout_df.collect()
    assert sort_rows(row[:5] for row in layout) == reference_pieces(rows, vocabulary, 8)
    sequences = fill_sequences(
        layout_df, chunk_documents(docs_df, vocabulary, 8, 2)
    ).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    assert len(ids_by_sequence) == validate_and_count_sequences(layout, 8)
    assert all(
        zlib.crc32(ids_by_sequence[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in layout
    )
    assert pack_documents(documents(spark, []), vocabulary, 8, 2).count() == 0


def test_query_packs_all_chunks_efficiently(spark, corpus_dir):
    layout = queries.packed_sequences(spark, corpus_dir).collect()
    texts = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert sort_rows(row[:5] for row in layout) == reference_pieces(
        texts, Vocabulary.load(queries.BYTE_VOCABULARY), 1024
    )
    assert validate_and_count_sequences(layout, 1024) <= 1 + reference_sequence_count(
        [row.length for row in layout], 1024
    )
