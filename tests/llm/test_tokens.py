"""Tests for token counts and token files against the tokenizer library's output on unsegmented texts."""

from __future__ import annotations

import json
import random
import string
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from feedtide.llm import queries
from feedtide.llm.kernels import tokenizing
from feedtide.llm.kernels.shards import TokenShard, pack, unpack
from feedtide.llm.token_counts import count_tokens, get_single_token_strings
from feedtide.llm.token_files import read_manifest, read_token_files, write_token_files
from feedtide.llm.vocabulary import Vocabulary
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    read_table_rows,
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "x"),
    (3, "same id"),
    (None, "no id"),
    (-5, " ".join(generate_words(1, 200_000))),
]


def encode_with_reference_tokenizer(
    vocabulary: Vocabulary, text: str | None
) -> list[int]:
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_segmented_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *" \n" * 30,
        "'s",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    fragments += map(chr, range(0xA0, 0x520, 7))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(8_000)]
    texts += [f"{char} a{char} {char}{char}" for char in map(chr, range(0x600))]
    texts += [
        f"a{char}. \n{char}, {char}!\n\n{char}s" for char in map(chr, range(0x600))
    ]
    texts += [
        f"é{first}{second}s a{first}{second}"
        for first in string.punctuation
        for second in string.punctuation
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = tokenizing.encode_batches(
        vocabulary.definition, 7, [batch.slice(0, 9), batch.slice(9)]
    )
    actual = [
        ids[start:stop].tolist()
        for _, ids, offsets in encoded
        for start, stop in pairwise(offsets)
    ]
    assert actual == [
        [*encode_with_reference_tokenizer(vocabulary, text), 7] for text in texts
    ]
    counts = pa.Table.from_batches(
        tokenizing.count_tokens(
            vocabulary.definition, get_single_token_strings(vocabulary), [batch]
        )
    )
    assert counts["n_tokens"].to_pylist() == [len(ids) - 1 for ids in actual]


def test_token_ids_do_not_depend_on_segment_cache(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_SEGMENTS", 20)
    texts = [" ".join(generate_words(seed % 3, 200)) for seed in range(6)]
    batches = [pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts]
    actual = [
        ids.tolist()
        for _, ids, _ in tokenizing.encode_batches(vocabulary.definition, 7, batches)
    ]
    assert actual == [
        [*encode_with_reference_tokenizer(vocabulary, text), 7] for text in texts
    ]


def test_single_token_strings_exclude_tokens_unreachable_by_merges():
    spec = json.loads(Vocabulary.load(queries.BYTE_VOCABULARY).definition) | {
        "added_tokens": []
    }
    spec["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    spec["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    assert get_single_token_strings(Vocabulary(json.dumps(spec))) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }


def test_rejects_tokenizer_without_pre_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="split texts into words"):
        Vocabulary(
            json.dumps(json.loads(vocabulary.definition) | {"pre_tokenizer": None})
        )


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(vocabulary, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), [0, 2**bits - 1]
    ).astype(np.uint32)
    packed = pack(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(value) << position * bits for position, value in enumerate(ids)
    )
    assert len(packed) == 3 * bits
    assert unpack(packed, bits).tolist() == [*ids, 0, 0]


def test_token_files_store_edge_case_rows_in_order_and_allow_random_access(
    spark, vocabulary, tmp_path
):
    output_dir = tmp_path / "token files"
    eos_id = 2**17
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        vocabulary,
        str(output_dir),
        eos_id,
        shard_tokens=1_000,
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*encode_with_reference_tokenizer(vocabulary, text), eos_id])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )

    token_stream = [token for _, ids in actual for token in ids]
    manifest = read_manifest(spark, str(output_dir)).collect()
    assert len(manifest) > 1
    for entry in manifest:
        with TokenShard((output_dir / "shards" / entry.file).as_uri()) as shard:
            assert shard.bits == 18
            assert shard.document(0)[-1] == eos_id
            for seed in range(20):
                start, stop = sorted(
                    random.Random(seed).choices(range(entry.n_tokens + 1), k=2)
                )
                assert (
                    shard.ids(start, stop).tolist()
                    == token_stream[entry.start + start : entry.start + stop]
                )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path), 1)
    # Simulate the partial shard a task leaves behind when its executor is lost.
    partial_shard = tmp_path / "shards" / "0000000-0000-lost.bin"
    partial_shard.write_bytes(b"half a file")
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="not a whole"):
        TokenShard(str(partial_shard))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "x")]), vocabulary, str(tmp_path), 1)


def test_queries_match_reference_tokenizer(spark, corpus_dir):
    vocabulary = Vocabulary.load(queries.WORD_VOCABULARY)
    expected_counts = []
    expected_file_rows = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        ids = encode_with_reference_tokenizer(vocabulary, text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_file_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert (
        collect_rows(queries.token_counts(spark, corpus_dir).drop("n_whole"))
        == expected_counts
    )
    assert collect_rows(queries.token_files(spark, corpus_dir)) == expected_file_rows
