"""Batch tokenization that deduplicates words to avoid repeated work.

Texts are split into segments (roughly words) at boundaries that no token can span. Each distinct segment
is tokenized once using the ``tokenizers`` library's normalizer, pre-tokenizer and BPE merges, and the results
are gathered with Arrow. The token ids match those the library produces for the full text.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedtide.llm.kernels.buffers import (
    lengths_to_offsets,
    to_flat_bytes,
    from_flat_bytes,
    split_batches,
)

ID_TYPE = np.dtype("<u4")

_PUNCTUATION = '.,;:!?")*#$%&@'
_SPECIAL_OPENERS = "<["
# UTF-8 lead bytes that may start whitespace or a special token. Pre-tokenization treats a special token as end of text.
_UNSAFE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *_SPECIAL_OPENERS.encode()]
# Covers Latin, Greek and Cyrillic, where no two letters compose under Unicode normalization.
_ALPHABET_CODE_POINT_LIMIT = 0x500
# Two-byte UTF-8 encodings of accented Latin-1 and Cyrillic letters, excluding the continuation bytes of × and ÷.
_LETTER_LEAD_BYTES = [0xC3, 0xD0, 0xD1]
_LETTER_CONTINUATION_BYTES = [
    byte for byte in range(0x80, 0xC0) if byte not in "×÷".encode()
]
_MAX_REMEMBERED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_LENGTH = 48

# Normalizers and pre-tokenizers that guarantee no token spans a segment boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_SPLITTERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` unless splitting texts into segments is known to be safe for this tokenizer."""
    spec = json.loads(definition)

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            spec[component].get(steps_key, [spec[component]]) if spec[component] else []
        )

    def is_supported_token(token: dict) -> bool:
        has_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        text = token["content"]
        return (
            not has_options
            and text[0] in _SPECIAL_OPENERS
            and not re.search(rf"[\s{_PUNCTUATION}]", text)
        )

    if not (
        spec["model"]["type"] == "BPE"
        and not spec["model"].get("dropout")
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_SPLITTERS
        and all(map(is_supported_token, spec["added_tokens"]))
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that split texts into words are supported"
        )


class SegmentTokenizer:
    """Apply a tokenizer's pipeline to one segment at a time."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        # Disable the library's cache: this module caches segments, and it would stay in worker memory after each task.
        tokenizer.model._resize_cache(0)
        self.merge = tokenizer.model.tokenize
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    def pre_tokens(self, segment: str) -> list[str]:
        """Split a segment into pre-tokens, the units BPE merges apply within. Each special token is one pre-token."""
        if self._is_plain_word(segment):
            return [segment.translate(self._spellings)]
        parts = self._around_special(segment)
        return [
            token
            for part in parts
            for token in ([part] if part in self._special else self._ordinary(part))
        ]

    def ids(self, segment: str) -> bytes:
        """Return a segment's token ids, serialized as 32-bit integers."""
        if self._is_plain_word(segment):
            return array(
                "I",
                [token.id for token in self.merge(segment.translate(self._spellings))],
            ).tobytes()
        ids = []
        for pre_token in self.pre_tokens(segment):
            if pre_token in self._special:
                ids.append(self._special[pre_token])
            else:
                ids += [token.id for token in self.merge(pre_token)]
        return array("I", ids).tobytes()

    def _ordinary(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalize(text))]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its normalized byte-level form."""
        letters = filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT)))
        probes = {letter: self._ordinary(f"x{letter}x") for letter in letters}
        translation_table = {
            ord(letter): tokens[0][1:-1]
            for letter, tokens in probes.items()
            if len(tokens) == 1
        }
        return translation_table | {ord(" "): self._ordinary(" x")[0][:-1]}

    @cached_property
    def _is_plain_word(self) -> Callable:
        return re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        ).fullmatch


class _SegmentCache(dict):
    """A bounded cache that memoizes a per-segment function.

    When full, it evicts the most recently added segments, because common words tend to be cached early.
    """

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, segment: str):
        result = self._compute(segment)
        if len(self) >= _MAX_REMEMBERED_SEGMENTS:
            for _ in range(len(self) // 4):
                self.popitem()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = result
        return result

    def of_each(self, segments: pa.Array, result_type: pa.DataType) -> pa.Array:
        encoded = segments.dictionary_encode()
        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(
            list(map(self.__getitem__, distinct_segments)), result_type
        ).take(encoded.indices)


def _byte_membership_mask(data: np.ndarray, members: bytes | list[int]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all segments and the offsets that delimit each text's segments.

    Texts are split before a space or newline that directly precedes a visible character, also after it if it is
    a newline, and between a letter and punctuation.
    """
    data, text_offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _byte_membership_mask(
        data[:-1], b" \n"
    ) & ~_byte_membership_mask(data[1:], _UNSAFE_LEAD_BYTES)
    # Ignore the lookahead at each text's last byte, since the following byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n"))
    is_letter_end = _byte_membership_mask(data, string.ascii_letters.encode()).copy()
    is_letter_end[1:] |= _byte_membership_mask(
        data[:-1], _LETTER_LEAD_BYTES
    ) & _byte_membership_mask(data[1:], _LETTER_CONTINUATION_BYTES)
    is_boundary[1:-1] |= is_letter_end[:-1] & _byte_membership_mask(
        data[1:], _PUNCTUATION.encode()
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, segment_offsets, pa.string()), np.searchsorted(
        segment_offsets, text_offsets
    )


def count_tokens(
    definition: str, whole_tokens: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the bytes, tokens, and tokens that needed no BPE merging in each ``(doc_id, text)`` row."""
    tokenizer = SegmentTokenizer(definition)

    def compute_packed_counts(segment: str) -> int:
        """Pack the total (low 32 bits) and whole-token (high 32 bits) counts so that one sum aggregates both."""
        counts = 0
        for pre_token in tokenizer.pre_tokens(segment):
            counts += (
                2**32 + 1
                if pre_token in whole_tokens
                else len(tokenizer.merge(pre_token))
            )
        return counts

    cache = _SegmentCache(compute_packed_counts)
    for batch in split_batches(batches):
        segments, text_offsets = _split_segments(batch["text"])
        packed_totals = np.diff(
            lengths_to_offsets(cache.of_each(segments, pa.int64()).to_numpy())[
                text_offsets
            ]
        )
        n_whole, n_tokens = np.divmod(packed_totals, 2**32)
        n_bytes = np.diff(to_flat_bytes(batch["text"])[1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
                "n_whole": n_whole,
            }
        )


def encode_batches(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize ``(doc_id, text)`` batches, yielding document ids, concatenated token ids and document offsets."""
    cache = _SegmentCache(SegmentTokenizer(definition).ids)
    for batch in split_batches(batches):
        segments, text_offsets = _split_segments(batch["text"])
        data, segment_offsets = to_flat_bytes(cache.of_each(segments, pa.binary()))
        doc_offsets = segment_offsets[text_offsets] // ID_TYPE.itemsize
        ids = np.insert(data.view(np.uint32), doc_offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        yield batch["doc_id"], ids, doc_offsets + np.arange(len(doc_offsets))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as binary values of little-endian unsigned 32-bit integers."""
    return from_flat_bytes(ids.view(np.uint8), offsets * ID_TYPE.itemsize, pa.binary())


def cut_into_pieces(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``(doc_id, text)`` rows into chunks of ``capacity`` ids. A document's first chunk may be shorter."""
    for doc_ids, ids, doc_offsets in encode_batches(definition, end_id, batches):
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(chunk_counts)[doc_index]
        )
        end = doc_lengths[doc_index] - capacity * (
            chunk_counts[doc_index] - 1 - chunk_index
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": serialize_token_ids(ids, lengths_to_offsets(end - start)),
            }
        )
