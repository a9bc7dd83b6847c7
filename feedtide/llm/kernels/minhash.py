"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from feedtide.llm.kernels.buffers import lengths_to_offsets, split_batches

# Size of the permutation domain. The resulting 4 MB table fits in the CPU cache.
_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 512


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per sequence, where the i-th column holds the i-th element of every sequence."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = _splitmix64(hashes + column)
    return hashes


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as sorted 64-bit hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingles = _hash_sequences(np.roll(word_hashes, -shift) for shift in range(width))
    for start, stop in pairwise(text_offsets.tolist()):
        if stop - start >= width:
            hashes = np.sort(shingles[start : stop - width + 1])
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        else:
            yield (
                _hash_sequences(word_hashes[start:stop, None])
                if stop > start
                else word_hashes[:0]
            )


class CirculantMinHash:
    """Compute MinHash signatures using two permutations.

    The first randomizes the set's positions in the universe. Coordinate ``k`` is the set's minimum under
    the second, circularly shifted by ``k`` positions. A shingle's values for all coordinates therefore
    form one contiguous slice of a lookup table, which avoids evaluating a hash function per coordinate.
    """

    def __init__(self, num_hashes: int):
        seeds = np.arange(2 * _UNIVERSE_SIZE, dtype=np.uint64).reshape(
            2, _UNIVERSE_SIZE
        )
        self._scatter, permutation = (
            np.argsort(_splitmix64(row)).astype(np.int32) for row in seeds
        )
        self._shifts = sliding_window_view(
            np.concatenate([permutation, permutation[: num_hashes - 1]]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self._scatter[(shingles % np.uint64(_UNIVERSE_SIZE)).view(np.int64)]
        minima = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima


def _to_hash_list_array(hash_arrays: list[np.ndarray] | np.ndarray) -> pa.Array:
    offsets = pa.array(
        lengths_to_offsets([len(hashes) for hashes in hash_arrays]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def sketch(
    width: int, bands: int, band_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``fingerprint`` and LSH ``buckets``, one per band."""
    minhash = CirculantMinHash(bands * band_rows)
    for batch in split_batches(batches):
        shingle_sets = list(compute_shingle_sets(batch["text"], width))
        buckets = []
        for start in range(0, len(shingle_sets), _SHINGLE_BATCH_SIZE):
            signatures = np.array(
                [
                    minhash.signature(shingles)
                    for shingles in shingle_sets[start : start + _SHINGLE_BATCH_SIZE]
                ]
            )
            rows = (
                signatures.astype(np.uint64)
                .reshape(-1, band_rows, bands)
                .swapaxes(0, 1)
            )
            buckets.extend(
                _hash_sequences([np.arange(1, bands + 1, dtype=np.uint64), *rows])
            )
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "fingerprint",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )
            .append_column("buckets", _to_hash_list_array(buckets))
        )


def full_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its full set of ``shingles``."""
    for batch in split_batches(batches):
        shingle_sets = list(compute_shingle_sets(batch["text"], width))
        yield batch.drop_columns("text").append_column(
            "shingles", _to_hash_list_array(shingle_sets)
        )
