"""Count and score the byte trigrams of words, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedtide.llm.kernels.buffers import to_flat_bytes, split_batches

NUM_BUCKETS = 2**16

_SPACE_BYTE = ord(" ")
# Treat every non-letter ASCII character as a word separator.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each word byte, and the offsets that delimit each text."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    data, text_offsets = to_flat_bytes(padded)
    letters = data.tobytes().translate(_LETTERS_ONLY) + b"   "
    windows = np.ndarray(len(data), "<u4", letters, strides=(1,))
    in_word = np.frombuffer(letters, np.uint8)[1 : len(data) + 1] != _SPACE_BYTE
    # Multiplicative hashing: shift out the fourth byte, then keep the upper 16 bits of the product.
    buckets = (windows[in_word] << np.uint32(8)) * np.uint32(0x9E3779B1) >> np.uint32(
        16
    )
    counts = np.add.reduceat(in_word, text_offsets[:-1], dtype=np.int64)
    return buckets.astype(np.intp), np.concatenate([[0], np.cumsum(counts)])


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's ``(label, text)`` rows into ``(label, bucket, count)`` trigram counts."""
    counts_by_label = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for batch in split_batches(batches):
        for label in batch["label"].unique():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts_by_label[label.as_py()] += np.bincount(
                buckets, minlength=NUM_BUCKETS
            )
    for label, counts in counts_by_label.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": np.full(len(nonzero), label),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def score_texts(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``has_words`` and ``scores``, its summed trigram weights for each row of ``weights``."""
    for batch in split_batches(batches):
        buckets, offsets = _hash_trigrams(batch["text"])
        has_words = np.diff(offsets) > 0
        scores = np.zeros((batch.num_rows, len(weights)))
        for label, label_weights in enumerate(weights):
            scores[has_words, label] = np.add.reduceat(
                label_weights.take(buckets), offsets[:-1][has_words]
            )
        score_lists = pa.FixedSizeListArray.from_arrays(
            scores.ravel(), len(weights)
        ).cast(pa.list_(pa.float64()))
        yield batch.drop_columns("text").append_column(
            "has_words", pa.array(has_words)
        ).append_column("scores", score_lists)
