"""Zero-copy conversions between Arrow string or binary arrays and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 2**20


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        values.offset :
    ][: len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from concatenated bytes and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about 1 MB of ``text``, plus at most one extra row."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = to_flat_bytes(batch["text"])[1][:-1] // _SLICE_BYTES
            slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, stop in pairwise([*slice_starts, batch.num_rows]):
                yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
