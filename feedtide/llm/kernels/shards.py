"""The shard file format for token ids. All integers are little-endian.

blocks          Token ids of complete documents, ``bits`` bits each, least significant bit first. Each
                block is padded to a multiple of eight ids so that it ends on a byte boundary.
doc_ids         int64 per document, 0 if the document id is null
has_id          int64 per document, 1 or 0
doc_starts      int64 per document, plus one for the end: token offset within this shard
block_starts    int64 per block, plus one for the end: token offset within this shard
block_offsets   int64 per block, plus one for the end: byte offset within this shard
footer          int64 bits, int64 documents, int64 blocks, and the eight magic bytes ``TOKBITS1``
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from feedtide.llm.kernels.buffers import lengths_to_offsets
from feedtide.llm.kernels.tokenizing import ID_TYPE, encode_batches, serialize_token_ids

_MAGIC = b"TOKBITS1"
_FOOTER_FORMAT = "<3q8s"
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8
_WORD_BYTES = 8


def _iter_lanes(
    groups: np.ndarray, bits: int
) -> Iterator[tuple[int, np.ndarray, np.uint64]]:
    """Yield each lane (position in a group), a view of the 64-bit words holding its ids, and its bit shift."""
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        yield lane, groups[:, byte_offset : byte_offset + _WORD_BYTES].view("<u8")[
            :, 0
        ], np.uint64(shift)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each, zero-padded to a multiple of eight ids."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    values = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    groups = np.zeros((len(values), bits + _WORD_BYTES), np.uint8)
    for lane, words, shift in _iter_lanes(groups, bits):
        words |= values[:, lane].astype(np.uint64) << shift
    return groups[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of eight ids, including any padding."""
    groups = np.pad(
        np.frombuffer(data, np.uint8).reshape(-1, bits), ((0, 0), (0, _WORD_BYTES))
    )
    values = np.empty((len(groups), _IDS_PER_GROUP), ID_TYPE)
    for lane, words, shift in _iter_lanes(groups, bits):
        values[:, lane] = words >> shift & np.uint64(2**bits - 1)
    return values.ravel()


class TokenShard:
    """Random-access reader for a token shard file. Only the index is held in memory."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri)
        self._file = filesystem.open_input_file(path)
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        index_end = self._file.size() - footer_bytes
        footer = self._file.read_at(footer_bytes, index_end) if index_end >= 0 else b""
        if not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a whole token shard")
        self.bits, n_documents, n_blocks, _ = struct.unpack(_FOOTER_FORMAT, footer)
        offsets = lengths_to_offsets(
            [n_documents, n_documents, n_documents + 1, n_blocks + 1, n_blocks + 1]
        )
        index_bytes = int(offsets[-1]) * _WORD_BYTES
        index = np.frombuffer(
            self._file.read_at(index_bytes, index_end - index_bytes), "<i8"
        )
        doc_ids, has_id, self.doc_starts, self.block_starts, self._block_offsets = (
            np.split(index, offsets[1:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the bytes that contain them."""
        if not 0 <= start <= stop <= self.block_starts[-1]:
            raise IndexError(
                f"ids {start} to {stop} are outside a shard of {self.block_starts[-1]}"
            )
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block = np.searchsorted(self.block_starts, start, "right") - 1
            count = min(stop, self.block_starts[block + 1]) - start
            group, offset_in_group = divmod(
                start - self.block_starts[block], _IDS_PER_GROUP
            )
            n_groups = -(-(offset_in_group + count) // _IDS_PER_GROUP)
            data = self._file.read_at(
                n_groups * self.bits, self._block_offsets[block] + group * self.bits
            )
            chunks.append(
                unpack(data, self.bits)[offset_in_group : offset_in_group + count]
            )
            start += count
        return np.concatenate(chunks)

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in this shard."""
        return self.ids(self.doc_starts[doc_index], self.doc_starts[doc_index + 1])


def write_shards(
    definition: str,
    end_id: int,
    bits: int,
    folder: str,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and write a task's ``(doc_id, text)`` rows in order, yielding one summary row per completed shard.

    Each task attempt uses unique file names, so a retry never collides with a partially written file.
    """
    filesystem, path = FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    blocks = encode_batches(definition, end_id, batches)
    for shard_index, first_block in enumerate(blocks):
        file_name = f"{partition_id:07}-{shard_index:04}-{uuid.uuid4().hex}.bin"
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            summary = _write_shard(
                file, chain([first_block], blocks), bits, shard_tokens
            )
        summary_columns = {
            column: pa.array([value], pa.int64()) for column, value in summary.items()
        }
        yield pa.record_batch({"file": [file_name], **summary_columns})


def _write_shard(
    file: pa.NativeFile, blocks: Iterator[tuple], bits: int, shard_tokens: int
) -> dict[str, int | None]:
    doc_id_arrays = []
    doc_lengths = []
    block_starts = [0]
    block_offsets = [0]
    for doc_ids, ids, doc_offsets in blocks:
        file.write(pack(ids, bits))
        # Copy the document ids: a slice would keep the entire batch in memory, including its text.
        doc_id_arrays.append(pa.concat_arrays([doc_ids]))
        doc_lengths.append(np.diff(doc_offsets))
        block_starts.append(block_starts[-1] + len(ids))
        block_offsets.append(file.tell())
        if block_starts[-1] >= shard_tokens:
            break
    doc_ids = pa.concat_arrays(doc_id_arrays)
    doc_starts = lengths_to_offsets(np.concatenate(doc_lengths))
    for section in (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        doc_starts,
        block_starts,
        block_offsets,
    ):
        file.write(np.asarray(section).astype("<i8").tobytes())
    file.write(
        struct.pack(_FOOTER_FORMAT, bits, len(doc_ids), len(block_starts) - 1, _MAGIC)
    )
    return {
        "first_doc_id": doc_ids[0].as_py(),
        "last_doc_id": doc_ids[-1].as_py(),
        "n_documents": len(doc_ids),
        "n_tokens": block_starts[-1],
    }


def read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each ``(file, start)`` shard into ``(doc_id, start, n_tokens, ids)`` document rows, one batch per block."""
    for shard_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with TokenShard(f"{folder}/{shard_info['file']}") as shard:
            for first_doc, end_doc in pairwise(
                np.searchsorted(shard.doc_starts, shard.block_starts)
            ):
                offsets = shard.doc_starts[first_doc : end_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[first_doc:end_doc],
                        "start": shard_info["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": serialize_token_ids(
                            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
