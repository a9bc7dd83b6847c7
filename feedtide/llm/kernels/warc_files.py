"""Streaming reader that splits WARC files into records."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

_BATCH_BYTES = 8 * 2**20
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")


def _iter_records(stream: io.BufferedReader) -> Iterator[bytes]:
    """Yield each record's header and content block, skipping bytes between records and keeping truncated records."""
    for line in stream:
        if line.startswith(b"WARC/"):
            chunks = [line]
            while chunks[-1].strip():
                chunks.append(stream.readline())
            length_match = _CONTENT_LENGTH_PATTERN.search(b"".join(chunks))
            remaining_bytes = int(length_match[1]) if length_match else 0
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
            ):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            yield b"".join(chunks)


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the file at each ``path`` into ``record`` rows, decompressing files whose names end in ``.gz``."""
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for uri in batch["path"].to_pylist():
            filesystem, path = FileSystem.from_uri(uri)
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                for record in _iter_records(stream):
                    buffered_records.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            {"record": pa.array(buffered_records, pa.binary())}
                        )
                        buffered_records, buffered_bytes = [], 0
    if buffered_records:
        yield pa.record_batch({"record": pa.array(buffered_records, pa.binary())})
