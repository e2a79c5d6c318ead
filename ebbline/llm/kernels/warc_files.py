"""Split WARC files into records, preserving their exact bytes."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

from ebbline.llm.kernels.arrays import CHUNK_BYTES

RECORD_SCHEMA = "header binary, payload binary"
BLANK_LINE = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"


def split_files(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse plain or gzipped WARC files and yield their records in batches of a few megabytes."""
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].to_pylist()
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(_GZIP_MAGIC)
                else io.BytesIO(content)
            )
            records, buffered_bytes = [], 0
            for header, payload in _iter_records(stream, path):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records)


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) for each record, where the header holds the WARC headers and any HTTP headers."""
    while first_line := stream.readline():
        lines = [first_line]
        while first_line.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"{path} has a damaged record before byte {stream.tell()}")
        http_header_end = block.find(BLANK_LINE) if _HTTP_BLOCK.search(header) else -1
        payload_start = http_header_end + len(BLANK_LINE) if http_header_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
