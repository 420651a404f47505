"""Shared ARC and WARC helpers: gzip streams, bounded reads, HTTP payloads and digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from profitloom.llm.files import open_file

GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_CHUNK_BYTES = 1 << 20
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as a byte stream, without loading it all into memory."""
    with io.BufferedReader(open_file(address), _CHUNK_BYTES) as file:
        yield (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid preallocating for an untrusted length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Split content into HTTP headers and payload. Non-HTTP content has empty headers."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(content)) else len(content)
    )
    return content[:header_end], content[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
