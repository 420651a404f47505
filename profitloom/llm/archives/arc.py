"""Reader for ARC file format versions 1 and 2.

A file starts with a `filedesc://` record whose first field is the version. Each record consists of
a header line followed by the number of bytes declared in that header:

    1   URL IP-address Archive-date Content-type Archive-length
    2   URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename
        Archive-length
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote_from_bytes

from profitloom.llm.archives.streams import GZIP_ERRORS, read_up_to

# Legacy crawlers left spaces in URLs and content types, and sometimes omitted the seconds.
_COMMON_HEADER_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>\S++) (?P<date>\d{12}(?:\d\d)?) (?P<type>.+?)"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_HEADER_PATTERN
        + rb" (?:\d++|-) \S++ \S++ (?:\d++|-) \S++ (?P<length>\d{1,18})\r?\n"
    ),
}
_PRINTABLE = bytes(range(0x21, 0x7F))


class ArcRecord(NamedTuple):
    url: str
    ip: str
    captured_at: str
    media_type: str
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")


class CorruptSegment(NamedTuple):
    """A file segment that could not be parsed as a record."""

    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield records in order. After a malformed header, resume at the next valid one."""
    version, skipped_bytes = 1, 0
    try:
        for line in stream:
            header = _parse_header(
                line, (2, 1) if line.startswith(b"filedesc:") else (version,)
            )
            if header is None:
                skipped_bytes += len(line.strip())
                continue
            if skipped_bytes:
                yield CorruptSegment(f"{skipped_bytes} bytes outside any record")
            *fields, length = header
            content, skipped_bytes = read_up_to(stream, length), 0
            record = ArcRecord(*fields, content, truncated=len(content) < length)
            if record.describes_file:
                version = 2 if content.startswith(b"2 ") else 1
            yield record
    except GZIP_ERRORS as error:
        yield CorruptSegment(f"the rest cannot be decompressed: {error}")
    if skipped_bytes:
        yield CorruptSegment(f"{skipped_bytes} bytes outside any record")


def _parse_header(
    line: bytes, versions: tuple[int, ...]
) -> tuple[str, str, str, str, int] | None:
    match = next(
        filter(None, (_HEADER_PATTERNS[v].fullmatch(line) for v in versions)), None
    )
    if match is None:
        return None
    date = match["date"].decode()
    try:
        captured_at = dt.datetime.fromisoformat(f"{date[:8]}T{date[8:]}")
    except ValueError:
        return None
    ip, media_type = (match[name].decode("ascii", "replace") for name in ("ip", "type"))
    url = quote_from_bytes(match["url"], _PRINTABLE)
    return url, ip, f"{captured_at.isoformat()}Z", media_type, int(match["length"])
