"""Serialize ARC records as WARC 1.1, and read WARC records."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from profitloom.llm.archives.arc import ArcRecord
from profitloom.llm.archives.streams import digest, read_up_to, split_http_response

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class RevisitTarget(NamedTuple):
    """The original response that a revisit record refers to."""

    record_id: str
    url: str
    captured_at: str


def record_id(
    archive: str, record_number: int, record: ArcRecord, payload_digest: str
) -> str:
    """Return a deterministic UUIDv5 record ID, so reconverting an archive gives the same IDs."""
    name = (
        f"{archive}#{record_number} {record.url} {record.captured_at} {payload_digest}"
    )
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def record_type(record: ArcRecord) -> str:
    if record.describes_file:
        return "warcinfo"
    is_response = record.content.startswith(b"HTTP/") or record.url.startswith("dns:")
    return "response" if is_response else "resource"


def to_warc(
    archive: str, record_number: int, record: ArcRecord, original: RevisitTarget | None
) -> bytes:
    """Serialize a record as one gzip member. Revisits keep HTTP headers but omit the payload."""
    http_headers, payload = split_http_response(record.content)
    payload_digest = digest(payload)
    block = http_headers if original else record.content
    fields = {
        "WARC-Type": "revisit" if original else record_type(record),
        "WARC-Record-ID": record_id(archive, record_number, record, payload_digest),
        "WARC-Date": record.captured_at,
    }
    if record.describes_file:
        summary = b" ".join(record.content.split())
        block = b"converted-from: %b\r\narc-version-block: %b\r\n" % (
            record.url.encode(),
            summary,
        )
        fields["Content-Type"] = "application/warc-fields"
    else:
        fields |= {
            "WARC-Target-URI": record.url,
            "WARC-IP-Address": record.ip.strip("0.-") and record.ip,
            "WARC-Payload-Digest": f"sha1:{payload_digest}",
            "WARC-Truncated": record.truncated and "unspecified",
            "Content-Type": (
                "application/http; msgtype=response"
                if http_headers
                else record.media_type
            ),
        }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": original.captured_at,
        }
    fields |= {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), 1, mtime=0
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Validates the block's length and, if present, its SHA-1 digest.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while field := stream.readline().decode(errors="replace").strip():
            name, _, value = field.partition(":")
            fields[name.lower()] = value.strip()
        block = read_up_to(stream, length := int(fields["content-length"]))
        algorithm, _, declared_digest = fields.get("warc-block-digest", "").partition(
            ":"
        )
        if len(block) < length or (
            algorithm == "sha1" and declared_digest != digest(block)
        ):
            raise ValueError(f"the block of {fields.get('warc-record-id')} is damaged")
        yield fields, block
