"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from profitloom.llm.archives.convert import convert_arc_to_warc, read_warc_records
from tests.llm.corpus import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# A payload containing bytes that look like ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = b"a\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff"


def make_arc_record(
    url, content, date="19961104142103", extra="", media_type="text/html"
):
    header = f"{url} 192.0.2.7 {date} {media_type}{extra} {len(content)}\n"
    return header.encode() + content + b"\n"


def make_version_block(version, extra=""):
    content = b"%d 0 Somewhere\nURL IP-address Archive-date\n\n" % version
    return make_arc_record(
        "filedesc://x.arc", content, extra=extra, media_type="text/plain"
    )


@pytest.fixture
def convert(spark, tmp_path, out_dir):
    def run_conversion(files, target_dir=out_dir, **options):
        for name, content in files.items():
            (tmp_path / "arc" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "arc" / name).write_bytes(content)
        errors = collect_sorted_rows(
            convert_arc_to_warc(spark, str(tmp_path / "arc"), target_dir, **options)
        )
        return (
            sorted(read_warc_records(spark, target_dir, payloads=True).collect()),
            errors,
        )

    return run_conversion


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(convert, out_dir):
    v2_fields = " 200 fac069 - 0 x.arc"
    v1_archive = make_version_block(1) + make_arc_record(
        "http://a.example/my page", HTTP_HEADER + ADVERSARIAL_PAYLOAD
    )
    v1_archive += make_arc_record(
        "ftp://a.example/f", b"", date="199611041421"
    ) + make_arc_record("dns:a.example", b"A")
    large_record = make_arc_record(
        "http://b.example/", HTTP_HEADER + b"b" * 3**14, extra=v2_fields
    )
    v2_records = [make_version_block(2, v2_fields), large_record]
    files = {
        "a.arc": v1_archive,
        "_old/b.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "a.txt": v1_archive,
    }
    records, errors = convert(files)
    assert not errors
    assert [
        (r.record_type, r.url, r.captured_at, r.payload) for r in records if r.number
    ] == [
        ("response", "http://b.example/", "1996-11-04T14:21:03Z", b"b" * 3**14),
        (
            "response",
            "http://a.example/my%20page",
            "1996-11-04T14:21:03Z",
            ADVERSARIAL_PAYLOAD,
        ),
        ("resource", "ftp://a.example/f", "1996-11-04T14:21:00Z", b""),
        ("response", "dns:a.example", "1996-11-04T14:21:03Z", b"A"),
    ]
    assert [r.record_type for r in records if not r.number] == ["warcinfo"] * 2
    assert len({r.record_id for r in records}) == 6
    warc_bytes = gzip.decompress(Path(out_dir, "a.arc.warc.gz").read_bytes())
    for field, content in (
        (b"Payload", ADVERSARIAL_PAYLOAD),
        (b"Block", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
    ):
        digest = base64.b32encode(hashlib.sha1(content).digest())
        assert b"WARC-%b-Digest: sha1:%b\r\n" % (field, digest) in warc_bytes
    assert convert(files, target_dir=f"{out_dir}-again")[0] == records


@pytest.mark.parametrize(("least", "revisits"), [(0, 40), (1, 39), (None, 0)])
def test_duplicate_payloads_become_revisits_of_earliest_capture(
    convert, least, revisits
):
    captures = [
        make_arc_record(f"http://a/{n}", HTTP_HEADER + b"same", f"{2040 - n}0101000000")
        for n in range(40)
    ]
    empty_record = make_arc_record("http://a/empty", HTTP_HEADER)
    files = {
        "1.arc": b"".join(captures[:20]) + empty_record * 2,
        "2.arc": b"".join(captures[20:]),
    }
    records, _ = convert(files, revisit_from_bytes=least)
    records_by_id = {r.record_id: r for r in records}
    revisit_records = [r for r in records if r.record_type == "revisit"]
    assert len(records_by_id) == 42 and len(revisit_records) == revisits
    for revisit in revisit_records:
        original = records_by_id[revisit.refers_to]
        assert original.url in ("http://a/39", "http://a/empty")
        assert (revisit.payload_digest, revisit.payload) == (
            original.payload_digest,
            b"",
        )


def test_reports_corrupt_records_and_converts_the_rest(convert):
    valid_records = [
        make_arc_record(f"http://a/{n}", HTTP_HEADER + b"page %d" % n) for n in range(4)
    ]
    invalid_date_record = make_arc_record("http://a/", b"x", date="19961399000000")
    files = {
        "a.arc": valid_records[0]
        + invalid_date_record
        + valid_records[1]
        + valid_records[2][:-4],
        "b.arc.gz": gzip.compress(valid_records[3])
        + gzip.compress(valid_records[0])[:30],
        "empty.arc": b"",
    }
    records, errors = convert(files)
    assert [r.payload for r in records] == [b"page 0", b"page 1", b"pag", b"page 3"]
    assert [row[:2] for row in errors] == [("a.arc", 1), ("a.arc", 3), ("b.arc.gz", 1)]


def test_read_fails_on_block_digest_mismatch(spark, convert, out_dir):
    convert({"a.arc": make_arc_record("http://a/", HTTP_HEADER + b"before")})
    warc_path = Path(out_dir, "a.arc.warc.gz")
    warc_path.write_bytes(
        gzip.decompress(warc_path.read_bytes()).replace(b"before", b"after!")
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc_records(spark, out_dir).collect()


def test_empty_input(convert):
    assert convert({}) == ([], [])
