"""Tests for ARC parsing and ARC-to-WARC conversion. All archives and addresses are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from clicktraits.llm import warc
from clicktraits.llm.arc import CorruptArchiveError, read_records, split_http

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\n\xff"
)


def make_arc_record(
    url: bytes, content: bytes, version: int = 1, date: bytes = b"19970102030405"
) -> bytes:
    v2_fields = b" 200 - - 0 some.arc" if version == 2 else b""
    return b"%b 192.0.2.1 %b text/html; x=y%b %d\n%b\n" % (
        url,
        date,
        v2_fields,
        len(content),
        content,
    )


def make_arc_file_header(version: int) -> bytes:
    return make_arc_record(
        b"filedesc://some.arc",
        b"%d 0 test\nURL ... Archive-length\n" % version,
        version,
    )


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "old crawl"
    (archive_dir / "deeper").mkdir(parents=True)
    v1_records = [
        make_arc_record(
            b"http://a.example/late copy", HTTP_HEADERS + b"shared", date=b"2001"
        ),
        make_arc_record(b"http://a.example/odd", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        make_arc_record(
            b"http://a.example/long", HTTP_HEADERS + b"0123456789" * 500_000
        ),
        make_arc_record(b"ftp://a.example/file", b"shared"),
        *[make_arc_record(b"http://a.example/empty", HTTP_HEADERS)] * 50,
    ]
    v2_records = [
        make_arc_file_header(2),
        make_arc_record(b"http://b.example/early", HTTP_HEADERS + b"shared", 2),
    ]
    (archive_dir / "some.arc").write_bytes(
        make_arc_file_header(1) + b"".join(v1_records)
    )
    (archive_dir / "deeper" / "some.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (archive_dir / "notes.txt").write_text("no archive")
    return archive_dir


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_by_version_and_content_by_declared_length(version):
    body = make_arc_record(
        b"http://a.example/caf\xe9 menu", HEADER_LIKE_PAYLOAD, version, b"199701021530"
    )
    data = (
        make_arc_file_header(version)
        + body
        + b"\n"
        + make_arc_record(b"dns:a.example", b"", version)
    )
    file_header, page, dns_record = read_records(io.BytesIO(data))
    assert file_header.describes_file and file_header.date == "1997-01-02T03:04:05Z"
    assert (page.url, page.date, page.mime) == (
        "http://a.example/café menu",
        "1997-01-02T15:30:00Z",
        "text/html; x=y",
    )
    assert (page.version, page.content, dns_record.content) == (
        version,
        HEADER_LIKE_PAYLOAD,
        b"",
    )
    assert data[dns_record.offset :].startswith(b"dns:")


@pytest.mark.parametrize(
    ("data", "reason"),
    [
        (make_arc_record(b"http://a.example/", b"x"), "no known ARC version"),
        (
            make_arc_file_header(2) + make_arc_record(b"http://a.example/", b"x"),
            "not a header line of version 2",
        ),
        (
            make_arc_file_header(1)
            + make_arc_record(b"http://a.example/", b"0123456789")[:-5],
            "10 bytes are declared, but 6",
        ),
        (
            make_arc_file_header(1)
            + make_arc_record(b"http://a.example/", b"x", date=b"19971399"),
            "month",
        ),
        (make_arc_file_header(1) + b"rubbish\n", "declares no length"),
        (gzip.compress(make_arc_file_header(1))[:-12], "ended before"),
    ],
    ids=[
        "no_description",
        "other_version",
        "cut_short",
        "bad_date",
        "no_length",
        "cut_gzip",
    ],
)
def test_corrupt_archive_raises_descriptive_error(data, reason):
    with pytest.raises(CorruptArchiveError, match=reason):
        list(read_records(io.BytesIO(data)))


@pytest.mark.parametrize("version", [1, 2])
def test_space_delimited_number_in_url_is_not_parsed_as_date(version):
    url = "http://a.example/annual report 1996 final.html"
    _, page = read_records(
        io.BytesIO(
            make_arc_file_header(version) + make_arc_record(url.encode(), b"x", version)
        )
    )
    assert (page.url, page.ip, page.date, page.mime) == (
        url,
        "192.0.2.1",
        "1997-01-02T03:04:05Z",
        "text/html; x=y",
    )


def test_corrupt_length_does_not_cause_large_allocation():
    data = (
        make_arc_file_header(1)
        + b"http://a.example/ 192.0.2.1 19970102030405 text/html 3000000000\nx\n"
    )
    tracemalloc.start()
    try:
        with pytest.raises(
            CorruptArchiveError, match="3000000000 bytes are declared, but 2"
        ):
            list(read_records(io.BytesIO(data)))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 32 << 20


def write_warc_file(output_dir, fields: bytes) -> str:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2001-01-01T00:00:00Z\r\n"
    (output_dir / "other.warc").write_bytes(header + fields + b"\r\nabc\r\n\r\n")
    return (output_dir / "other.warc").as_uri()


def test_parses_warc_header_continuation_lines(tmp_path):
    fields = b"WARC-Target-URI:\r\n http://a.example/\r\nContent-Length: 3\r\nX-Note: no\r\n\tContent-Length: 9\r\n"
    (row,) = warc._read_warc_rows(write_warc_file(tmp_path, fields))
    assert (row["url"], row["payload"]) == ("http://a.example/", b"abc")


@pytest.mark.parametrize(
    "fields", [b"", b"Content-Length: -1\r\n", b"Content-Length: many\r\n"]
)
def test_rejects_warc_record_without_valid_content_length(tmp_path, fields):
    with pytest.raises(CorruptArchiveError, match="other.warc has a record without"):
        list(warc._read_warc_rows(write_warc_file(tmp_path, fields)))


def test_http_payload_starts_after_first_blank_line():
    assert split_http(b"HTTP/1.0 200 OK\n\n\n\nx") == (b"HTTP/1.0 200 OK\n\n", b"\n\nx")
    assert split_http(b"<html>\n\nx") == (b"", b"<html>\n\nx")


def test_round_trip_preserves_and_deduplicates_payloads(
    spark, archives, tmp_path, both_plans
):
    manifest = warc.convert_arc(spark, str(archives), str(tmp_path / "new")).collect()
    assert sorted(manifest) == [
        ("deeper/some.arc.gz.warc.gz", 3, 0, None),
        ("some.arc.warc.gz", 56, 50, None),
    ]

    records = warc.resolve_revisits(
        warc.read_warc(spark, str(tmp_path / "new")), ["url", "payload"]
    ).collect()
    assert len({row.record_id for row in records}) == len(records)
    captures = [
        row for row in records if row.record_type not in ("warcinfo", "metadata")
    ]
    assert all(
        row.payload_digest == sha1_digest((row.original or row).payload)
        for row in captures
    )
    assert Counter(
        (row.url, row.record_type, row.payload, row.original and row.original.url)
        for row in captures
    ) == {
        ("http://a.example/late%20copy", "revisit", b"", "http://b.example/early"): 1,
        ("http://a.example/odd", "response", HEADER_LIKE_PAYLOAD, None): 1,
        ("http://a.example/long", "response", b"0123456789" * 500_000, None): 1,
        ("ftp://a.example/file", "resource", b"shared", None): 1,
        ("http://a.example/empty", "response", b"", None): 1,
        ("http://a.example/empty", "revisit", b"", "http://a.example/empty"): 49,
        ("http://b.example/early", "response", b"shared", None): 1,
    }


def test_output_is_deterministic_gzip_members_with_correct_lengths_and_digests(
    spark, archives, tmp_path
):
    for name in ("first", "second"):
        warc.convert_arc(
            spark,
            str(archives),
            str(tmp_path / name),
            original_by=["url"],
            min_revisit_bytes=1,
        )
    data, rerun = (
        (tmp_path / name / "deeper" / "some.arc.gz.warc.gz").read_bytes()
        for name in ("first", "second")
    )
    assert data == rerun
    record_types = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n(.+?): ([^\r]*)", header.decode()))
        data = decompressor.unused_data
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Block-Digest"] == sha1_digest(body[:-4])
            and fields["WARC-Date"] == "1997-01-02T03:04:05Z"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        record_types.append(fields["WARC-Type"])
    assert (
        record_types == ["warcinfo", "metadata", "revisit"]
        and fields["WARC-Profile"] == warc.REVISIT_PROFILE
    )
    assert (
        warc.read_warc(spark, str(tmp_path / "first"), payloads=False)
        .where("record_type = 'revisit'")
        .count()
        == 1
    )


def test_corrupt_file_fails_in_strict_mode_and_is_partially_converted_otherwise(
    spark, tmp_path
):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "cut.arc").write_bytes(
        (
            make_arc_file_header(1)
            + make_arc_record(b"http://a.example/", HTTP_HEADERS + b"x") * 2
        )[:-9]
    )
    with pytest.raises(PySparkException, match="cut.arc is damaged"):
        warc.convert_arc(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    (entry,) = warc.convert_arc(
        spark, str(tmp_path / "old"), str(tmp_path / "new"), strict=False
    ).collect()
    assert entry.records == 3 and "bytes are declared" in entry.damage


def test_empty_input_returns_no_records(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert warc.convert_arc(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).isEmpty()
    assert warc.read_warc(spark, str(tmp_path / "new")).isEmpty()
