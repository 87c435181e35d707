"""Tests for derived records and WARC file I/O. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import time

import pytest
from py4j.protocol import Py4JJavaError

from dwellscope.llm.web.derivatives import derive_from_record, derive_records
from dwellscope.llm.web.payloads import parse_html
from dwellscope.llm.web.warc import read_warc, write_warc

SAMPLE_HTML = (
    "<html><head><title>Caf&eacute;</title><script>var p = '</p>';</script></head><body>"
    "<!-- <p>hidden</p> --><P title='a > b'>One <b>bo</b>ld\n  line, 1 < 2<br>"
    '<a class=x href="/a?b&amp;c">Ünd</a> &lt;two&gt;'
)
EXPECTED_TEXT = "Café\nOne bold line, 1 < 2\nÜnd <two>"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{len(block)}>\r\n"
        "WARC-Target-URI: <http://site.test/>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record: bytes) -> tuple[dict[str, str], bytes]:
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4]


def test_derived_records_reference_source_and_preserve_headers():
    source = response(
        SAMPLE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER,
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Long: c\r\n d",
    )
    source_fields, source_block = parse_warc_record(source)
    metadata, conversion = rows = derive_from_record(source)
    for row, warc_type in zip(rows, ("metadata", "conversion"), strict=True):
        fields, block = parse_warc_record(row.record)
        assert fields["WARC-Type"] == row.warc_type == warc_type and row.problem is None
        assert (
            fields["WARC-Refers-To"] == row.refers_to == source_fields["WARC-Record-ID"]
        )
        assert fields["WARC-Target-URI"] == "http://site.test/"
        assert fields["WARC-Date"] == source_fields["WARC-Date"]
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1(block)
        assert fields["Source-Payload-Digest"] == sha1(SAMPLE_HTML.encode())
        assert fields["Source-Block-Digest"] == sha1(source_block)

    assert parse_warc_record(conversion.record)[1].decode() == EXPECTED_TEXT
    envelope = json.loads(parse_warc_record(metadata.record)[1])["Envelope"]
    assert envelope["WARC-Header-Metadata"] == source_fields
    assert envelope["Conversions"] == [conversion.record_id] != [metadata.record_id]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": "a, b",
        "X-Long": "c d",
    }
    assert http_metadata["HTML-Metadata"] == {"Title": "Café", "Links": ["/a?b&c"]}


def chunked(body: bytes) -> bytes:
    return b"".join(
        b"%x;x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:9], body[9:], b"")
    )


@pytest.mark.parametrize(
    ("record", "text", "problem"),
    [
        (
            response(
                SAMPLE_HTML.encode("latin-1"),
                f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1",
            ),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(
                SAMPLE_HTML.encode(), f"{HTML_CONTENT_TYPE_HEADER}; charset=unheard-of"
            ),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(
                chunked(gzip.compress(SAMPLE_HTML.encode())),
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(b"<b>\r\n\r\n\xff", "Content-Type: text/plain"),
            "<b>\r\n\r\n�",
            None,
        ),
        (response(b"", HTML_CONTENT_TYPE_HEADER), "", None),
        (
            response(b"old", HTML_CONTENT_TYPE_HEADER).replace(b"old", b"new"),
            "new",
            "digest mismatch",
        ),
        (response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (response(b"not packed", "Content-Encoding: gzip"), None, "unreadable payload"),
        (
            response(b"ff\r\ncut", "Transfer-Encoding: chunked"),
            None,
            "unreadable payload",
        ),
    ],
    ids=range(9),
)
def test_payload_decoding(record, text, problem):
    metadata, *conversions = derive_from_record(record)
    assert metadata.problem == problem
    assert [parse_warc_record(row.record)[1].decode() for row in conversions] == [
        text
    ] * (text is not None)


@pytest.mark.parametrize(
    "piece", ["<a ", "<a href='", "<!--", "<script>", '<p "x" ', "<title"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start = time.process_time()
    parse_html(piece * 100_000)
    assert time.process_time() - start < 5


def test_derive_records_handles_edge_cases_and_empty_input(spark):
    large_record = response(b"<p>word</p>" * 300_000, HTML_CONTENT_TYPE_HEADER)
    records = [
        None,
        b"",
        b"junk",
        large_record[:-9],
        response(b"", kind="request"),
        large_record,
        large_record,
    ]
    df = spark.createDataFrame(list(enumerate(records)), "key int, record binary")
    df = df.selectExpr("*", "'extra' AS problem", "'extra' AS date")
    rows = derive_records(df, keep=["key", "problem"]).collect()
    assert [(row.key, row.problem, row.record) for row in rows[:4]] == [
        (key, "malformed record", None) for key in range(4)
    ]
    assert [row.key for row in rows[4:]] == [5, 5, 6, 6] and rows[5][1:] == rows[7][1:]
    assert parse_warc_record(rows[5].record)[1].count(b"word") == 300_000
    assert derive_records(df.limit(0)).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    records = [
        response(body, HTML_CONTENT_TYPE_HEADER)
        for body in (bytes(range(256)), b"\r\n\r\nWARC/1.0\r\n", b"")
    ]
    df = spark.createDataFrame(
        [(record,) for record in [*records, None]], "record binary"
    )
    write_warc(df, f"{tmp_path}/crawl", compression)
    crawl_df = read_warc(spark, f"{tmp_path}/crawl")
    assert sorted(row.record for row in crawl_df.collect()) == sorted(records)

    write_warc(derive_records(crawl_df), f"{tmp_path}/derived", compression)
    derived = {row.record for row in read_warc(spark, f"{tmp_path}/derived").collect()}
    assert derived == {
        row.record for record in records for row in derive_from_record(record)
    }


def test_truncated_archive_returns_records_before_truncation(spark, tmp_path):
    record = response(b"text", HTML_CONTENT_TYPE_HEADER)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:40]
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        record,
        None,
    ]


@pytest.mark.parametrize("max_whole_bytes", [0, 10**9])
def test_streamed_and_whole_file_reads_return_same_records(
    spark, tmp_path, max_whole_bytes
):
    rng = random.Random(0)
    fragments = [b"\r", b"\n", b"\r\n", b"\xff", b"WARC/1.0"]
    bodies = [
        b"".join(rng.choices(fragments, k=size)) for size in [*range(300), 400_000]
    ]
    records = [response(body, HTML_CONTENT_TYPE_HEADER) for body in bodies]
    oversized_length_header = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % 10**30
    files = {
        "members.warc.gz": (b"".join(map(gzip.compress, records)), records),
        "solid.warc.gz": (gzip.compress(b"".join(records)), records),
        "unnamed": (gzip.compress(records[0]), records[:1]),
        "plain.warc": (b"".join(records[:9]), records[:9]),
        "unended.warc.gz": (gzip.compress(response(b"x")[:-4]), [response(b"x"), None]),
        "boastful.warc.gz": (
            gzip.compress(records[0] + oversized_length_header),
            [records[0], None],
        ),
        "empty.warc.gz": (gzip.compress(b""), []),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path), max_whole_bytes).collect()
    for name, (_, expected) in files.items():
        assert [row.record for row in rows if row.path.endswith(name)] == expected


def test_streamed_read_of_truncated_gzip_fails_unless_ignoring_corrupt_files(
    spark, tmp_path
):
    record = response(b"text", HTML_CONTENT_TYPE_HEADER)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:40]
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_warc(spark, str(tmp_path), max_whole_bytes=0).collect()
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    try:
        rows = read_warc(spark, str(tmp_path), max_whole_bytes=0).collect()
    finally:
        spark.conf.unset("spark.sql.files.ignoreCorruptFiles")
    assert [row.record for row in rows] == [record, None]
