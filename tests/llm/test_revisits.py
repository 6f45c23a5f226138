"""Tests for WARC parsing and revisit resolution. All archives are synthetic, some deliberately corrupt."""

import gzip
import random
from datetime import UTC, datetime

from pyspark.sql.functions import col

from loadgate.llm.revisits import canonical_url, resolve_revisits
from loadgate.llm.warc_records import parse_records, split_records
from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_dicts, collect_sorted_tuples

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(warc_type, record_id, url, epoch_s, block, *fields):
    date = (
        ""
        if epoch_s is None
        else f"{datetime.fromtimestamp(epoch_s, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-date: {date}",
    ]
    header_lines += [
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


def response(record_id, url, epoch_s, *headers, body=b"body", status=200, fields=()):
    return record(
        "response", record_id, url, epoch_s, http(status, headers, body), *fields
    )


def revisit(record_id, url, epoch_s, *headers):
    return record("revisit", record_id, url, epoch_s, http(304, headers), NOT_MODIFIED)


def parse_and_resolve_revisits(spark, records):
    raw_df = spark.createDataFrame(
        [(rec,) for rec in records], "record binary"
    ).repartition(3)
    return resolve_revisits(
        with_conflicting_columns(parse_records(with_conflicting_columns(raw_df)))
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.Example.COM:443/Path?b=2&utm_source=x&a=1#top": "example.com/Path?a=1&b=2",
        "http://example.com.": "example.com/",
        "http://example.com:8080?gclid=1": "example.com:8080/",
        "http://example.com/a//b/?q=/c?d": "example.com/a//b/?q=/c?d",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_classifies_revisit_outcomes(spark):
    monday = "Last-Modified: Mon, 06 Jan 2025"
    tuesday = "Last-Modified: Tue, 07 Jan 2025"
    url = "http://a.example/é"
    records = [
        revisit("early", url, 5, 'ETag: "1"'),
        *[response("v1", url, 10, 'ETag: "1"', monday, body=b"one")] * 2,
        revisit("same instant", url, 10, 'ETag: "1"'),
        *[revisit("weak", "https://www.A.example:443/é#x", 20, 'etag: W/"1"')] * 2,
        response("gone", url, 21, status=404),
        response("cut", url, 22, 'ETag: "9"', fields=["WARC-Truncated: length"]),
        response("torn", url, 23, 'ETag: "9"', body=b"x" * 50)[:-20],
        response("as response", url, 24, monday, status=304, body=b""),
        record("revisit", "bare", url, 25, b"", NOT_MODIFIED),
        record("revisit", "other profile", url, 26, http(200, [])),
        response("v2a", url, 90_000, 'ETag: "2"', tuesday, body=b"a"),
        response("v2b", url, 90_000, 'ETag: "2"', tuesday, body=b""),
        revisit("stale", url, 190_000, 'ETag: "1"', tuesday),
        revisit("tie", url, 190_000, 'ETag: "2"'),
        revisit("no date", url, None),
        revisit("no url", "", 30),
        None,
        b"",
        b"\xff\xfe not a record\r\n\r\n",
    ]
    assert collect_sorted_tuples(
        parse_and_resolve_revisits(spark, records),
        "record_id outcome original_id payload",
    ) == [
        ("as response", "VALIDATED", "v1", b"one"),
        ("bare", "UNVALIDATED", "v1", b"one"),
        ("early", "NO_EARLIER_RESPONSE", None, None),
        ("no date", "MALFORMED", None, None),
        ("no url", "MALFORMED", None, None),
        ("same instant", "NO_EARLIER_RESPONSE", None, None),
        ("stale", "VALIDATOR_MISMATCH", "v2b", None),
        ("tie", "VALIDATED", "v2b", b""),
        *[("weak", "VALIDATED", "v1", b"one")] * 2,
    ]


def test_merges_only_allowed_headers_and_preserves_body(spark):
    body = (bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n") * 10_000
    original_headers = [
        "Content-Type: text/html;\r\n charset=utf-8",
        "Vary: a",
        "Vary: b",
        "Expires: 0",
    ]
    revisit_headers = [
        "vary: c",
        "Date: Tue, 07 Jan 2025 10:00:00 GMT",
        "Content-Type: x",
        "Connection: x",
    ]
    url = "http://a.example"
    records = [
        response("r", url, 1, *original_headers, body=body),
        revisit("v", url, 2, *revisit_headers),
    ]
    (row,) = collect_dicts(parse_and_resolve_revisits(spark, records))
    assert row["payload"] == body
    assert [f"{header['name']}: {header['value']}" for header in row["headers"]] == [
        "Content-Type: text/html; charset=utf-8",
        "Expires: 0",
        *revisit_headers[:2],
    ]


def test_skewed_urls_match_brute_force(spark):
    rng = random.Random(0)
    captures = [
        (
            rng.randrange(20_000),
            f"{i:04}",
            f"http://{rng.choice('aaaabcd')}.test",
            i % 200 == 0,
        )
        for i in range(3000)
    ]
    records, expected = [], []
    for epoch_s, record_id, url, is_response in captures:
        if is_response:
            records.append(response(record_id, url, epoch_s, body=record_id.encode()))
            continue
        records.append(revisit(record_id, url, epoch_s))
        earlier = [
            capture
            for capture in captures[::200]
            if capture[2] == url and capture[0] < epoch_s
        ]
        expected.append((record_id, max(earlier)[1].encode() if earlier else None))
    assert (
        collect_sorted_tuples(
            parse_and_resolve_revisits(spark, records), "record_id payload"
        )
        == expected
    )


def test_splits_files_into_records(spark):
    records = [
        response(f"r{i}", "http://a.test", i, body=b"\r\n\r\nWARC/" * i)
        for i in range(3)
    ]
    gzipped = b"".join(map(gzip.compress, records))
    files = [
        ("plain", b"".join(records)),
        ("zipped", gzipped),
        ("torn", gzipped[:-30]),
        ("no", None),
    ]
    records_df = split_records(
        spark.createDataFrame(files, "path string, content binary")
    )
    expected = [(path, rec[:-4]) for path in ("plain", "zipped") for rec in records]
    assert collect_sorted_tuples(records_df.where("path != 'torn'")) == expected
    truncated_df = parse_records(records_df.where("path = 'torn'"))
    assert collect_sorted_tuples(truncated_df, "complete") == [
        (False,),
        (True,),
        (True,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).isEmpty()
