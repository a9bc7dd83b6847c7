"""Tests for reading WARC files and resolving revisits. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import random

from pyspark.sql import functions as F

from feedtide.llm.warc import (
    canonicalize_url,
    parse_records,
    read_warc,
    resolve_revisits,
)
from tests.building import MIDNIGHT, make_df, to_utc_datetime
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
BINARY_PAYLOAD = b"\xff\xfe\x00\r\n\r\nWARC/1.1\r\n\xc3"
MONDAY, TUESDAY = (
    f"Last-Modified: {day} Jan 2024 00:00:00 GMT" for day in ("Mon, 01", "Tue, 02")
)


def record(
    record_type, record_id, url, offset_seconds, http_lines, body=b"", fields=()
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    date = (
        "never"
        if offset_seconds is None
        else f"{to_utc_datetime(MIDNIGHT + offset_seconds):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    header_lines += [f"WARC-Date: {date}", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(
    record_id, url, offset_seconds, *headers, body=b"page", status=200, fields=()
) -> bytes:
    return record(
        "response",
        record_id,
        url,
        offset_seconds,
        [f"HTTP/1.1 {status} Fine", *headers],
        body,
        fields,
    )


def revisit(record_id, url, offset_seconds, *headers, fields=()) -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        offset_seconds,
        ["HTTP/1.1 304 Not Modified", *headers],
        fields=[NOT_MODIFIED_HEADER, *fields],
    )


def resolved(spark, records):
    raw_df = with_conflicting_columns(
        make_df(spark, [(data,) for data in records], "record binary")
    )
    return resolve_revisits(with_conflicting_columns(parse_records(raw_df)))


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://User:pw@Example.ORG.:80>": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&&a=1#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/a?utm_medium=x": "https://example.org:80/a",
        "ftp://example.org?a": "ftp://example.org/?a",
        "/relative": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_reads_files_and_merges_headers(spark, tmp_path):
    url = "http://example.org/"
    body = BINARY_PAYLOAD * 100_000
    original_headers = [
        "Content-Length: 9",
        'ETag: "a"',
        "Vary: A",
        "Vary: B",
        "X-Note: one,\r\n\ttwo",
        "Expires: 0",
    ]
    revisit_headers = [
        "content-length: 0",
        'etag:"a"',
        "VARY: C",
        "Set-Cookie: made=up",
    ]
    (tmp_path / "first crawl.warc").write_bytes(
        response("r", url, 0, *original_headers, body=body) + b"junk\r\n"
    )
    second_crawl = [
        record("request", "q", url, 5, ["GET / HTTP/1.1"]),
        revisit("v", url, 5, *revisit_headers),
    ]
    second_crawl.append(response("cut", url, 3)[:-6])
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_crawl))
    )

    records_df = parse_records(read_warc(spark, str(tmp_path)))
    assert collect_rows(records_df, "record_id", "is_whole") == [
        ("cut", False),
        ("q", True),
        ("r", True),
        ("v", True),
    ]
    [row] = resolve_revisits(records_df).collect()
    assert (row.record_id, row.outcome, row.original_id, row.payload) == (
        "v",
        "resolved",
        "r",
        body,
    )
    assert list(map(tuple, row.headers)) == [
        ("content-length", "9"),
        ("x-note", "one, two"),
        ("expires", "0"),
        ("etag", '"a"'),
        ("vary", "C"),
    ]


def test_cache_validators_determine_revisit_outcome(spark):
    cases = [
        (['ETag: "a"', MONDAY], ['ETag: "a"', TUESDAY], [], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], [], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], [], "etag_mismatch"),
        ([MONDAY], ['ETag: "a"', MONDAY], [], "etag_mismatch"),
        ([MONDAY], [MONDAY], [], "resolved"),
        ([MONDAY], [TUESDAY], [], "date_mismatch"),
        ([], [], [], "resolved"),
        ([MONDAY], [], [], "unverified"),
        ([MONDAY], [], ["WARC-Refers-To: r"], "resolved"),
        ([MONDAY], [], ["WARC-Payload-Digest: sha1:AAAA"], "resolved"),
        ([MONDAY], [MONDAY], ["WARC-Payload-Digest: sha1:BBBB"], "digest_mismatch"),
    ]
    records, expected = [], []
    for i, (original_headers, revisit_headers, fields, outcome) in enumerate(cases):
        url = f"http://example.org/{i}"
        records.append(
            response(
                "r",
                url,
                0,
                *original_headers,
                fields=["WARC-Payload-Digest: sha1:AAAA"],
            )
        )
        records.append(revisit(str(i), url, 1, *revisit_headers, fields=fields))
        expected.append((str(i), outcome, b"page" if outcome == "resolved" else None))
    assert collect_rows(
        resolved(spark, records), "record_id", "outcome", "payload"
    ) == sorted(expected)


def test_revisit_resolves_to_latest_preceding_full_response(either_spark):
    rng = random.Random(8)
    captures = [
        (
            f"c{i:03}",
            rng.choice("aaaaaabcdef"),
            rng.randrange(60),
            rng.choice([200, 404, *[None] * 8]),
        )
        for i in range(600)
    ]
    captures += captures[:50]
    records = [
        (
            response(
                record_id,
                f"http://{host}.example/",
                offset_seconds,
                body=record_id.encode(),
                status=status,
            )
            if status
            else revisit(
                record_id, f"http://{host.upper()}.example:80#x", offset_seconds
            )
        )
        for record_id, host, offset_seconds, status in captures
    ]
    expected = []
    for record_id, host, offset_seconds, status in captures:
        candidates = [
            (other_offset, other_id)
            for other_id, other_host, other_offset, other_status in captures
            if (other_host, other_status) == (host, 200)
            and other_offset < offset_seconds
        ]
        if status is None:
            expected.append(
                (record_id, "resolved", max(candidates)[1].encode())
                if candidates
                else (record_id, "no_original", None)
            )
    assert collect_rows(
        resolved(either_spark, records), "record_id", "outcome", "payload"
    ) == sort_rows(expected)


def test_handles_malformed_records_and_empty_input(spark):
    url = "http://example.org/"
    records = [
        *(None, b"", BINARY_PAYLOAD, b"WARC/1.1\r\nWARC-Type: response"),
        response("undated", url, None),
        response("nowhere", "", 0),
        response("truncated", url, 1, fields=["WARC-Truncated: length"]),
        response("empty", url, 3, body=b""),
        revisit("early", url, 2),
        response("stored 304", url, 4, status=304),
        revisit("no time", url, None),
        revisit("no url", "", 5),
    ]
    assert collect_rows(
        resolved(spark, records), "record_id", "outcome", "payload"
    ) == [
        ("early", "no_original", None),
        ("no time", "malformed", None),
        ("no url", "malformed", None),
        ("stored 304", "resolved", b""),
    ]
    assert resolved(spark, []).count() == 0
