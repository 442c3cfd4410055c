"""Tests for WARC parsing and revisit resolution. All captures are synthetic."""

import gzip
from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from tests.helpers import get_max_task_share, collect_sorted
from tests.llm.texts import table
from tests.rows import day
from tillwater.llm.revisits import resolve_revisits
from tillwater.llm.urls import canonical_url
from tillwater.llm.warc import parse_records, read_warc

RECORDS_SCHEMA = """record_id string, warc_type string, target_uri string, warc_date timestamp_ntz,
    profile string, truncated boolean, http_status int,
    http_headers array<struct<name: string, value: string>>, payload binary, url string"""
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def response(name, url, on, *headers, status=200, truncated=False, body=None):
    body = name.encode() if body is None else body
    return (
        name,
        "response",
        url,
        on and day(on),
        None,
        truncated,
        status,
        headers,
        body,
        "clash",
    )


def revisit(name, url, on, *headers):
    return (
        name,
        "revisit",
        url,
        on and day(on),
        NOT_MODIFIED_PROFILE,
        None,
        None,
        headers or None,
        None,
        "clash",
    )


def run_resolve_revisits(spark, *records):
    return resolve_revisits(table(spark, RECORDS_SCHEMA, records))


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected = {
        " <HTTP://Example.ORG:80> ": "http://example.org/",
        "https://u:P@example.org:443/a/./b/../C/..#top": "https://u:P@example.org/a/",
        "http://example.org:443/%7e%2f%zz?b=2&utm_source=x&a=&b=1": (
            "http://example.org:443/~%2F%zz?a=&b=2&b=1"
        ),
        "http://[::1]:8080/../x?gclid=1": "http://[::1]:8080/x",
        "dns:Example.org": "dns:Example.org",
        " ": None,
        None: None,
    }
    urls_df = table(spark, "url string", zip(expected))
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_validators_are_checked_against_latest_complete_response(spark):
    etag = ("ETag", '"1"')
    last_modified = ("Last-Modified", "Mon")
    resolved_df = run_resolve_revisits(
        spark,
        *[
            response("old", "http://a", 1, etag),
            response("new", "http://a", 3, etag, last_modified),
        ]
        * 2,
        response("cut off", "http://a", 4, etag, truncated=True),
        response("failed", "http://a", 4, etag, status=500),
        response("undated", "http://b", None),
        response("weak", "http://w", 1, ("etag", 'W/"1"')),
        *[revisit("tag", "HTTP://A/#x", 5, etag, ("Last-Modified", "Tue"))] * 2,
        revisit("weak tag", "http://a", 5, ("etag", 'W/"1"')),
        revisit("other tag", "http://a", 5, ("ETag", '"2"'), last_modified),
        revisit("strong for weak", "http://w", 5, etag),
        revisit("date", "http://a", 5, last_modified),
        revisit("bare, at the same time", "http://a", 3),
        revisit("unknown", "http://b", 5),
        revisit("without url", None, 5),
        revisit("without date", "http://a", None),
    )
    assert collect_sorted(
        resolved_df, "record_id", "outcome", "validator", "payload"
    ) == [
        ("bare, at the same time", "resolved", "none", b"old"),
        ("date", "resolved", "last_modified", b"new"),
        ("other tag", "validator_mismatch", "etag", None),
        ("strong for weak", "validator_mismatch", "etag", None),
        *[("tag", "resolved", "etag", b"new")] * 2,
        ("unknown", "no_earlier_response", None, None),
        ("weak tag", "resolved", "etag", b"new"),
        ("without date", "unplaced", None, None),
        ("without url", "unplaced", None, None),
    ]


def test_updates_only_allowed_headers_and_preserves_large_payload(spark):
    stored_headers = (
        ("Content-Length", "9"),
        ("Link", "a"),
        ("link", "b"),
        ("Server", "s"),
    )
    new_headers = (
        ("content-length", "0"),
        ("LINK", "c"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "1"),
    )
    body = bytes(range(256)) * 20_000
    captures = response("r", "u", 1, *stored_headers, body=body), revisit(
        "v", "u", 2, *new_headers, ("Age", "1")
    )
    (row,) = run_resolve_revisits(spark, *captures).collect()
    assert row.http_headers == [
        stored_headers[0],
        stored_headers[3],
        ("LINK", "c"),
        ("Age", "1"),
    ]
    assert row.payload == body


def test_skewed_url_resolves_correctly_across_multiple_tasks(cluster):
    rng, records = Random(4), []
    for i in range(1500):
        url = f"http://{rng.choice([0, 0, rng.randrange(30)])}/"
        on = rng.randint(1, 300)
        records.append(
            (response if rng.random() < 0.03 else revisit)(f"{i:04}", url, on)
        )
    records += [response("only", "http://still/", 1)]
    records += [revisit(f"again {i}", "http://still/", 2) for i in range(1500)]
    responses = [record for record in records if record[1] == "response"]

    def resolve_by_brute_force(target):
        earlier = [
            (r[3], r[8]) for r in responses if r[2] == target[2] and r[3] < target[3]
        ]
        return target[0], max(earlier, default=(None, None))[1]

    resolved_df = run_resolve_revisits(cluster, *records)
    expected = sorted(
        resolve_by_brute_force(record) for record in records if record[1] == "revisit"
    )
    assert collect_sorted(resolved_df, "record_id", "payload") == expected
    assert get_max_task_share(resolved_df) < 0.45


def test_empty_input_returns_no_rows(spark):
    assert run_resolve_revisits(spark).isEmpty()


def test_splits_by_content_length_when_payload_resembles_a_record(
    large_spark, tmp_path
):
    def make_record(warc_type, block):
        fields = f"WARC-Type: {warc_type}\r\nwarc-date: 2025-03-09T02:30:00.5Z\r\nWARC-Target-URI: u"
        return (
            f"WARC/1.1\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            + block
        )

    body = b"\xff\xfe\r\n\r\n" + make_record("nested", b"") + b"\r\n\r\n"
    message = b"HTTP/1.1 200 OK\r\nETag: a:b \r\nX: \xe9\r\n folded\r\n\r\n" + body
    members = make_record("warcinfo", b"note"), make_record("response", message)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(m + b"\r\n\r\n") for m in members)
    )
    (tmp_path / "b c.warc").write_bytes(
        make_record("revisit", b"") + b"\r\n\r\nWARC/1.1\r\ncut"
    )
    records_df = parse_records(read_warc(large_spark, str(tmp_path)))
    warc_date = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    assert collect_sorted(
        records_df, "warc_type", "warc_date", "http_status", "http_headers", "payload"
    ) == [
        (None, None, None, None, b""),
        ("response", warc_date, 200, [("ETag", "a:b"), ("X", "� folded")], body),
        ("revisit", warc_date, None, None, b""),
        ("warcinfo", warc_date, None, None, b"note"),
    ]
