"""Tests for WARC parsing and revisit resolution. All records and sites are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import column
from tests.support import assert_rows_equal
from wagelens.llm.revisits import resolve_revisits
from wagelens.llm.warc_records import canonical_url, parse_records, read_warc

PAGE_URL = "http://site.example/page"
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def record(record_type, record_id, url, timestamp, block, extra_fields):
    date = (
        None
        if timestamp is None
        else datetime.fromtimestamp(timestamp, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = {
        "Type": record_type,
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
    } | extra_fields
    warc_header = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in fields.items() if value
    )
    return (
        f"WARC/1.1\r\n{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(
    record_id, timestamp, *headers, url=PAGE_URL, status=200, body=None, digest=None
):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode()
    block = http_header + (record_id.encode() if body is None else body)
    return record(
        "response", record_id, url, timestamp, block, {"Payload-Digest": digest}
    )


def revisit(
    record_id,
    timestamp,
    *headers,
    url=PAGE_URL,
    profile="server-not-modified",
    digest=None,
):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        "revisit",
        record_id,
        url,
        timestamp,
        http_header,
        {"Profile": f"{REVISIT_PROFILE_PREFIX}/{profile}", "Payload-Digest": digest},
    )


def parsed(spark, records):
    return parse_records(column(spark, records, "record binary"))


def test_splits_files_into_records_regardless_of_payload(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n\r\n" * 100_000
    records = [
        response("a", 86_400, "X-Long: one", "\ttwo", "Date:  12:00 ", body=body),
        revisit("b", 2),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records) + records[0][:500])
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + gzip.compress(records[0])[:500]
    )
    result_df = parse_records(read_warc(spark, str(tmp_path)))
    expected = [("a", 86_400, 200, ["one two", "12:00"], body), ("b", 2, 304, [], b"")]
    assert_rows_equal(
        result_df.select(
            "record_id", F.unix_seconds("date"), "status", "headers.value", "payload"
        ),
        expected * 2,
    )


def test_canonicalizes_urls(spark):
    urls = {
        " HTTP://Site.Example:80#top": "http://site.example/",
        "https://site.example:443/A/?b=2&utm_source=x&a=1&": "https://site.example/A/?a=1&b=2",
        "http://site.example:443?gclid=1": "http://site.example:443/",
        "": None,
        None: None,
    }
    assert_rows_equal(
        column(spark, urls).select("x", canonical_url(F.col("x"))), urls.items()
    )


def test_resolution_requires_matching_validators(spark):
    monday = "Last-Modified: Monday"
    friday = "last-modified: Friday"
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        (['ETag: "1"', monday], ['ETag: "1"', friday], "resolved"),
        (['ETag: "1"', monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        ([monday], ['ETag: "1"'], "no_validator"),
        ([monday], [], "resolved"),
    ]
    records = [
        response("a", 1, monday, digest="sha1:A"),
        revisit("digest", 2, monday, digest="sha1:B"),
    ]
    for index, (response_headers, revisit_headers, _) in enumerate(cases):
        url = f"{PAGE_URL}{index}"
        records += [
            response("a", 1, *response_headers, url=url),
            revisit(str(index), 2, *revisit_headers, url=url),
        ]
    expected_resolutions = [
        ("digest", "validator_mismatch"),
        *((str(index), case[2]) for index, case in enumerate(cases)),
    ]
    assert_rows_equal(
        resolve_revisits(parsed(spark, records)).select(
            "record_id", "resolution", "payload"
        ),
        [
            (record_id, resolution, b"a" if resolution == "resolved" else None)
            for record_id, resolution in expected_resolutions
        ],
    )


def test_merges_only_allowed_headers(spark):
    response_record = response(
        "a", 1, "Content-Length: 1", "Set-Cookie: old", "Server: s", "X-Hop: stored"
    )
    revisit_record = revisit(
        "b",
        2,
        "Content-Length: 0",
        "set-cookie: 1",
        "set-cookie: 2",
        "Connection: te, X-Hop",
        "X-Hop: new",
    )
    headers = (
        resolve_revisits(parsed(spark, [response_record, revisit_record]))
        .first()
        .headers
    )
    retained_headers = [("Content-Length", "1"), ("Server", "s"), ("X-Hop", "stored")]
    assert list(map(tuple, headers)) == [
        *retained_headers,
        ("set-cookie", "1"),
        ("set-cookie", "2"),
    ]


def test_handles_edge_case_records(spark):
    records = [
        *[
            response("tie-a", 5),
            response("tie-b", 5, body=b""),
            revisit("twice", 7, url=f"{PAGE_URL}#top"),
        ]
        * 2,
        *[
            response("error", 6, status=404),
            response("undated", None),
            response("nowhere", 1, url=None),
        ],
        *[
            revisit("same-instant", 5),
            revisit("no-date", None),
            revisit("no-url", 9, url=None),
            revisit(None, 8),
        ],
        *[
            revisit("other-kind", 9, profile="identical-payload-digest"),
            None,
            b"",
            b"no record",
        ],
    ]
    colliding_columns_df = parsed(spark, records).selectExpr(
        "*", "1 AS canonical_url", "1 AS salt", "1 AS row", "1 AS response"
    )
    unresolved_rows = [
        (record_id, None, "no_earlier_response", None)
        for record_id in ("same-instant", "no-date", "no-url")
    ]
    assert_rows_equal(
        resolve_revisits(colliding_columns_df).select(
            "record_id", "response_id", "resolution", "payload"
        ),
        [
            *(
                (record_id, "tie-b", "resolved", b"")
                for record_id in ("twice", "twice", None)
            ),
            *unresolved_rows,
        ],
    )
    assert resolve_revisits(colliding_columns_df.limit(0)).collect() == []


@pytest.mark.parametrize("responses", [3, 200])
def test_skewed_url_is_spread_across_partitions_and_matches_reference(
    spark, spark_options, responses
):
    rng = random.Random(responses)

    def generate_captures(prefix, count):
        return [
            (f"{prefix}{n:04d}", rng.randrange(1, 500), f"{PAGE_URL}{n % 2 and n % 40}")
            for n in range(count)
        ]

    response_captures = [
        ("first", 0, f"{PAGE_URL}0"),
        *generate_captures("full", responses),
    ]
    revisit_captures = generate_captures("same", 1200)
    records = [
        response(record_id, timestamp, url=url)
        for record_id, timestamp, url in response_captures
    ]
    records += [
        revisit(record_id, timestamp, url=url)
        for record_id, timestamp, url in revisit_captures
    ]
    with spark_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = resolve_revisits(parsed(spark, records), revisits_per_task=10)
        result = result.selectExpr(
            "record_id", "string(payload)", "spark_partition_id() AS task"
        ).toPandas()

    def get_latest_response_id(before, url):
        return max(
            (
                (timestamp, record_id)
                for record_id, timestamp, response_url in response_captures
                if response_url == url and timestamp < before
            ),
            default=(0, ""),
        )[1]

    assert_rows_equal(
        result.fillna("").to_numpy()[:, :2],
        [
            (record_id, get_latest_response_id(timestamp, url))
            for record_id, timestamp, url in revisit_captures
        ],
    )
    assert result.groupby("task").size().max() < 300
