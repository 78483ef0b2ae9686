"""Split WARC files (ISO 28500) into records and parse the records into columns."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.frames import evaluate_once

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 64

# Query parameters used only for referral tracking.
_TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column. Each file must fit in a task's memory."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for content in batch["content"]
            for record in _split_records(content.as_py())
        )
        return (
            pa.record_batch({"record": list(chunk)})
            for chunk in batched(records, _RECORDS_PER_BATCH)
        )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_files, "record binary")
    )


def parse_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse each raw record into a row with only the columns below. Missing or malformed fields are null.

    ``record_id``, ``record_type``, ``url``, ``date``, ``profile`` and ``payload_digest`` come from the WARC header.
    ``status``, ``headers`` (a list of ``name`` and ``value``) and the ``payload`` bytes come from the HTTP message.
    """

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.trim(
                F.regexp_extract("warc_head", rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
            ),
            F.lit(""),
        )

    record = F.col("record")
    parsed_df = records.select(F.col(record_column).cast("binary").alias("record"))
    parsed_df = parsed_df.withColumn(
        "warc_head", F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    )
    block = F.substring(
        record,
        F.octet_length("warc_head") + 5,
        extract_field("Content-Length").try_cast("int"),
    )
    parsed_df = parsed_df.select("warc_head", block.alias("block"))
    # Some servers use LF line endings instead of CRLF.
    http_head = F.substring_index(
        F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1), "\n\n", 1
    )
    parsed_df = parsed_df.withColumn("http_head", http_head)
    head_end = F.octet_length("http_head") + 1
    separator_length = F.when(
        F.substring("block", head_end, 1) == F.lit(b"\n"), 2
    ).otherwise(4)
    return parsed_df.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("record_type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(F.col("http_head")).alias("headers"),
        F.substring("block", head_end + separator_length, F.length("block")).alias(
            "payload"
        ),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts the query parameters. Removes the
    default port, the fragment and tracking parameters. Returns null for a blank URL.
    """

    def normalize(raw_url: Column) -> Column:
        base_url = F.substring_index(raw_url, "?", 1)
        origin = F.substring_index(base_url, "/", 3)
        normalized_origin = F.regexp_replace(
            F.lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
        )
        path = F.substr(base_url, F.length(origin) + 2)
        params = F.split(F.substr(raw_url, F.length(base_url) + 2), "&")
        query = F.array_join(
            F.sort_array(
                F.filter(
                    params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN)
                )
            ),
            "&",
        )
        return F.when(
            raw_url != "",
            F.rtrim(
                F.concat(normalized_origin, F.lit("/"), path, F.lit("?"), query),
                F.lit("?"),
            ),
        )

    return evaluate_once(F.substring_index(F.trim(url), "#", 1), normalize)


def _parse_headers(http_head: Column) -> Column:
    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.trim(name).alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(http_head, r"\r?\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1),
        parse_header,
    )


def _split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a WARC file, skipping a truncated final record."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    header = bytearray()
    try:
        while line := stream.readline():
            if header or line.startswith(b"WARC/"):
                header += line
            if header and not line.strip():
                length = (
                    int(length_match[1])
                    if (length_match := _CONTENT_LENGTH_PATTERN.search(header))
                    else 0
                )
                if len(block := stream.read(length)) == length:
                    yield bytes(header) + block
                header.clear()
    except EOFError:
        return
