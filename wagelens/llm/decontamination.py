"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every window of every document probes it by
hash, and candidate matches are verified by comparing the words. The scan emits only matches and one row per document.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. A window is
``window_words`` consecutive words of a benchmark item. A shorter item forms a single window, and an item with null
text or no words has none.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.frames import evaluate_once, filter_by_keys, row_key, text_or_empty
from wagelens.operators.joins import hint_shuffle_join
from wagelens.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# A window's join key is the hash of its longest prefix with one of these lengths. This caps the probes at five per
# document word, however many distinct lengths short items have, and keeps the scan small enough for code generation.
_KEY_LENGTHS = (1, 2, 3, 5, 10)

# Overhead of Spark's row format per string in an array (excluding its data) and per hash table row.
_BYTES_PER_STRING, _BYTES_PER_ROW = 16, 96


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report where each document overlaps a ``benchmark`` of (``item_id``, ``text``) rows.

    The output columns are the id, ``row_key``, ``n_words``, ``n_hit`` (words covered by a matching window), ``spans``
    (contiguous runs of those words as zero-based ``start`` and ``stop``) and the sorted ``item_ids`` as strings.

    Texts are scanned in full, and null text has no words. Rows with the same id and text count as one document, and
    a null id is treated like any other id. Items with a null id still match but are omitted from ``item_ids``. Other
    columns are ignored. An empty benchmark matches nothing. If the windows exceed ``max_broadcast_bytes``, they are
    sharded by hash and the documents are scanned once per shard, with the same result.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    strings = F.concat("window", "items")
    row_bytes = (
        F.octet_length(F.array_join(strings, ""))
        + _BYTES_PER_STRING * F.size(strings)
        + _BYTES_PER_ROW
    )
    total_bytes, key_lengths = windows.agg(
        F.sum(row_bytes), F.collect_set("key_length")
    ).first()
    n_shards = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    # Emit the key and words from a generator so they are computed once per document rather than once per window.
    fields = F.struct(
        row_key(id_column, text_column).alias("row_key"),
        _words(text_column).alias("words"),
    )
    tokenized_docs = docs.select(F.inline_outer(F.array(fields)))
    shards = (
        windows.filter(F.pmod("hash", F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    matches = [
        materialize(
            _find_window_matches(tokenized_docs, shard, key_lengths or [1]),
            "benchmark-hits",
        )
        for shard in shards
    ]

    # The sets collected per document are bounded by the document's length and the size of the benchmark.
    overlaps = reduce(DataFrame.union, matches).groupBy("row_key", "n_words")
    overlaps = overlaps.agg(
        F.collect_set("span").alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"),
    )
    return overlaps.withColumn("spans", _merge_spans(F.col("spans"))).select(
        F.col("row_key.id").alias(id_column),
        "row_key",
        "n_words",
        F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ).alias("n_hit"),
        "spans",
        F.sort_array(F.array_distinct("items")).alias("item_ids"),
    )


def drop_contaminated_documents(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, unchanged. Duplicate rows are all kept or all dropped."""
    return filter_by_keys(
        docs,
        row_key(id_column, text_column),
        overlaps.filter("n_hit > 0").select("row_key"),
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each matched word and its trailing separators from the text, keeping all rows and other columns.

    Only contaminated rows are shuffled for the join with their spans.
    """
    overlap_column = "found" + "_" * max(map(len, docs.columns))
    matches = materialize(
        overlaps.filter("n_hit > 0").select(
            F.struct("row_key", "spans").alias(overlap_column)
        ),
        "spans",
    )
    key = row_key(id_column, text_column)
    matched_keys = matches.select(F.col(overlap_column).row_key)
    contaminated = filter_by_keys(docs, key, matched_keys, "left_semi").join(
        hint_shuffle_join(matches), key == F.col(overlap_column).row_key
    )
    cleaned = contaminated.withColumn(
        text_column, _remove_spans(F.col(text_column), F.col(overlap_column).spans)
    ).drop(overlap_column)
    return filter_by_keys(docs, key, matched_keys, "left_anti").union(cleaned)


def _words(column: str) -> Column:
    lowercased = F.translate(
        text_or_empty(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``items`` that contain it, its ``key_length`` and its ``hash``."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    grouped = exploded.groupBy(
        F.slice("words", F.col("start"), window_words).alias("window")
    )
    key_length = F.array_max(
        F.filter(F.lit(list(_KEY_LENGTHS)), lambda length: length <= F.size("window"))
    )
    windows = grouped.agg(F.collect_set("item").alias("items")).withColumn(
        "key_length", key_length
    )
    return windows.withColumn(
        "hash", F.xxhash64(F.slice("window", 1, F.col("key_length")))
    )


def _find_window_matches(
    tokenized_docs: DataFrame, windows: DataFrame, key_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per window match, and at least one row per document."""
    start = F.col("start")
    window_size = F.size("window")
    # Hashing the words as separate arguments gives the same hash as their array, without allocating the array.
    hashes = [
        F.xxhash64(*(F.get("words", start + offset) for offset in range(length)))
        for length in key_lengths
    ]
    probes = tokenized_docs.select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    probes = probes.withColumn("probe", F.explode_outer(F.array(*hashes)))
    join_condition = (F.col("probe") == F.col("hash")) & (
        F.slice("words", start + 1, window_size) == F.col("window")
    )
    joined = probes.join(F.broadcast(windows), join_condition, "left").filter(
        "hash IS NOT NULL OR coalesce(start, 0) = 0"
    )
    span = F.when(
        F.isnotnull("hash"), F.struct(start, (start + window_size).alias("stop"))
    )
    return joined.select(
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        span.alias("span"),
        "items",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and stops sorted independently, a gap occurs wherever a start exceeds the previous stop.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: F.coalesce(
                start > F.get(bounds.stops, i - 1), F.lit(True)
            ),
        )
        stops = F.filter(
            bounds.stops,
            lambda stop, i: F.coalesce(stop < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    bounds = F.struct(
        F.sort_array(spans.start).alias("starts"),
        F.sort_array(spans.stop).alias("stops"),
    )
    return evaluate_once(bounds, merge_sorted_bounds)


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_outside_spans(segments: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(segments))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(segments, start + 1, stop - start),
            )
        )

    segments = F.regexp_extract_all(
        text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(evaluate_once(segments, keep_outside_spans), ""),
    )
