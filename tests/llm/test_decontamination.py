"""Tests for benchmark decontamination against brute-force search and SQL references. The benchmark is synthetic."""

import re

import duckdb
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.llm.texts import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows_equal
from wagelens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_documents,
    find_overlaps,
)
from wagelens.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

QUESTION = "Which river is the longest in Europe, and where does it end?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Été chaud"),
    (None, "la la la"),
    (4, None),
    (5, "?!"),
]
BENCHMARK_ITEMS += [(6, "one two three four"), (7, "one two three four five six seven")]
CONTAMINATED_DOCS = [
    (20, f"Quiz: {QUESTION.upper()} Think."),
    (21, "which_river is the longest in europe and where"),
    (22, "ÉTÉ chaud, été chaud, Été CHAUD"),
    (23, "la la la la; la. then la la"),
    (24, f"{generate_text(1, 30_000)} {QUESTION} Été chaud"),
    (20, f"Quiz: {QUESTION.upper()} Think."),
    (None, "Été chaud"),
]


@pytest.fixture
def benchmark_items(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def reference_overlap(text):
    def split_words(raw_text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").encode().lower().decode(),
        )

    doc_words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 500])
def test_overlaps_match_brute_force_with_single_or_multiple_scans(
    spark, benchmark_items, max_broadcast_bytes
):
    shared_prefix_texts = [
        "one two three five",
        "one two three four five six",
        "One two three four five six seven",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *CONTAMINATED_DOCS,
        *enumerate(shared_prefix_texts, start=30),
    ]
    overlaps_df = find_overlaps(
        create_df(spark, rows, DOCS_SCHEMA),
        benchmark_items,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [(doc_id, *reference_overlap(text)) for doc_id, text in set(rows)]
    assert_rows_equal(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_contaminated_documents_or_spans(spark, odd_docs, benchmark_items):
    extra_rows = [*CONTAMINATED_DOCS, (25, f"-- {QUESTION} {LONG_TEXT}")]
    docs_df = odd_docs.unionByName(
        create_df(spark, extra_rows, DOCS_SCHEMA), allowMissingColumns=True
    )
    overlaps_df = find_overlaps(docs_df, benchmark_items)
    filtered_df = drop_contaminated_documents(docs_df, overlaps_df)
    redacted_df = remove_contaminated_spans(docs_df, overlaps_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, CONTAMINATED_DOCS[1]]
    )
    expected_short = [(20, "Quiz: Think.")] * 2 + [
        (22, "ÉTÉ chaud, été chaud, "),
        (23, "then la la"),
        (None, ""),
    ]
    expected_long = [(24, f"{generate_text(1, 30_000)} "), (25, f"-- {LONG_TEXT}")]
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, CONTAMINATED_DOCS[1], *expected_short, *expected_long],
    )


def test_find_overlaps_handles_empty_tables(spark, benchmark_items):
    docs_df = create_df(spark, CONTAMINATED_DOCS[:1], DOCS_SCHEMA)
    assert_rows_equal(
        find_overlaps(docs_df, benchmark_items.limit(0)).select(
            "n_words", "n_hit", "item_ids"
        ),
        [(14, 0, [])],
    )
    assert find_overlaps(docs_df.limit(0), benchmark_items).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create(name)
        expected = pa.table(connection.sql(BENCHMARK_OVERLAP_SQL))
    actual = benchmark_overlap(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(actual, expected)
