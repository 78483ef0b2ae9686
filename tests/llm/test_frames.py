"""Tests that filtering by key returns the same rows under every join strategy."""

import pytest
from pyspark.sql import functions as F

from tests.builders import column
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_rows_equal
from wagelens.llm import frames
from wagelens.llm.frames import filter_by_keys, row_key
from wagelens.operators import joins


@pytest.fixture(params=["broadcast", "filter", "full filter", "shuffle"])
def route(request, monkeypatch):
    """Lower the size thresholds so that a small key set triggers the join strategies used for large ones."""
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    if request.param == "full filter":
        monkeypatch.setattr(frames, "_FILTER_ROWS", 1)
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "_MAX_FILTER_KEYS", 0)
    return request.param


def test_handles_null_duplicate_and_narrower_type_keys(spark, route):
    ids = [None, None, 3, 1 << 40, *range(-100, 100)]
    filter_keys = [None, 3, *range(-99, 200, 3)]
    df = column(spark, ids, "key long")
    keys_df = column(spark, filter_keys, "key int")
    assert_rows_equal(
        filter_by_keys(df, F.col("key"), keys_df, "left_semi"),
        [(n,) for n in ids if n in filter_keys],
    )
    assert_rows_equal(
        filter_by_keys(df, F.col("key"), keys_df, "left_anti"),
        [(n,) for n in ids if n not in filter_keys],
    )


def test_anti_join_drops_edge_case_rows_by_row_key(odd_docs, route):
    key = row_key("doc_id", "text")
    filtered_df = filter_by_keys(
        odd_docs,
        key,
        odd_docs.filter("nvl(doc_id, 0) % 2 = 0").select(key),
        "left_anti",
    )
    assert filtered_df.columns == odd_docs.columns
    assert (
        "bit_or" in filtered_df._jdf.queryExecution().optimizedPlan().toString()
    ) == ("filter" in route)
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if (row[0] or 0) % 2],
    )
