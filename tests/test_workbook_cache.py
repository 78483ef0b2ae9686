"""Tests for incremental refresh of the Parquet workbook cache."""

import os
from datetime import datetime

import pytest

from tests.builders import FILES_SCHEMA, build_cases_workbook, create_df, workbook
from tests.support import assert_rows_equal, stop_before_commit, snapshot_files
from wagelens.plans.workbook_cache import WorkbookCache
from wagelens.sources.store import VersionedTable
from wagelens.sources.workbook_files import read_workbook_files

EARLIER, LOADED, LATER = (datetime(2025, 3, 9, hour, 30) for hour in (1, 2, 3))

# Synthetic corrupt file content.
CORRUPT_WORKBOOK = b"PK cut short"

INITIAL_FILES = [
    (name, LOADED, build_cases_workbook("old", "old"))
    for name in ("newer", "equal", "older", "emptied", "spoilt", "left")
]
INITIAL_FILES.append(("mended", LOADED, CORRUPT_WORKBOOK))

UPDATED_FILES = [
    ("newer", LATER, workbook([["case_number", "note"], ["new", "x"]])),
    ("equal", LOADED, build_cases_workbook("new")),
    ("older", EARLIER, build_cases_workbook("new")),
    ("emptied", LATER, build_cases_workbook()),
    ("spoilt", LATER, CORRUPT_WORKBOOK),
    ("mended", EARLIER, build_cases_workbook("new")),
    ("added", EARLIER, build_cases_workbook("new")),
]

EXPECTED_ROWS = [
    *(
        (name, row, LOADED, "old", None)
        for name in ("equal", "older", "spoilt", "left")
        for row in (2, 3)
    ),
    ("newer", 2, LATER, "new", "x"),
    ("mended", 2, EARLIER, "new", None),
    ("added", 2, EARLIER, "new", None),
]


@pytest.fixture
def cache(spark, tmp_path):
    workbook_cache = WorkbookCache(spark, str(tmp_path))
    assert workbook_cache.refresh(create_df(spark, INITIAL_FILES, FILES_SCHEMA)) == 6
    return workbook_cache


def read_cached_rows(cache):
    return cache.rows().select(
        "path", "sheet_row", "modified_at", "case_number", "note"
    )


@pytest.mark.parametrize("max_named_files", [1, 100])
def test_refresh_loads_only_new_and_updated_files(
    spark, tmp_path, cache, max_named_files
):
    updates_df = create_df(spark, UPDATED_FILES, FILES_SCHEMA)
    initial_snapshot = snapshot_files(tmp_path)
    assert cache.refresh(updates_df, max_named_files) == 4
    assert_rows_equal(read_cached_rows(cache), EXPECTED_ROWS)
    assert_rows_equal(
        cache.loaded_files().filter("path = 'emptied'"), [("emptied", LATER)]
    )
    assert_rows_equal(
        cache.rejected_files().select("path", "modified_at"),
        [("mended", LOADED), ("spoilt", LATER)],
    )
    refreshed_snapshot = snapshot_files(tmp_path)
    assert initial_snapshot < refreshed_snapshot

    assert cache.refresh(updates_df, max_named_files) == 0
    assert snapshot_files(tmp_path) == refreshed_snapshot


def test_interrupted_refresh_can_be_retried(spark, cache):
    updates_df = create_df(spark, UPDATED_FILES, FILES_SCHEMA)
    with stop_before_commit("copy"):
        cache.refresh(updates_df)
    assert cache.rows().count() == 12
    cache.refresh(updates_df)
    assert_rows_equal(read_cached_rows(cache), EXPECTED_ROWS)


def test_refresh_does_not_read_unchanged_files(spark, spark_options, tmp_path):
    input_dir = tmp_path / "in"
    cache = WorkbookCache(spark, str(tmp_path / "cache"))
    input_dir.mkdir()
    (input_dir / "large.xlsx").write_bytes(build_cases_workbook(*["A"] * 1000))
    (input_dir / "small.xlsx").write_bytes(build_cases_workbook("B"))
    os.utime(input_dir / "small.xlsx", (0, 1_000_000))
    cache.refresh(read_workbook_files(spark, str(input_dir)))
    (input_dir / "small.xlsx").write_bytes(build_cases_workbook("C"))
    with spark_options({"spark.sql.sources.binaryFile.maxLength": "10000"}):
        assert cache.refresh(read_workbook_files(spark, str(input_dir))) == 1
    assert_rows_equal(
        cache.rows().groupBy("case_number").count(), [("A", 1000), ("C", 1)]
    )


def test_superseded_versions_do_not_accumulate(spark, tmp_path):
    cache = WorkbookCache(spark, str(tmp_path))
    for mtime in (EARLIER, LOADED, LATER):
        cache.refresh(
            create_df(
                spark,
                [("a", mtime, build_cases_workbook(str(mtime.hour)))],
                FILES_SCHEMA,
            )
        )
        assert_rows_equal(cache.rows().select("case_number"), [(str(mtime.hour),)])
    assert (
        VersionedTable(spark, f"{tmp_path}/copy").read().filter("NOT is_header").count()
        == 1
    )
