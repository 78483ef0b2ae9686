"""Tests for release conversion, validation, archiving and merging, and for incremental metrics across releases."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import FILES_SCHEMA, build_cases_workbook, filings, create_df
from tests.support import (
    assert_rows_equal,
    counting_shuffled_rows,
    stop_before_commit,
    snapshot_files,
)
from wagelens.operators.columns import LayoutError
from wagelens.operators.joins import MAX_BROADCAST_ROWS
from wagelens.plans.ingest import convert_release
from wagelens.plans.releases import (
    MergedFilings,
    archive_release,
    build_cohorts,
    read_release,
    read_archive,
    validate_release,
)
from wagelens.plans.running_figures import CaseSketches, MonthlyMetrics
from wagelens.plans.workbook_cache import WorkbookCache
from wagelens.queries.tables import table
from wagelens.settings import Settings
from wagelens.sources import store
from wagelens.sources.parquet import write_parquet

FEBRUARY = datetime(2025, 2, 3)
MARCH = datetime(2025, 3, 3)


def test_conversion_normalizes_column_names_and_rejects_collisions(spark, tmp_path):
    convert_release(
        create_df(spark, [("1/5/2025", " x")], "` End_Date ` string, note string"),
        str(tmp_path),
    )
    with pytest.raises(LayoutError):
        convert_release(
            create_df(spark, [], "note string, `NOTE ` string"), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).first().asDict() == {
        "END_DATE": datetime(2025, 1, 5),
        "NOTE": " x",
    }


def test_validation_splits_release_into_passed_and_quarantined_rows(
    spark, tmp_path, sample_dir
):
    release_df = table(spark, sample_dir, "filings_prior")
    quarantined_df = validate_release(release_df, str(tmp_path))
    passed_df = spark.read.parquet(f"{tmp_path}/rows/OUTCOME=passed")
    assert_rows_equal(passed_df.union(quarantined_df).drop("bad_columns"), release_df)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rows/OUTCOME=quarantined"), quarantined_df
    )
    failed_columns = [
        name for row in quarantined_df.collect() for name in row.bad_columns
    ]
    failures = spark.read.parquet(f"{tmp_path}/failures").collect()
    assert len(failures) == 9 and all(
        row.failures == failed_columns.count(row.column_name) for row in failures
    )
    with pytest.raises(LayoutError, match="absent: end_date"):
        validate_release(release_df.drop("end_date"), str(tmp_path))


def test_data_job_with_invalid_transfer_count_is_reported_or_raises_in_strict_mode(
    spark, tmp_path
):
    release_df = filings(
        spark, {"change_employer": "1.0"}, {"job_title": "Cook", "change_employer": "Y"}
    )
    assert_rows_equal(
        build_cohorts([release_df], str(tmp_path)).select("cohort"),
        [("all",), ("all",), ("data",)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable_transfers").select(
            "change_employer"
        ),
        [("1.0",)],
    )
    with pytest.raises(PySparkException, match="change_employer is no integer"):
        build_cohorts([release_df], str(tmp_path), Settings(strict=True)).collect()


def test_archiving_overwrites_only_the_matching_release(spark, tmp_path):
    archive_release(create_df(spark, [("a",)], "x string"), "2024/01", str(tmp_path))
    snapshot_before = snapshot_files(tmp_path)
    archive_release(create_df(spark, [("b",)], "x string"), "007", str(tmp_path))
    archive_release(create_df(spark, [("c",)], "y string"), "007", str(tmp_path))
    assert snapshot_before < snapshot_files(tmp_path)
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select("source_table", "x", "y"),
        [("2024/01", "a", None), ("007", None, "c")],
    )


@pytest.mark.parametrize("stopped_at", ["merges", "filings"])
def test_merge_recovers_from_failure_and_is_idempotent(spark, tmp_path, stopped_at):
    old_df = create_df(
        spark,
        [("A", "NY"), ("A", "NJ"), ("B", "NY"), ("B", "NY"), (None, "NY")],
        "case_number string, state string",
    )
    new_df = create_df(
        spark, [("1", "A"), ("2", "C"), ("3", None)], "code string, CASE_NUMBER string"
    )
    merged = MergedFilings(spark, str(tmp_path))
    merged.merge(old_df, "old")
    with stop_before_commit(stopped_at):
        merged.merge(new_df, "new")
    assert_rows_equal(merged.rows().drop("source_table"), old_df.distinct())

    merged.merge(new_df, "new")
    snapshot_after_merge = snapshot_files(tmp_path)
    merged.merge(new_df, "new")
    assert snapshot_files(tmp_path) == snapshot_after_merge
    assert_rows_equal(
        merged.rows(),
        [
            ("A", None, "1", "new"),
            ("B", "NY", None, "old"),
            ("C", None, "2", "new"),
            (None, "NY", None, "old"),
            (None, None, "3", "new"),
        ],
    )
    assert_rows_equal(merged.merges(), [("old", 2, 0), ("new", 1, 1)])


def test_merging_large_releases_shuffles_each_row_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_BYTES", 1 << 20)
    row_count = MAX_BROADCAST_ROWS + 3
    releases = {
        name: write_parquet(
            ids_df.selectExpr("string(id) AS case_number", f"'{name}' AS note"),
            f"{tmp_path}/{name} 5%",
        )
        for name, ids_df in (
            ("old", spark.range(row_count)),
            ("new", spark.range(0, 3 * row_count, 3)),
        )
    }
    merged = MergedFilings(spark, f"{tmp_path}/merged")
    with counting_shuffled_rows("note") as shuffled_rows:
        for name, release_df in releases.items():
            merged.merge(release_df, name)
    assert sum(shuffled_rows) == 2 * row_count
    lineage_df = merged.rows().selectExpr(
        "note", "source_table", "case_number % 3 = 0 AS in_new"
    )
    one_third = row_count // 3
    assert_rows_equal(
        lineage_df.groupBy(lineage_df.columns).count(),
        [("old", "old", False, 2 * one_third), ("new", "new", True, row_count)],
    )
    assert_rows_equal(
        merged.merges(), [("old", row_count, 0), ("new", 2 * one_third, one_third)]
    )


def test_read_release_supports_archive_cache_merged_and_parquet_tables(
    spark, tmp_path, sample_dir
):
    old_df = create_df(spark, [("A",)], "case_number string")
    new_df = create_df(spark, [("A", "NY")], "case_number string, state string")
    for name, release_df in (("old", old_df), ("revised", new_df)):
        archive_release(release_df, name, f"{tmp_path}/archive")
        MergedFilings(spark, f"{tmp_path}/merged").merge(release_df, name)
    for modified_at, case_number in ((FEBRUARY, "A"), (MARCH, "B")):
        files_df = create_df(
            spark,
            [("q3.xlsx", modified_at, build_cases_workbook(case_number))],
            FILES_SCHEMA,
        )
        WorkbookCache(spark, f"{tmp_path}/cache").refresh(files_df)

    assert_rows_equal(
        read_release(spark, f"{tmp_path}/archive").select("state"), [(None,), ("NY",)]
    )
    assert_rows_equal(
        read_release(spark, f"{tmp_path}/cache").select("case_number"), [("B",)]
    )
    for path in ("merged", "merged/filings"):
        (row,) = read_release(spark, f"{tmp_path}/{path}").collect()
        assert row.asDict() == {
            "case_number": "A",
            "state": "NY",
            "source_table": "revised",
        }
    assert (
        read_release(spark, f"{sample_dir}/filings.parquet").schema
        == table(spark, sample_dir, "filings").schema
    )


@pytest.mark.parametrize("stopped_at", ["facts", "figures"])
def test_monthly_metrics_recompute_only_affected_months(spark, tmp_path, stopped_at):
    q1_df = filings(spark, {}, {"decision_date": FEBRUARY})
    q2_df = filings(
        spark,
        {"wage_rate_of_pay_from": "100000"},
        {"decision_date": MARCH, "wage_rate_of_pay_from": None},
        {"decision_date": None},
    )
    metrics = MonthlyMetrics(spark, str(tmp_path))
    assert metrics.add(q1_df, "q1") == ["2025-01", "2025-02"]
    with stop_before_commit(stopped_at):
        metrics.add(q2_df, "q2")
    assert metrics.add(q2_df, "q2") == ["2025-01", "2025-03"]
    assert metrics.add(q2_df, "q2") == []
    assert_rows_equal(
        metrics.figures().filter("cohort = 'data'").drop("cohort"),
        [
            ("2025-01", 2, 1, 95_000.0, ["q1", "q2"]),
            ("2025-02", 1, 1, 90_000.0, ["q1"]),
            ("2025-03", 1, 1, None, ["q2"]),
        ],
    )


def test_sketches_deduplicate_cases_across_releases(spark, tmp_path):
    sketches = CaseSketches(spark, str(tmp_path))
    sketches.add(
        filings(
            spark, {}, {"case_number": ""}, {"case_number": None, "employer_name": " "}
        ),
        "q1",
    )
    for _ in range(2):
        sketches.add(
            filings(spark, {"decision_date": MARCH}, {"worksite_state": " "}), "q2"
        )
    assert_rows_equal(
        sketches.estimates().filter("level = 'total'"), [("total", None, None, 4, 2, 1)]
    )
