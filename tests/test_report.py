"""Tests for the report job. Its metrics are checked against reference SQL in ``test_sql_definitions``."""

from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.builders import filings
from tests.support import assert_rows_equal, with_read_counter
from wagelens.operators.columns import LayoutError
from wagelens.plans import sections
from wagelens.plans.report import SECTION_KEYS, export_report, write_report
from wagelens.queries.tables import table
from wagelens.settings import CleaningRules, ReportRules, Settings


@pytest.fixture
def release(spark):
    return filings(
        spark,
        {},
        {
            "case_number": "C-2",
            "total_worker_positions": "one",
            "change_employer": "Y",
            "soc_title": "Actuaries",
        },
        {
            "case_number": "C-3",
            "job_title": "Cook",
            "change_employer": "Y",
            "wage_rate_of_pay_from": "3000000",
        },
    )


def test_report_writes_all_sections_and_overwrites_on_rerun(spark, tmp_path, release):
    write_report({"q3": release, "q4": release.drop("visa_class")}, str(tmp_path))
    detail_tables = {"column_profile", "wage_box_outliers", "bad_count_rows"}
    assert {
        folder.name for folder in tmp_path.iterdir()
    } == SECTION_KEYS.keys() | detail_tables

    settings = Settings(
        cleaning=CleaningRules(caps={"year": 1e6}),
        report=ReportRules(top_occupations=[0], quantile_step=0.5),
    )
    cells_df = write_report(
        {"q3": release.drop("amended_petition", "decision_date")},
        str(tmp_path),
        settings,
    )

    def read_section(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert_rows_equal(
        read_section("cohort_totals"),
        [
            ("all", 2, 2, 1, 1, 100.0),
            ("data", 2, 2, 1, 1, 100.0),
            ("data_transfer", 1, 1, 1, 0, 50.0),
        ],
    )
    assert_rows_equal(
        read_section("bad_count_rows").select("case_number", "bad_columns"),
        [("C-2", ["change_employer", "total_worker_positions"])],
    )
    assert [
        read_section(name).count()
        for name in ("top_occupations", "wage_deciles", "petition_flag_shares")
    ] == [2, 3, 10]
    assert_rows_equal(
        cells_df.filter("section = 'monthly_cases' AND item = 'all|2025-01'").drop(
            "section", "item"
        ),
        [("case_count", 2.0, None)],
    )


def test_report_scans_release_twice_and_computes_box_stats_once(tmp_path, release):
    instrumented_df, rows_read = with_read_counter(release)
    with patch.object(
        sections, "wage_box_stats", wraps=sections.wage_box_stats
    ) as box_stats_spy:
        write_report({"q3": instrumented_df}, str(tmp_path))
    assert (rows_read.value, box_stats_spy.call_count) == (2 * release.count(), 1)


def test_exported_sections_are_sorted_in_display_order(spark, tmp_path, sample_dir):
    export_report({"q3": table(spark, sample_dir, "filings")}, str(tmp_path))

    def read_csv_rows(section, *columns):
        part_files = sorted((tmp_path / section).glob("*.csv"))
        return (
            pd.concat(
                pd.read_csv(path, usecols=columns)[list(columns)] for path in part_files
            )
            .to_numpy()
            .tolist()
        )

    for section, columns in {
        "monthly_cases": ("COHORT", "DECISION_MONTH"),
        "category_shares": ("COHORT", "VARIABLE", "RANK"),
        "top_employers": ("COHORT", "RANK"),
        "wage_deciles": ("PERCENTILE",),
    }.items():
        assert len(rows := read_csv_rows(section, *columns)) > 10 and rows == sorted(
            rows
        )
    assert read_csv_rows("best_worst_paid_occupations", "SIDE", "RANK")[9:11] == [
        ["top", 10],
        ["bottom", 1],
    ]
    assert read_csv_rows("role_wage_box_stats", "ROLE")[:3] == [
        ["Data Analyst"],
        ["Data Scientist"],
        ["Business Analyst"],
    ]


def test_missing_columns_fail_report_before_writing(tmp_path, release):
    with pytest.raises(LayoutError, match="absent: soc_title, visa_class"):
        write_report({"q3": release.drop("visa_class", "soc_title")}, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_invalid_count_fails_report_in_strict_mode(spark, tmp_path):
    release_df = filings(spark, {"total_worker_positions": "1,000"})
    strict_settings = Settings(strict=True)
    with pytest.raises(ValueError, match="a count is no integer"):
        write_report({"q3": release_df}, str(tmp_path), strict_settings)
    assert not list(tmp_path.iterdir())
    with pytest.raises(PySparkException, match="total_worker_positions is no integer"):
        sections.cohort_totals(
            sections.prepare_filings([release_df], strict_settings), strict_settings
        ).collect()
