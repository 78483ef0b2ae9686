"""Tests for filters, cohorts and roles."""

import pytest
from pyspark.errors import PySparkException

from tests.builders import column, filings, create_df
from tests.support import assert_rows_equal
from wagelens.operators import filters
from wagelens.operators.cohorts import explode_cohorts, tag_cohorts
from wagelens.operators.roles import (
    add_role_flags,
    pivot_role_quantiles,
    explode_role_wages,
)
from wagelens.settings import Role, TitleRules

# (job_title, soc_title, is_data_job, is_data_analyst, is_data_scientist, is_business_analyst)
TITLE_CASES = [
    ("Sr. DATA ANALYST", "Statisticians", True, True, False, False),
    ("Metadata Analyst", None, True, True, False, False),
    ("Business Analyst, Data Science", "Economists", True, False, True, True),
    ("Engineer", " data scientists ", True, False, False, False),
    ("Engineer", "Data Scientist", False, False, True, False),
    (None, "Business Intelligence Analysts", True, False, False, True),
    ("Business Systems Analyst", "Software Developers", False, False, False, False),
    ("x" * 5000 + " advanced analytics", None, True, True, False, False),
    (None, None, False, False, False, False),
]


@pytest.fixture
def titles(spark):
    return create_df(
        spark, [row[:2] for row in TITLE_CASES], "job_title string, soc_title string"
    )


def test_position_filter_keeps_data_jobs(titles):
    assert_rows_equal(
        filters.filter_positions(titles), [row[:2] for row in TITLE_CASES if row[2]]
    )


def test_exact_title_filter_matches_full_title_without_trimming_targets(titles):
    assert_rows_equal(
        filters.filter_title_exact(titles, ["DATA SCIENTISTS", " Economists"]),
        [("Engineer", " data scientists ")],
    )
    assert filters.filter_title_exact(titles, []).isEmpty()


def test_keywords_match_literally_and_empty_list_keeps_all_rows(spark):
    jobs_df = column(
        spark,
        ["C++ Developer", "Cxx Developer", "a.a", "aba", None],
        "job_title string",
    )
    assert_rows_equal(
        filters.filter_title_keywords(jobs_df, ["c++", "A.A"]),
        [("C++ Developer",), ("a.a",)],
    )
    assert filters.filter_title_keywords(jobs_df, []).count() == 5


def test_transfer_filter_requires_positive_integer(spark):
    counts_df = column(
        spark, ["1", " 3", "0", "-1", "1.0", None], "change_employer string"
    )
    assert_rows_equal(filters.filter_change_employer(counts_df), [("1",), (" 3",)])


def test_strict_mode_raises_on_invalid_count_only_for_data_jobs(spark):
    filings_df = filings(spark, {}, {"job_title": "Cook", "change_employer": "Y"})
    assert (
        filters.filter_change_employer(filings_df, TitleRules(), strict=True).count()
        == 1
    )
    assert explode_cohorts(tag_cohorts(filings_df, strict=True)).count() == 4
    with pytest.raises(PySparkException, match="change_employer is no integer: 'Y'"):
        tag_cohorts(filings(spark, {"change_employer": "Y"}), strict=True).collect()


def test_state_filter_matches_worksite_or_employer_state(spark):
    states_df = create_df(
        spark,
        [(" ny ", "CA"), (None, "NJ"), ("CA", None)],
        "worksite_state string, employer_state string",
    )
    assert_rows_equal(filters.filter_states(states_df), [(" ny ", "CA"), (None, "NJ")])
    assert filters.filter_states(states_df, ["ny"]).isEmpty()


def test_flag_filter_requires_exact_yes(spark):
    assert_rows_equal(
        filters.filter_flag(column(spark, ["Yes", "yes", "Yes ", None]), "x"),
        [("Yes",)],
    )


def test_missing_values_include_nan_and_blank_strings(spark):
    df = create_df(
        spark,
        [(" a", 0.0), ("\t", 1.0), (None, 1.0), ("b", float("nan")), ("c", None)],
        "x string, y double",
    )
    assert_rows_equal(filters.drop_missing(df, "x", "y"), [(" a", 0.0)])


def test_role_flags_can_overlap_and_do_not_trim_titles(titles):
    assert_rows_equal(
        add_role_flags(titles), [row[:2] + row[3:] for row in TITLE_CASES]
    )


def test_role_flags_support_custom_roles_and_missing_title_column(spark):
    flagged_df = add_role_flags(
        column(spark, ["ML Engineer"], "job_title string"),
        [Role("ML Engineer", ["ml eng"], ["soft"])],
    )
    assert flagged_df.first().asDict() == {
        "job_title": "ML Engineer",
        "ml_engineer": True,
    }


def test_pivot_keeps_column_for_role_without_wages(spark):
    wages_df = create_df(
        spark,
        [("Data Analyst", wage) for wage in (0.0, None, 10.0, 30.0)],
        "job_title string, pay double",
    )
    pivoted_df = pivot_role_quantiles(
        explode_role_wages(wages_df, wage_column="pay"), step=0.5
    )
    assert pivoted_df.columns == [
        "percentile",
        "data_analyst",
        "data_scientist",
        "business_analyst",
    ]
    assert_rows_equal(
        pivoted_df,
        [(0, 10.0, None, None), (50, 20.0, None, None), (100, 30.0, None, None)],
    )
