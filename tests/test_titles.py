"""Tests for job title normalization, seniority levels and pay ladders."""

from tests.builders import NO_BREAK_SPACE, column, filings
from tests.support import assert_rows_equal
from wagelens.operators.cleaning import clean
from wagelens.operators.titles import build_pay_ladders, with_standard_title

TITLE_CASES = {
    "Sr. Engineer, Software (Req 12)": ("SOFTWARE ENGINEER", "senior"),
    " software  engineer ii \\ operations": ("SOFTWARE ENGINEER", "mid"),
    "Cloud Examiner I, Growth": ("CLOUD EXAMINER", "entry"),
    "Manager, Data Science III": ("DATA SCIENCE MANAGER", "senior"),
    f'Lead Data{NO_BREAK_SPACE}Scientist II "Core Team"': ("DATA SCIENTIST", "lead"),
    "Data-Analyst\n(two sites)": ("DATA ANALYST", "unstated"),
    "Principal C++ Developer \N{EN DASH} Zone 2": ("C++ DEVELOPER", "principal"),
    "Senior Project Lead": ("PROJECT LEAD", "senior"),
    "Lead": ("LEAD", "unstated"),
}


def test_normalizes_titles_and_extracts_seniority_level(spark):
    result_df = with_standard_title(
        column(spark, [*TITLE_CASES, None, " ", "?"], "job_title string")
    )
    assert_rows_equal(
        result_df.drop("level_rank"),
        [(title, *expected) for title, expected in TITLE_CASES.items()],
    )


def test_pay_ladder_compares_each_stated_level_with_previous_level(spark):
    wages = {
        "Cook": "70000",
        "Cook I": "60000",
        "Junior Cook": "0",
        "Sr Cook": "80000",
        "COOK III": "100000",
    }
    rows = (
        {"case_number": title, "job_title": title, "wage_rate_of_pay_from": pay}
        for title, pay in wages.items()
    )
    assert_rows_equal(
        build_pay_ladders(clean(filings(spark, *rows))),
        [
            ("COOK", "unstated", 0, 1, 1, 70_000.0, None),
            ("COOK", "entry", 1, 2, 1, 60_000.0, None),
            ("COOK", "senior", 3, 2, 2, 90_000.0, 1.5),
        ],
    )
