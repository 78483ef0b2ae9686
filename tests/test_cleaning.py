"""Tests for wage annualization and outlier filtering."""

import pytest

from tests.builders import create_df
from tests.support import assert_rows_equal
from wagelens.operators.cleaning import (
    add_annual_wage,
    audit_cleaning,
    clean,
    filter_wage_outliers,
)
from wagelens.settings import CleaningRules

PAY_SCHEMA = "wage_rate_of_pay_from string, wage_unit_of_pay string"

# Amount, unit, expected annual wage with a threshold of 50,000, and whether the row passes the default caps.
PAY_CASES = [
    ("$120,000.00", "Year", 120_000.0, True),
    ("60 - 70", "Hour", 124_800.0, True),
    ("2000", "week", 104_000.0, True),
    ("4000", " bi_weekly ", 104_000.0, True),
    ("4000", "Bi Weekly", None, True),
    ("1000", "Hour", 2_080_000.0, True),
    ("1000.5", "Hour", 2_081_040.0, False),
    ("10001", "Week", 520_052.0, False),
    ("50000", "Bi-Weekly", 1_300_000.0, True),
    ("50001", "Month", 50_001.0, True),
    ("250001", "Month", 250_001.0, False),
    ("95000", "Hour", 95_000.0, False),
    ("95000", None, 95_000.0, True),
    ("45", None, None, True),
    ("9000000", "Year", 9_000_000.0, True),
    ("0", "Year", 0.0, True),
    ("-500", "Week", None, True),
    ("nan", "Hour", None, True),
    (None, "Year", None, True),
]


@pytest.fixture
def pay(spark):
    return create_df(spark, [case[:2] for case in PAY_CASES], PAY_SCHEMA)


def test_annualizes_wages(pay):
    assert_rows_equal(add_annual_wage(pay, 50_000), [case[:3] for case in PAY_CASES])


def test_clean_equals_annualizing_and_filtering_in_either_order(pay):
    expected = [case[:3] for case in PAY_CASES if case[3]]
    assert_rows_equal(clean(pay), expected)
    assert_rows_equal(filter_wage_outliers(add_annual_wage(pay, 50_000)), expected)
    assert_rows_equal(add_annual_wage(filter_wage_outliers(pay), 50_000), expected)


def test_clean_is_idempotent(pay):
    assert_rows_equal(clean(clean(pay)), clean(pay))


def test_annual_threshold_is_exclusive_and_can_be_disabled(spark):
    pay_df = create_df(spark, [("60000", "Month"), ("60001", "Month")], PAY_SCHEMA)
    assert [row[2] for row in add_annual_wage(pay_df).collect()] == [720_000, 60_001]
    assert [row[2] for row in add_annual_wage(pay_df, None).collect()] == [
        720_000,
        720_012,
    ]
    assert_rows_equal(
        audit_cleaning(pay_df, CleaningRules(annual_threshold=None)),
        [("MONTH", "annualized", 2, 60_000, 60_001)],
    )


def test_custom_caps_are_merged_with_defaults(spark):
    pay_df = create_df(
        spark,
        [("501", "Hour"), ("101", "BiWeekly"), ("3e6", "Year"), ("10001", "Week")],
        PAY_SCHEMA,
    )
    assert_rows_equal(
        filter_wage_outliers(pay_df, {"hour": 500, "Year": 2e6, "biweekly": 100}),
        [("101", "BiWeekly")],
    )


def test_supports_custom_column_names_and_types(spark):
    pay_df = create_df(
        spark, [(50.0, "Hour"), (5000.0, "Hour")], "`Rate ` double, per string"
    )
    column_kwargs = {"amount_column": "RATE", "unit_column": "Per"}
    assert [
        row.pay
        for row in add_annual_wage(pay_df, wage_column="pay", **column_kwargs).collect()
    ] == [104_000, 10_400_000]
    assert filter_wage_outliers(pay_df, **column_kwargs).columns == ["Rate ", "per"]
    assert filter_wage_outliers(
        pay_df, standard_names=True, **column_kwargs
    ).first().asDict() == {"RATE": 50, "PER": "Hour"}


def test_missing_pay_columns_are_treated_as_null(spark):
    assert_rows_equal(
        clean(create_df(spark, [("70000",), ("7",)], "wage_rate_of_pay_from string")),
        [("70000", 70_000.0), ("7", None)],
    )
    assert_rows_equal(
        clean(create_df(spark, [("Hour",)], "wage_unit_of_pay string")),
        [("Hour", None)],
    )
