"""Tests for column name standardization, date coercion and unions across different schemas."""

from datetime import datetime

import pytest

from tests.builders import create_df
from tests.support import assert_rows_equal
from wagelens.operators.columns import (
    LayoutError,
    coerce_dates,
    select_columns,
    standardize_columns,
    union_releases,
)
from wagelens.operators.quality import profile_columns, profile_releases


def test_column_names_are_trimmed_and_uppercased(spark):
    df = create_df(spark, [], "` case_number\t` string, Job_Title string, `a.b` string")
    assert standardize_columns(df).columns == ["CASE_NUMBER", "JOB_TITLE", "A.B"]
    assert standardize_columns(standardize_columns(df)).columns == [
        "CASE_NUMBER",
        "JOB_TITLE",
        "A.B",
    ]


def test_column_name_collision_raises(spark):
    with pytest.raises(LayoutError, match="collide: NAME"):
        standardize_columns(create_df(spark, [], "name string, `Name ` string"))


def test_select_uses_requested_order_and_reports_all_missing_columns(spark):
    df = create_df(spark, [("1", "2")], "A string, `b.c` string")
    assert_rows_equal(select_columns(df, ["B.C", "a"]), [("2", "1")])
    with pytest.raises(LayoutError, match="absent: x, y"):
        select_columns(df, ["a", "x", "y"])


def test_coerces_only_known_date_columns_present_in_schema(spark):
    typed_df = coerce_dates(
        create_df(
            spark, [("1/15/2025", "1/15/2025")], "END_DATE string, other_date string"
        )
    )
    assert typed_df.dtypes == [("END_DATE", "timestamp_ntz"), ("other_date", "string")]


def test_unions_releases_by_name_with_mixed_date_types(spark):
    end_date = datetime(2025, 1, 15)
    timestamp_df = create_df(
        spark, [("y", end_date)] * 2, "y string, END_DATE timestamp_ntz"
    )
    string_df = create_df(
        spark, [("pending", "z"), ("2025-01-15", "z")], "end_date string, z string"
    )
    union_df = union_releases([timestamp_df, string_df])
    assert union_df.columns == ["end_date", "y", "z"]
    assert_rows_equal(
        union_df,
        [
            (end_date, "y", None),
            (end_date, "y", None),
            (None, None, "z"),
            (end_date, None, "z"),
        ],
    )


def test_profile_counts_blank_strings_as_non_null(spark):
    df = create_df(
        spark, [("", 1.0), (None, None), (" ", None)], "`a.b` string, n double"
    )
    assert_rows_equal(
        profile_columns(df).drop("stage"),
        [("A.B", "text", 3, 2), ("N", "number", 3, 1)],
    )


def test_release_is_profiled_before_and_after_type_coercion(spark):
    release_df = create_df(spark, [("pending",), ("2025-01-15",)], "end_date string")
    assert_rows_equal(
        profile_releases({"old": release_df})
        .filter("column_name = 'END_DATE'")
        .drop("column_name"),
        [
            ("old", "text", 2, 2),
            ("appended", "timestamp", 2, 1),
            ("clean", "timestamp", 2, 1),
        ],
    )
