"""Tests for counts, shares and rankings."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import column, filings, create_df
from tests.support import assert_rows_equal
from wagelens.operators import counts
from wagelens.operators.ranking import order_results, preview
from wagelens.operators.running import add_running_max, add_running_sum
from wagelens.plans import sections
from wagelens.settings import ReportRules, Settings

DATED_CASES_SCHEMA = "g string, case_number string, decision_date timestamp_ntz, received_date timestamp_ntz"
DECEMBER = datetime(2024, 12, 1)
JANUARY = datetime(2025, 1, 5)
FEBRUARY = datetime(2025, 2, 1)
MARCH = datetime(2025, 3, 2)


def test_falls_back_to_received_date_only_for_groups_without_decision_dates(spark):
    cases = [
        ("a", JANUARY, DECEMBER),
        ("a", JANUARY, DECEMBER),
        ("b", None, FEBRUARY),
        ("c", MARCH, FEBRUARY),
    ]
    rows = [("decided", *case) for case in cases] + [
        ("open", case, None, received) for case, _, received in cases
    ]
    assert_rows_equal(
        counts.monthly_cases(create_df(spark, rows, DATED_CASES_SCHEMA), ["g"]).select(
            "g", "decision_month", "case_count"
        ),
        [
            ("decided", "2025-01", 1),
            ("decided", "2025-03", 1),
            ("open", "2024-12", 1),
            ("open", "2025-02", 2),
        ],
    )


def test_falls_back_when_decision_date_is_missing_but_not_when_unparseable(spark):
    df = create_df(
        spark,
        [("a", "pending", "1/5/2025")],
        "case_number string, decision_date string, received_date string",
    )
    assert counts.monthly_cases(df).isEmpty()
    assert (
        counts.monthly_cases(df.drop("decision_date")).first().decision_month
        == "2025-01"
    )


def test_value_counts_groups_by_exact_string(spark):
    values_df = column(spark, ["1", "01", " 1", "1", None])
    assert_rows_equal(
        counts.value_counts(values_df, "x"), [("1", 2), ("01", 1), (" 1", 1)]
    )
    assert_rows_equal(
        counts.add_share_and_rank(counts.value_counts(values_df, "x", keep_null=True)),
        [("1", 2, 40.0, 1), (" 1", 1, 20.0, 2), ("01", 1, 20.0, 3), (None, 1, 20.0, 4)],
    )


def test_shares_drop_null_counts_and_handle_zero_total(spark):
    counts_df = create_df(
        spark, [("a", 0), ("b", None)], "value string, row_count long"
    )
    assert_rows_equal(counts.add_share_and_rank(counts_df), [("a", 0, 0.0, 1)])


def test_literal_other_label_is_not_merged_into_other_bucket(spark):
    labels_df = column(spark, ["Other"] * 5 + ["a", "a", " a ", "b", "c", "", None])
    assert_rows_equal(
        counts.top_n_with_other(labels_df, "x", 2),
        [
            (1, "Other", False, 5, 50.0),
            (2, "a", False, 3, 30.0),
            (3, "Other", True, 2, 20.0),
        ],
    )
    assert_rows_equal(counts.top_n_concentration(labels_df, "x", 2), [(4, 10, 8, 80.0)])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("ab é\N{GRINNING FACE}", max_size=5), max_size=60),
    st.sampled_from([None, -1, 0, 1, 3, 99]),
)
def test_top_n_matches_reference_implementation(spark, texts, top_n):
    label_counts = Counter(text.strip() for text in texts if text and text.strip())
    ranked = sorted(label_counts.items(), key=lambda entry: (-entry[1], entry[0]))
    limit = top_n if top_n and top_n > 0 else len(ranked)
    expected = ranked[:limit] + (
        [("Other", sum(count for _, count in ranked[limit:]))] if ranked[limit:] else []
    )
    assert_rows_equal(
        counts.top_n_with_other(column(spark, texts), "x", top_n).select(
            "rank", "label", "row_count"
        ),
        [(rank, *entry) for rank, entry in enumerate(expected, start=1)],
    )


def test_rankings_support_large_limits(spark):
    names = [f"name {index:05d}" for index in range(1050)]
    top_rows = (
        counts.top_n_with_other(column(spark, names), "x", 1001)
        .orderBy("rank")
        .collect()
    )
    assert [row.label for row in top_rows] == [*names[:1001], "Other"]
    assert top_rows[-1].row_count == 49
    flagged_df = filings(
        spark, *({"employer_name": name, "support_h1b": "Yes"} for name in names)
    )
    summary_df = sections.flagged_employer_summary(
        flagged_df, Settings(report=ReportRules(preview_size=1001))
    )
    assert_rows_equal(
        summary_df.select("rank", "employer_name"), enumerate(names[:1001], start=1)
    )


def test_employer_concentration_is_100_percent_without_limit(spark):
    prepared_df = sections.prepare_filings(
        [filings(spark, {}, {"employer_name": "Birch"})]
    )
    counts_df = sections.count_cohort_values(prepared_df, ["employer_name"])
    concentration_df = sections.employer_concentration(
        counts_df, Settings(report=ReportRules(top_employers=0))
    )
    assert_rows_equal(concentration_df.select("top_rows", "top_pct"), [(2, 100.0)] * 3)


def test_running_aggregates_carry_across_range_partitions(spark, spark_options):
    rows = [
        (group, position, None if position % 50 else position % 170)
        for group in ("a", None)
        for position in range(1, 400)
    ]
    df = create_df(spark, rows, "g string, place long, x long")
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with spark_options(many_partitions_conf):
        running_sum_df = add_running_sum(df, "total", F.col("x"), ["g"], ["place"])
        result_df = add_running_max(
            running_sum_df, "most", F.col("x"), ["g"], ["place"]
        )

    def compute_expected(group, position, _):
        window_values = [
            x for g, pos, x in rows if g == group and pos <= position and x is not None
        ]
        return (
            (sum(window_values), max(window_values)) if window_values else (None, None)
        )

    assert_rows_equal(result_df, [(*row, *compute_expected(*row)) for row in rows])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "2", "0", "-1", "x", None], ("X", 2, 6, 33.3, 1)),
        ([], ("X", 0, 0, None, 1)),
    ],
)
def test_nonzero_share_counts_all_rows_and_skips_missing_columns(
    spark, values, expected
):
    assert_rows_equal(
        counts.nonzero_share(column(spark, values), ["x", "absent"]), [expected]
    )
    assert counts.nonzero_share(column(spark, values), ["absent"]).isEmpty()


def test_null_name_counts_as_one_flagged_employer(spark):
    answers_df = create_df(
        spark,
        [("Yes", "A"), ("Yes", "A"), ("Yes", None), ("yes", "B")],
        "says string, employer_name string",
    )
    assert_rows_equal(
        counts.find_flagged_employers(answers_df, ["says"]),
        [("says", "A"), ("says", None)],
    )


def test_ordering_and_preview_are_deterministic(spark):
    df = create_df(
        spark, [("b", 1), (None, 1), ("c", 2), ("a", 1)], "name string, n long"
    )
    assert [
        row.name for row in order_results(df, ["n", "name"], {"n": [2, 1]}).collect()
    ] == ["c", None, "a", "b"]
    assert [row.name for row in preview(df, 2, ["n", "name"]).collect()] == [None, "a"]
