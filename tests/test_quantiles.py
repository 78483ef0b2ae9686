"""Tests for exact quantiles, box plot statistics and iterative outlier trimming against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import column, create_df
from tests.support import assert_rows_equal
from wagelens.operators.quantiles import (
    find_box_outliers,
    compute_box_stats,
    describe,
    percentile_steps,
    build_quantile_table,
    compute_quantiles,
)
from wagelens.operators.trimming import trim_outliers
from wagelens.operators.wages import compute_group_medians, top_bottom_medians

FLOAT_VALUES = st.floats(-1e9, 1e9, allow_subnormal=False) | st.sampled_from(
    [0.0, -0.0, 1e-12, 95_000.0, 95_000.01, 95_000.02]
)


@pytest.fixture
def four(spark):
    return column(spark, ["10", "20", "30", "100", "junk", None])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", None]),
        st.lists(FLOAT_VALUES, min_size=1, max_size=80),
    ),
    st.integers(1, 5),
)
def test_quantiles_match_numpy_regardless_of_partitioning(
    spark, groups, num_partitions
):
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "g string, x double",
    )
    quantile_rows = (
        build_quantile_table(df.repartition(num_partitions), "x", 0.125, ["g"])
        .orderBy("percentile")
        .collect()
    )
    assert len(quantile_rows) == 9 * len(groups)
    for key, values in groups.items():
        actual = [row.value for row in quantile_rows if row.g == key]
        assert actual == sorted(actual)
        assert actual == pytest.approx(
            np.quantile(values, np.linspace(0, 1, 9)), abs=1e-6
        )


def test_quantile_weights_are_treated_as_row_frequencies(spark):
    weighted_df = create_df(
        spark,
        [(1.0, 3_000_000_000), (2.0, 1), (5.0, 3_000_000_001)],
        "x double, times long",
    )
    assert_rows_equal(
        compute_quantiles(weighted_df, "x", {"median": 50}, weight="times"),
        [(6_000_000_002, 3.5)],
    )


def test_percentile_steps():
    assert percentile_steps(0.01) == list(range(101))
    assert percentile_steps(0.3) == [0, 30, 60, 90]
    assert percentile_steps(0.375) == [0, 37.5, 75]
    with pytest.raises(ValueError, match="step"):
        percentile_steps(0)


def test_quantile_table_parses_strings_and_formats_values(spark):
    quantiles_df = build_quantile_table(
        column(spark, ["1000", "2001", "x"]), "x", 0.5, formatted=True
    )
    assert_rows_equal(
        quantiles_df,
        [(0, 1000.0, "1,000"), (50, 1500.5, "1,500"), (100, 2001.0, "2,001")],
    )


def test_null_and_nan_input_returns_empty_result(spark):
    missing_values_df = column(spark, [None, float("nan")], "x double")
    assert build_quantile_table(missing_values_df, "x").isEmpty()
    assert compute_box_stats(missing_values_df, "x").isEmpty()


def test_describe_returns_summary_statistics(four):
    assert_rows_equal(
        describe(four, "x"),
        [(4, 40.0, np.std([10, 20, 30, 100], ddof=1), 10.0, 17.5, 25.0, 47.5, 100.0)],
    )


def test_stddev_is_numerically_stable_for_large_mean(spark):
    assert (
        describe(column(spark, [1e12 + 1, 1e12 + 2, 1e12 + 3], "x double"), "x")
        .first()
        .stddev
        == 1
    )
    assert describe(column(spark, [5.0], "x double"), "x").first().stddev is None


def test_whiskers_are_clamped_to_quartiles(four):
    assert_rows_equal(
        compute_box_stats(four, "x"), [(4, 17.5, 25.0, 47.5, 10.0, 47.5, 1)]
    )
    assert_rows_equal(find_box_outliers(four, "x"), [("100", "high")])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = [("on", x) for x in (-1, 2, 3, 4, 7)] + [(None, x) for x in (-2, 2, 3, 4, 8)]
    assert_rows_equal(
        find_box_outliers(create_df(spark, rows, "g string, x long"), "x", ["g"]),
        [(None, -2, "low"), (None, 8, "high")],
    )


def test_top_bottom_medians_can_overlap_and_break_ties_by_name(spark):
    rows = [
        ("b", 1.0),
        (" b", 3.0),
        ("a", 2.0),
        ("a", 2.0),
        ("c", 0.0),
        ("c", 1.0),
        ("d", 9.0),
        ("d", None),
        (" ", 9.0),
    ]
    medians_df = compute_group_medians(
        create_df(spark, rows, "job string, pay double"),
        2,
        group_column="job",
        wage_column="pay",
    )
    assert_rows_equal(
        top_bottom_medians(medians_df, 2, group_column="job"),
        [
            ("top", 1, "a", 2, 2.0),
            ("top", 2, "b", 2, 2.0),
            ("bottom", 1, "c", 2, 0.5),
            ("bottom", 2, "a", 2, 2.0),
        ],
    )


def test_group_medians_raise_on_missing_column(spark):
    with pytest.raises(ValueError, match="absent: soc_title"):
        compute_group_medians(column(spark, [1.0], "offered_wage_annual_usd double"))


def reference_iqr_trim(values):
    remaining, iterations = np.array(values), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(values),
                len(remaining),
                *np.quantile(remaining, [0, 0.5, 1]),
            )
        remaining, iterations = inliers, iterations + 1


def test_trim_outliers_matches_reference_implementation(spark):
    groups = {
        "long tails": np.random.default_rng(1).standard_t(1, 400).round(1).tolist(),
        "doubling": [2.0**power for power in range(16)],
        "mostly equal": [5.0] * 9 + [6.0],
        None: [7.0],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "g string, x double",
    )
    expected = [(key, *reference_iqr_trim(values)) for key, values in groups.items()]
    assert max(row[1] for row in expected) > 3
    assert_rows_equal(trim_outliers(df, "x", "g"), expected)
