"""Tests that approximate queries stay within their documented error bounds."""

import math
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.support import assert_rows_equal, sorted_rows, run_sql
from wagelens.operators import neighbors
from wagelens.operators.neighbors import find_nearest_neighbors
from wagelens.operators.sketches import approx_frequent_items
from wagelens.queries import employers, estimates, sql


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_case_counts_within_error_bounds(spark, data_dir):
    exact_sql = f"""{sql.CLEANING_CTES}
        SELECT ['month_state', 'month', 'state', 'total'][grouping(month, state) + 1], month, state, count(*),
            count(DISTINCT case_number), count(DISTINCT {sql.label("employer_name")})
        FROM (SELECT *, strftime(decision_date, '%Y-%m') AS month, {sql.code("worksite_state")} AS state FROM clean)
        WHERE month IS NOT NULL AND state IS NOT NULL GROUP BY CUBE (month, state)"""
    approx_rows = sorted_rows(estimates.approx_case_counts(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05, abs=2)


def test_approx_wage_deciles_within_error_bounds(spark, data_dir):
    exact_sql = f"""{sql.CLEANING_CTES}
        SELECT cohort, {sql.label("soc_title")} AS occupation, list(wage ORDER BY wage)
        FROM cohort_rows WHERE occupation IS NOT NULL AND wage IS NOT NULL GROUP BY ALL"""
    wages_by_group = {
        row[:2]: row[2] for row in sorted_rows(run_sql(exact_sql, data_dir))
    }
    approx_rows = sorted_rows(estimates.approx_wage_deciles(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [
        (*group, percentile)
        for group in wages_by_group
        for percentile in range(10, 100, 10)
    ]
    for cohort, occupation, percentile, n, value in approx_rows:
        wages = wages_by_group[cohort, occupation]
        assert n == len(wages)
        assert (
            wages[(percentile - 1) * (n - 1) // 100]
            <= value
            <= wages[math.ceil((percentile + 1) * (n - 1) / 100)]
        )


def test_approx_frequent_employers_within_error_bounds(spark, data_dir):
    exact_sql = f"""{sql.CLEANING_CTES}
        SELECT cohort, employer, count(*), sum(count(*)) OVER (PARTITION BY cohort)::BIGINT
        FROM (SELECT cohort, {sql.label("employer_name")} AS employer FROM cohort_rows)
        WHERE employer IS NOT NULL GROUP BY cohort, employer"""
    approx_counts = {
        row[:2]: row[2:]
        for row in sorted_rows(estimates.approx_frequent_employers(spark, data_dir))
    }
    for cohort, employer, row_count, total in sorted_rows(run_sql(exact_sql, data_dir)):
        if estimate := approx_counts.pop((cohort, employer), None):
            assert (
                row_count >= 0.003 * total
                and abs(estimate[0] - row_count) <= 0.001 * total
                and estimate[1] == total
            )
        else:
            assert row_count < 0.005 * total
    assert not approx_counts


def test_approx_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).select(
        F.expr(
            "string(if(id % 3 = 0, -1, if(id % 200 = 1, -2, if(id % 120 = 2, -3, id))))"
        ).alias("x")
    )
    approx_counts = {
        row.x: row.row_estimate for row in approx_frequent_items(df, "x").collect()
    }
    assert approx_counts == pytest.approx({"-1": 200_000, "-3": 5_000}, abs=600)


def assert_near_exact_top_k(
    result_pdf: pd.DataFrame, input_pdf: pd.DataFrame, min_rows: int
):
    counts = pd.crosstab(input_pdf["employer"], input_pdf["occupation"])
    counts = counts[counts.sum(axis=1) >= min_rows]
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    result_pdf = result_pdf.sort_values(["employer", "rank"])
    employer_idx, neighbor_idx = (
        counts.index.get_indexer(result_pdf[name]) for name in ("employer", "neighbor")
    )
    assert list(result_pdf["rank"]) == [1, 2, 3, 4, 5] * len(counts)
    assert not result_pdf.duplicated(["employer", "neighbor"]).any()
    assert result_pdf["similarity"].to_numpy() == pytest.approx(
        cosines[employer_idx, neighbor_idx]
    )
    similarity = result_pdf["similarity"].to_numpy().reshape(-1, 5)
    assert (np.diff(similarity) <= 0).all()
    assert np.mean(similarity >= -np.sort(-cosines)[:, :5] - 0.02) >= 0.9


def test_similar_employers_approximates_exact_top_k(spark, data_dir):
    hires_sql = f"""
        SELECT {sql.code("employer_name")} AS employer, {sql.code("soc_title")} AS occupation
        FROM ({sql.BOTH_RELEASES})"""
    assert_near_exact_top_k(
        employers.similar_employers(spark, data_dir).toPandas(),
        run_sql(hires_sql, data_dir).to_pandas().dropna(),
        20,
    )


def test_neighbor_search_with_small_blocks_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    employer = np.repeat(np.arange(1500), 20)
    occupation = np.where(employer % 3 == 0, 1, rng.zipf(1.4, len(employer)) % 60)
    hires_pdf = pd.DataFrame({"employer": employer, "occupation": occupation}).astype(
        str
    )
    neighbors_df = find_nearest_neighbors(
        create_df(spark, hires_pdf.to_numpy(), "employer string, occupation string"),
        "employer",
        "occupation",
        block_size=48,
    )
    assert_near_exact_top_k(neighbors_df.toPandas(), hires_pdf, 1)


def test_neighbor_search_continues_when_first_pass_has_low_recall(spark):
    rng = np.random.default_rng(6)
    hires_pdf = pd.DataFrame(
        {"employer": np.arange(8000) // 10, "occupation": rng.integers(25, size=8000)}
    ).astype(str)
    hires_df = create_df(
        spark, hires_pdf.to_numpy(), "employer string, occupation string"
    )
    assert_near_exact_top_k(
        find_nearest_neighbors(
            hires_df, "employer", "occupation", block_size=24
        ).toPandas(),
        hires_pdf,
        1,
    )


def test_neighbor_search_falls_back_to_exact_when_recall_target_is_never_met(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "REQUIRED_SHARE", 2)
    rng = np.random.default_rng(7)
    hires_pdf = pd.DataFrame(
        {"employer": np.arange(3000) // 10, "occupation": rng.integers(200, size=3000)}
    ).astype(str)
    hires_df = create_df(
        spark, hires_pdf.to_numpy(), "employer string, occupation string"
    )
    with patch.object(
        neighbors, "_compare_blocks", wraps=neighbors._compare_blocks
    ) as compare_spy:
        assert_near_exact_top_k(
            find_nearest_neighbors(
                hires_df, "employer", "occupation", block_size=12
            ).toPandas(),
            hires_pdf,
            1,
        )
    assert [call.args[3] for call in compare_spy.call_args_list] == [0, 1, 25]


def test_neighbor_search_returns_all_other_employers_when_fewer_than_k(spark):
    df = create_df(
        spark,
        [("a", "x"), ("b", "y"), ("c", "x"), ("c", "x")],
        "employer string, occupation string",
    )
    assert_rows_equal(
        find_nearest_neighbors(df, "employer", "occupation"),
        [
            ("a", 1, "c", 1.0),
            ("a", 2, "b", 0.0),
            ("b", 1, "a", 0.0),
            ("b", 2, "c", 0.0),
            ("c", 1, "a", 1.0),
            ("c", 2, "b", 0.0),
        ],
    )
    assert find_nearest_neighbors(df, "employer", "occupation", min_rows=2).isEmpty()
