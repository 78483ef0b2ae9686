"""Tests for model accuracy on a holdout release and for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import filings, create_df
from tests.support import assert_rows_equal, run_sql
from wagelens.functions.pay import PERIODS_PER_YEAR
from wagelens.models import denial, going_wage, occupation, pay_unit
from wagelens.models.forecast import backtest, forecast_cases, month_coverage
from wagelens.models.outlook import sponsor_outlook
from wagelens.models.segments import SHARE_COLUMNS, segment_employers
from wagelens.plans.modelling import train_and_score
from wagelens.plans.sections import prepare_filings
from wagelens.queries import predictions, sql
from wagelens.queries.tables import appended, load_prepared_filings, table

TRAINING_SQL = sql.build_cleaning_ctes("SELECT * FROM filings")
HOLDOUT_SQL = sql.build_cleaning_ctes("SELECT * FROM filings_next")


@pytest.fixture
def run_model(spark, sample_dir, tmp_path):
    """Train and score a model, assert that masked columns do not affect predictions, and return scores and evaluation."""

    def run(model, prediction_col, masked_values):
        holdout_df = table(spark, sample_dir, "filings_next")
        scores_df = train_and_score(
            model, table(spark, sample_dir, "filings"), holdout_df, str(tmp_path)
        )
        masked_df = holdout_df.withColumns(
            {
                name: F.lit(value).cast(holdout_df.schema[name].dataType)
                for name, value in masked_values.items()
            }
        )
        assert_rows_equal(
            model.score(masked_df, f"{tmp_path}/model").select(prediction_col),
            scores_df.select(prediction_col),
        )
        return (
            scores_df.toPandas(),
            spark.read.parquet(f"{tmp_path}/evaluation").toPandas(),
        )

    return run


def test_wage_model_beats_occupation_median_baseline(run_model, sample_dir):
    scores, evaluation = run_model(going_wage, "predicted_wage", {"case_status": None})
    baseline_sql = f"""{HOLDOUT_SQL},
        known AS ({TRAINING_SQL} SELECT {sql.label("soc_title")} AS title, wage FROM clean WHERE wage > 0)
        SELECT count(*) AS n, avg(abs(ln(coalesce(usual, (SELECT median(wage) FROM known)) / wage))) AS error
        FROM clean LEFT JOIN (SELECT title, median(wage) AS usual FROM known GROUP BY title)
            ON title = {sql.label("soc_title")}
        WHERE wage > 0"""
    (baseline,) = run_sql(baseline_sql, sample_dir).to_pylist()
    error = np.log(scores["predicted_wage"] / scores["wage"]).abs().mean(skipna=False)
    assert error <= 0.9 * baseline["error"]
    assert list(evaluation.iloc[0]) == pytest.approx(
        [baseline["n"], error, baseline["error"]]
    )


def test_wage_model_does_not_leak_target_wage(spark, tmp_path):
    train_df = filings(spark, {}, {"wage_rate_of_pay_from": "110000"})
    null_features = dict.fromkeys(
        ("job_title", "soc_title", "employer_name", "worksite_state", "change_employer")
    )
    scores_df = train_and_score(
        going_wage,
        train_df,
        filings(spark, {}, {"wage_rate_of_pay_from": "9e6"}, null_features),
        str(tmp_path),
    )
    assert [row.predicted_wage for row in scores_df.collect()] == pytest.approx(
        [100_000] * 3, rel=0.01
    )
    assert scores_df.dropna().select("predicted_wage").distinct().count() == 1


def test_occupations_are_inferred_from_titles(run_model):
    scores, evaluation = run_model(
        occupation, "predicted_occupation", {"soc_title": None, "employer_name": None}
    )
    labeled = scores.dropna(subset="occupation")
    accuracy = (labeled["occupation"] == labeled["predicted_occupation"]).mean()
    assert accuracy >= 0.6
    assert evaluation["accuracy"].item() == pytest.approx(accuracy)


def test_unknown_title_falls_back_to_most_frequent_occupation(spark, tmp_path):
    train_df = filings(
        spark,
        {},
        {},
        {"job_title": "Straßenbauer", "soc_title": " Pavers"},
        {"soc_title": " "},
    )
    titles = ["STRASSENBAUER II", "straßenbauer", "Astronaut", "123", None]
    holdout_df = filings(spark, *({"job_title": title} for title in titles))
    scores_df = train_and_score(occupation, train_df, holdout_df, str(tmp_path))
    assert_rows_equal(
        scores_df.select("job_title", "predicted_occupation"),
        zip(titles, ["PAVERS"] * 2 + ["STATISTICIANS"] * 3, strict=True),
    )
    untrained_scores_df = train_and_score(
        occupation, train_df.limit(0), holdout_df, str(tmp_path)
    )
    assert_rows_equal(untrained_scores_df.select("predicted_occupation"), [(None,)] * 5)


def test_denied_filings_get_higher_risk_scores(run_model):
    masked_values = dict.fromkeys(
        ("case_number", "case_status", "decision_date", "original_cert_date")
    )
    scores, evaluation = run_model(denial, "risk", masked_values)
    denied_risks, other_risks = (
        scores["risk"][scores["denied"] == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(denied_risks[:, None] - other_risks).mean() + 1) / 2
    assert auc >= 0.7
    assert evaluation["ordered_pair_share"].item() == pytest.approx(auc)
    assert scores["risk"].between(0, 1).all()


def test_pay_units_are_inferred_from_amounts(run_model):
    scores, evaluation = run_model(
        pay_unit, "predicted_unit", {"wage_unit_of_pay": "Week"}
    )
    labeled = scores.dropna(subset="stated_unit")
    assert (labeled["predicted_unit"] != labeled["stated_unit"]).sum() <= (
        labeled["stated_unit"] != "YEAR"
    ).sum() / 2
    assert scores["repaired_wage"].equals(
        scores["amount"] * scores["predicted_unit"].map(PERIODS_PER_YEAR)
    )
    assert evaluation["filings"].sum() == len(scores)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (predictions.wage_model, "clean WHERE wage > 0"),
        (predictions.occupation_from_job_title, "appended"),
        (predictions.denial_risk_model, "appended"),
        (predictions.pay_unit_repair, "parsed WHERE amount > 0"),
    ],
)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, query, rows):
    scores_df = query(spark, awkward_dir)
    predicted_df = scores_df.dropna(subset=scores_df.columns[-1]).select("case_number")
    assert_rows_equal(
        predicted_df,
        run_sql(f"{HOLDOUT_SQL} SELECT case_number FROM {rows}", awkward_dir),
    )


def test_segments_are_compact_and_centroids_are_written(spark, sample_dir, tmp_path):
    employers = segment_employers(
        load_prepared_filings(spark, sample_dir), str(tmp_path)
    ).toPandas()
    shares_sql = f"""{sql.CLEANING_CTES}
        SELECT {sql.label("employer_name")} AS employer, count(*) FILTER ({sql.IS_DATA_JOB}) / count(*),
            count(*) FILTER (h_1b_dependent = 'Yes') / count(*),
            count(*) FILTER ({sql.code("worksite_state")} != {sql.code("employer_state")}) / count(*),
            count(*) FILTER (wage > 120000) / count(*)
        FROM clean WHERE employer IS NOT NULL GROUP BY employer HAVING count(*) >= 10"""
    assert_rows_equal(
        employers.drop(columns="segment").to_numpy(), run_sql(shares_sql, sample_dir)
    )
    points = employers[list(SHARE_COLUMNS)].to_numpy()
    centroids = employers.groupby("segment")[list(SHARE_COLUMNS)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == employers["segment"]).mean() >= 0.95
    assert (
        squared_distances[employers.index, employers["segment"]].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/centers"),
        centroids.assign(size=employers.groupby("segment").size()).itertuples(),
    )


@pytest.mark.parametrize("kinds", [2, 5, 6])
def test_no_empty_segments_when_most_employers_are_identical(spark, tmp_path, kinds):
    dependent_counts = [0] * 200 + list(range(1, kinds))
    rows = [
        {
            "employer_name": f"Firm {employer_idx}",
            "h_1b_dependent": "Yes" if row_idx < dependent_count else "No",
        }
        for employer_idx, dependent_count in enumerate(dependent_counts)
        for row_idx in range(10)
    ]
    segmented_df = segment_employers(
        prepare_filings([filings(spark, *rows)]), str(tmp_path)
    )
    assert_rows_equal(
        segmented_df.select("segment").distinct(),
        [(segment,) for segment in range(min(kinds, 5))],
    )


def test_forecast_applies_seasonality_to_latest_level(spark):
    def make_row(year, month, level):
        return (
            "all",
            "NY",
            date(year - (month >= 10), month, 1),
            level * (3 if month == 5 else 1),
        )

    history = [
        make_row(year, month, level)
        for year, level in ((2024, 1000), (2025, 2000))
        for month in range(1, 13)
    ]
    misdated_rows = [
        ("all", "NY", date(2090, 1, 1), 1),
        ("all", "ZZ", date(1990, 1, 1), 1),
    ]
    history_df = create_df(
        spark,
        history + misdated_rows,
        "cohort string, state string, month date, cases long",
    )
    forecast = (
        forecast_cases(history_df)
        .filter("state = 'NY'")
        .orderBy("months_ahead")
        .collect()
    )
    assert (forecast[0].month, forecast[-1].month) == ("2025-10", "2026-09")
    assert [row.forecast_cases for row in forecast] == pytest.approx(
        [2000] * 7 + [6000] + [2000] * 4, rel=0.001
    )
    assert all(row.low_cases < row.forecast_cases < row.high_cases for row in forecast)
    assert backtest(history_df, held_out=5).first().forecast_error < 0.001


def make_constant_history(spark, *extra_rows):
    """Build a 24-month history of 1,000 cases per month ending in September 2025, plus any extra rows."""
    months = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(9, 33)]
    rows = [("all", "NY", month, 1000) for month in months] + [
        ("all", *row) for row in extra_rows
    ]
    return create_df(spark, rows, "cohort string, state string, month date, cases long")


@pytest.mark.parametrize(
    ("month", "cases", "status"),
    [
        (date(2027, 1, 1), 49, "stray"),
        (date(2027, 1, 1), 50, "stray"),
        (date(2027, 1, 1), 900, "stray"),
        (date(2025, 10, 1), 100, "partial"),
        (date(2025, 10, 1), 600, "used"),
    ],
)
def test_forecast_is_robust_to_misdated_cases_and_partial_months(
    spark, month, cases, status
):
    history_df = make_constant_history(spark, ("NY", month, cases))
    first_row = forecast_cases(history_df).orderBy("months_ahead").first()
    assert (first_row.month, first_row.cases_left_out) == (
        ("2025-11", 0) if status == "used" else ("2025-10", cases)
    )
    assert (
        first_row.forecast_cases == pytest.approx(1000)
        and first_row.low_cases < 1000 < first_row.high_cases
    )
    assert_rows_equal(
        month_coverage(history_df).filter("cases != 1000"), [(month, cases, status)]
    )


def test_forecast_with_earlier_as_of_date_keeps_all_series(spark):
    history_df = make_constant_history(spark, ("ZZ", date(1990, 1, 1), 2))
    forecast_df = forecast_cases(history_df, horizon=1, as_of=date(2025, 6, 1))
    assert_rows_equal(
        forecast_df.select("state", "month", "forecast_cases", "cases_left_out"),
        [("NY", "2025-07", 1000.0, 3000), ("ZZ", "2025-07", 0.0, 2)],
    )


def test_sponsor_outlook_beats_past_transfers_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    history_df = appended(spark, data_dir, ("filings_prior", "filings"))
    holdout_df = table(spark, data_dir, "filings_next")
    scores_df = sponsor_outlook(history_df, holdout_df, str(tmp_path))
    sql_template = f"""
        SELECT {sql.code("employer_name")} AS employer, case_number, {sql.IS_DATA_JOB} AND {sql.IS_TRANSFER} AS moved
        FROM @ WHERE employer IS NOT NULL AND case_number IS NOT NULL"""
    expected_sql = f"""
        WITH past AS ({sql_template.replace("@", "filings_prior")} UNION ALL {sql_template.replace("@", "filings")})
        SELECT employer, count(DISTINCT case_number) FILTER (moved), employer IN (
            SELECT employer FROM ({sql_template.replace("@", "filings_next")}) ANTI JOIN past USING (case_number) WHERE moved)
        FROM past GROUP BY employer"""
    assert_rows_equal(scores_df.drop("chance"), run_sql(expected_sql, data_dir))
    auc_by_column = dict(
        spark.read.parquet(f"{tmp_path}/evaluation")
        .select("ordered_by", "ordered_pair_share")
        .collect()
    )
    assert auc_by_column["chance"] > max(auc_by_column["past_cases"], 0.8)
    no_holdout_scores_df = sponsor_outlook(
        history_df, holdout_df.limit(0), f"{tmp_path}/blind"
    )
    assert_rows_equal(
        *(
            df.select("employer", F.round("chance", 6))
            for df in (no_holdout_scores_df, scores_df)
        )
    )


def test_forecast_beats_naive_baseline(spark, data_root):
    cohort_metrics = predictions.volume_forecast_backtest(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert len(cohort_metrics) == 3
    assert all(
        row.forecast_error < row.naive_error and row.share_in_range > 0.85
        for row in cohort_metrics
    )
