"""Machine learning queries: market wages, occupations, denial risk, pay units, employer segments and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.models import denial, going_wage, occupation, pay_unit
from wagelens.models.forecast import backtest, forecast_cases, monthly_history
from wagelens.models.outlook import sponsor_outlook
from wagelens.models.segments import segment_employers
from wagelens.plans.modelling import ReleaseModel, train_and_score
from wagelens.queries.tables import (
    ALL_RELEASES,
    MAIN,
    NEXT,
    PRIOR,
    appended,
    load_prepared_filings,
    table,
)
from wagelens.sources.scratch import create_scratch_folder


def _score_next_release(
    model: ReleaseModel, spark: SparkSession, data_dir: str
) -> DataFrame:
    train_df = table(spark, data_dir, MAIN)
    scoring_df = table(spark, data_dir, NEXT)
    return train_and_score(
        model, train_df, scoring_df, create_scratch_folder(spark, "model")
    )


def wage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a market wage model on the main release, and compare the next release's offers with its predictions."""
    return _score_next_release(going_wage, spark, data_dir).drop("usual_wage")


def occupation_from_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the occupation from the job title, to impute missing values that make filters skip filings."""
    return _score_next_release(occupation, spark, data_dir)


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a denial classifier on the main release, and score the next release."""
    return _score_next_release(denial, spark, data_dir)


def pay_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pay unit for an amount, to recover wages whose unit is missing or incorrect."""
    return _score_next_release(pay_unit, spark, data_dir)


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into five segments by hiring pattern, e.g. staffing firms or high-paying direct employers."""
    return segment_employers(
        load_prepared_filings(spark, data_dir), create_scratch_folder(spark, "segments")
    )


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 months of case counts by cohort and state, to align outreach with the hiring season."""
    return forecast_cases(
        monthly_history(load_prepared_filings(spark, data_dir, ALL_RELEASES))
    )


def volume_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last three observed months, and compare its error with a naive baseline."""
    return backtest(
        monthly_history(load_prepared_filings(spark, data_dir, ALL_RELEASES))
    )


def transfer_sponsor_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from earlier releases which employers will next sponsor a data-job transfer, to prioritize outreach."""
    history_df = appended(spark, data_dir, (PRIOR, MAIN))
    next_release_df = table(spark, data_dir, NEXT)
    return sponsor_outlook(
        history_df, next_release_df, create_scratch_folder(spark, "outlook")
    )
