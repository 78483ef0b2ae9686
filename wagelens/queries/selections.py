"""Single-filter queries on the main release. Each keeps all columns so a filter can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import filters, ranking
from wagelens.queries import sql
from wagelens.queries.tables import MAIN, table


def filter_title_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose SOC title matches a target occupation."""
    return filters.filter_title_exact(table(spark, data_dir, MAIN))


FILTER_TITLE_EXACT_SQL = f"SELECT * FROM filings WHERE {sql.IS_TARGET_OCCUPATION}"


def filter_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose job title contains a target keyword."""
    return filters.filter_title_keywords(table(spark, data_dir, MAIN))


FILTER_TITLE_KEYWORDS_SQL = f"SELECT * FROM filings WHERE {sql.HAS_TARGET_KEYWORD}"


def filter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings for data jobs, matched by occupation or job title."""
    return filters.filter_positions(table(spark, data_dir, MAIN))


FILTER_POSITIONS_SQL = f"SELECT * FROM filings WHERE {sql.IS_DATA_JOB}"


def filter_change_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings in which at least one worker changes employer."""
    return filters.filter_change_employer(table(spark, data_dir, MAIN))


FILTER_CHANGE_EMPLOYER_SQL = f"SELECT * FROM filings WHERE {sql.IS_TRANSFER}"


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose worksite or employer is in a target state."""
    return filters.filter_states(table(spark, data_dir, MAIN))


FILTER_STATES_SQL = f"SELECT * FROM filings WHERE {sql.IS_TARGET_STATE}"


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings in which the employer declares itself H-1B dependent."""
    return filters.filter_flag(table(spark, data_dir, MAIN), "h_1b_dependent")


FILTER_FLAG_SQL = "SELECT * FROM filings WHERE h_1b_dependent = 'Yes'"


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop filings with a null or blank case number, decision date, employer name or SOC title."""
    required_columns = ("case_number", "decision_date", "employer_name", "soc_title")
    return filters.drop_missing(table(spark, data_dir, MAIN), *required_columns)


DROP_MISSING_SQL = f"""
SELECT * FROM filings
WHERE {sql.label("case_number")} IS NOT NULL AND decision_date IS NOT NULL
    AND {sql.label("employer_name")} IS NOT NULL AND {sql.label("soc_title")} IS NOT NULL"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five filings, sorted by all columns so the result is deterministic."""
    filings_df = table(spark, data_dir, MAIN)
    return ranking.preview(
        filings_df,
        5,
        [filings_df[name].asc_nulls_last() for name in filings_df.columns],
    )


PREVIEW_SQL = "SELECT * FROM filings ORDER BY ALL NULLS LAST LIMIT 5"
