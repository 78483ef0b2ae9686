"""Streaming queries that run on the stored tables, replayed as multiple micro-batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagelens.layout import AMOUNT_COLUMN, STANDARD_COLUMNS, UNIT_COLUMN
from wagelens.operators.columns import union_releases
from wagelens.queries import sql
from wagelens.queries.outreach import CONTACT_LIST_TRANSFER_SQL
from wagelens.queries.tables import FISCAL_YEAR_RELEASES, MAIN, WORKBOOKS, table_path
from wagelens.session import run_concurrently
from wagelens.sources.scratch import create_scratch_folder
from wagelens.streaming import jobs
from wagelens.streaming.feeds import replay


def _filings(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    releases: Sequence[str] = FISCAL_YEAR_RELEASES,
) -> DataFrame:
    replay_jobs = (
        partial(replay, spark, table_path(data_dir, name), columns) for name in releases
    )
    return union_releases(run_concurrently(spark, replay_jobs))


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of workbooks and append their rows to a Parquet table."""
    workbook_stream = replay(spark, table_path(data_dir, WORKBOOKS))
    ingested_df = jobs.ingest_workbook_stream(
        workbook_stream, create_scratch_folder(spark, "stream")
    )
    return ingested_df.select("path", "sheet_row", *STANDARD_COLUMNS)


def stream_clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of filings: add the annual wage, quarantine outliers and append the remaining rows."""
    return jobs.clean_filing_stream(
        _filings(spark, data_dir), create_scratch_folder(spark, "stream")
    )


def stream_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated outreach rows to the export as filings arrive."""
    return jobs.list_arriving_contacts(
        _filings(spark, data_dir), create_scratch_folder(spark, "stream")
    )


FISCAL_YEAR_CONTACTS_SQL = CONTACT_LIST_TRANSFER_SQL.replace(
    "FROM filings", f"FROM ({sql.BOTH_RELEASES})"
)


def stream_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct case counts per cohort and month, including late-arriving filings."""
    filter_columns = (
        AMOUNT_COLUMN,
        UNIT_COLUMN,
        "job_title",
        "soc_title",
        "change_employer",
    )
    filings = _filings(spark, data_dir, "case_number", "decision_date", *filter_columns)
    return jobs.count_arriving_cases(filings, create_scratch_folder(spark, "stream"))


DECIDED_CASES_PER_MONTH_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, strftime(decision_date, '%Y-%m') AS decision_month, count(DISTINCT case_number) AS case_count
FROM cohort_rows WHERE decision_date IS NOT NULL AND case_number IS NOT NULL GROUP BY ALL"""


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest status of each case, handling out-of-order decisions."""
    filings = _filings(spark, data_dir, "case_number", "case_status", "decision_date")
    return jobs.track_case_status(filings, create_scratch_folder(spark, "stream"))


CURRENT_CASE_STATUS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY case_number) AS row_count
FROM (SELECT case_number, {sql.code("case_status")} AS status, decision_date FROM ({sql.BOTH_RELEASES}))
WHERE case_number IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY decision_date DESC NULLS LAST, status DESC) = 1"""


def stream_employer_filing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each employer's incoming filings into waves, to show who is hiring and for how long."""
    filings = _filings(
        spark, data_dir, "employer_name", "received_date", releases=[MAIN]
    )
    return jobs.track_filing_waves(filings, create_scratch_folder(spark, "stream"))


EMPLOYER_FILING_WAVES_SQL = f"""
WITH moments AS (
    SELECT {sql.label("employer_name")} AS employer, received_date, count(*) AS n FROM filings
    WHERE employer IS NOT NULL AND received_date IS NOT NULL GROUP BY ALL),
pauses AS (
    SELECT *, received_date - INTERVAL 336 HOUR > lag(received_date) OVER in_time AS opens
    FROM moments WINDOW in_time AS (PARTITION BY employer ORDER BY received_date))
SELECT employer, min(received_date) AS first_received, max(received_date) AS last_received, sum(n)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employer ORDER BY received_date) AS wave FROM pauses)
GROUP BY employer, wave"""
