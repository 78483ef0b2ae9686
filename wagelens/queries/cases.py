"""Queries that track individual cases across releases."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import cases
from wagelens.operators.cohorts import explode_cohorts
from wagelens.queries import sql
from wagelens.queries.tables import (
    ALL_RELEASES,
    MAIN,
    NEXT,
    appended,
    load_prepared_filings,
    table,
)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case in the next release as new, unchanged or changed, and list the changed columns."""
    return cases.release_diff(
        table(spark, data_dir, MAIN), table(spark, data_dir, NEXT)
    )


def _case_values_sql(release: str) -> str:
    return f"""(
    SELECT case_number, name, count(*) AS n, list_sort(list(DISTINCT cell)) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {release} WHERE case_number IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (case_number)))) GROUP BY ALL)"""


RELEASE_DIFF_SQL = f"""
SELECT case_number,
    CASE WHEN old_rows = 0 THEN 'new' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END AS verdict,
    old_rows, new_rows, changed_columns
FROM (
    SELECT case_number, coalesce(max(earlier.n), 0) AS old_rows, max(later.n) AS new_rows,
        coalesce(list(name ORDER BY name) FILTER (earlier.n > 0 AND earlier.cells IS DISTINCT FROM later.cells), [])
            AS changed_columns
    FROM {_case_values_sql("filings_next")} AS later
    LEFT JOIN {_case_values_sql("filings")} AS earlier USING (case_number, name) GROUP BY case_number)"""


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each case's status history with validity intervals (SCD Type 2) from all releases."""
    return cases.status_history(appended(spark, data_dir, ALL_RELEASES))


CASE_STATUS_HISTORY_SQL = f"""
WITH decisions AS (
    SELECT case_number, decision_date, {sql.code("case_status")} AS status FROM ({sql.EVERY_RELEASE})
    WHERE case_number IS NOT NULL AND decision_date IS NOT NULL AND status IS NOT NULL),
changes AS (
    SELECT * FROM decisions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY case_number ORDER BY decision_date, status))
SELECT case_number, (row_number() OVER history)::INT AS version, status,
    decision_date AS valid_from, lead(decision_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY case_number ORDER BY decision_date, status)"""


def approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's approval, withdrawal and denial rates, using the latest status of each case."""
    return cases.approval_rates(
        explode_cohorts(load_prepared_filings(spark, data_dir)), ["cohort"]
    )


APPROVAL_RATES_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, count(*) AS case_count, count(*) FILTER (status LIKE 'CERTIFIED%') AS approved_cases,
    count(*) FILTER (status LIKE '%WITHDRAWN%') AS withdrawn_cases, count(*) FILTER (status = 'DENIED') AS denied_cases,
    100 * approved_cases / case_count AS approved_pct, 100 * withdrawn_cases / case_count AS withdrawn_pct,
    100 * denied_cases / case_count AS denied_pct
FROM (
    SELECT cohort, {sql.code("case_status")} AS status FROM cohort_rows
    WHERE case_number IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cohort, case_number ORDER BY decision_date DESC NULLS LAST, status DESC) = 1)
GROUP BY cohort"""


def decision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to decision by filing month and outcome."""
    return cases.decision_times(appended(spark, data_dir))


DECISION_TIMES_SQL = f"""
SELECT strftime(received_date, '%Y-%m') AS received_month, status, count(*) AS n, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, max(days)::INT AS max_days
FROM (
    SELECT DISTINCT case_number, {sql.code("case_status")} AS status, received_date, decision_date,
        decision_date::DATE - received_date::DATE AS days
    FROM ({sql.BOTH_RELEASES}))
WHERE case_number IS NOT NULL AND status IS NOT NULL AND days >= 0 GROUP BY ALL"""


def refiled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each withdrawn case to the employer's next case for the same job, to identify repeat applications."""
    return cases.refiled_cases(appended(spark, data_dir))


REFILED_CASES_SQL = f"""
WITH filed AS (
    SELECT case_number, {sql.code("employer_name")} AS employer, {sql.code("job_title")} AS job,
        {sql.code("worksite_state")} AS state, received_date::DATE AS received_day,
        bool_or(case_status ILIKE '%withdrawn%') AS withdrawn
    FROM ({sql.BOTH_RELEASES})
    WHERE {sql.label("case_number")} IS NOT NULL AND employer IS NOT NULL AND job IS NOT NULL
        AND state IS NOT NULL AND received_day IS NOT NULL
    GROUP BY ALL)
SELECT gone.case_number, gone.employer, gone.job, gone.state, gone.received_day,
    first(later.case_number ORDER BY later.received_day, later.case_number) AS next_case_number,
    min(later.received_day - gone.received_day)::INT AS days_later
FROM filed AS gone LEFT JOIN filed AS later
    ON gone.employer = later.employer AND gone.job = later.job AND gone.state = later.state
    AND gone.case_number != later.case_number AND gone.received_day <= later.received_day
WHERE gone.withdrawn GROUP BY ALL"""
