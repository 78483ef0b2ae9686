"""Ingestion and data quality queries for workbooks and releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagelens.layout import STANDARD_COLUMNS
from wagelens.operators import drift
from wagelens.operators.cleaning import clean
from wagelens.operators.quality import profile_releases
from wagelens.plans.ingest import convert_release, ingest
from wagelens.plans.releases import (
    MergedFilings,
    archive_release,
    read_archive,
    validate_release,
)
from wagelens.plans.workbook_cache import WorkbookCache
from wagelens.queries import sql
from wagelens.queries.tables import (
    ALL_RELEASES,
    FISCAL_YEAR_RELEASES,
    PRIOR,
    WORKBOOK_UPDATES,
    WORKBOOKS,
    table,
    workbooks,
)
from wagelens.session import run_concurrently
from wagelens.sources.scratch import create_scratch_folder
from wagelens.sources.workbooks import audit_headers


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks into one Parquet table with standard column names and typed dates."""
    ingested_df = ingest(
        workbooks(spark, data_dir), f"{create_scratch_folder(spark, 'ingest')}/filings"
    )
    return ingested_df.select("path", "sheet_row", *STANDARD_COLUMNS)


def refresh_workbook_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the workbooks as Parquet, then incrementally convert only the new or updated files in a later batch."""
    cache = WorkbookCache(spark, create_scratch_folder(spark, "workbook-cache"))
    for batch_name in (WORKBOOKS, WORKBOOK_UPDATES):
        cache.refresh(workbooks(spark, data_dir, batch_name))
    return cache.rows().select("path", "sheet_row", "modified_at", *STANDARD_COLUMNS)


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check workbooks before loading for unreadable files, header collisions, and missing or extra columns."""
    return audit_headers(workbooks(spark, data_dir))


def convert_text_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior year's string-typed release as a table with standard column names and typed dates."""
    return convert_release(
        table(spark, data_dir, PRIOR),
        f"{create_scratch_folder(spark, 'convert')}/filings",
    )


CONVERT_TEXT_RELEASE_SQL = sql.TYPED_PRIOR_RELEASE


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows of the string-typed release that would fail a report or cause silent data loss."""
    return validate_release(
        table(spark, data_dir, PRIOR), create_scratch_folder(spark, "validation")
    )


VALIDATE_FILINGS_SQL = f"""
SELECT * FROM (
    SELECT *, list_sort(list_distinct([
        if({sql.label("case_number")} IS NULL, 'case_number', NULL),
        if(received_date IS NOT NULL AND {sql.timestamp("received_date")} IS NULL, 'received_date', NULL),
        if(decision_date IS NOT NULL AND {sql.timestamp("decision_date")} IS NULL, 'decision_date', NULL),
        if(begin_date IS NOT NULL AND {sql.timestamp("begin_date")} IS NULL, 'begin_date', NULL),
        if(end_date IS NOT NULL AND {sql.timestamp("end_date")} IS NULL, 'end_date', NULL),
        if({sql.integer("total_worker_positions")} IS NULL, 'total_worker_positions', NULL),
        if({sql.integer("change_employer")} IS NULL, 'change_employer', NULL),
        if({sql.WAGE_AMOUNT} IS NULL, 'wage_rate_of_pay_from', NULL),
        if({sql.UNIT} IS NULL, 'wage_unit_of_pay', NULL)
    ])) AS bad_columns FROM filings_prior)
WHERE len(bad_columns) > 0"""


def union_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all three releases, whose schemas and date types differ, and read them back as one table."""
    archive_dir = create_scratch_folder(spark, "archive")
    jobs = (
        partial(archive_release, table(spark, data_dir, name), name, archive_dir)
        for name in ALL_RELEASES
    )
    run_concurrently(spark, jobs)
    return read_archive(spark, archive_dir)


UNION_RELEASES_SQL = f"""
SELECT 'filings' AS source_table, * FROM filings
UNION ALL BY NAME SELECT 'filings_next' AS source_table, * FROM filings_next
UNION ALL BY NAME SELECT 'filings_prior' AS source_table, * FROM ({sql.TYPED_PRIOR_RELEASE})"""


def merge_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main release, then upsert the next by case number so republished cases replace their old rows."""
    merged_filings = MergedFilings(spark, create_scratch_folder(spark, "merge"))
    for name in FISCAL_YEAR_RELEASES:
        merged_filings.merge(table(spark, data_dir, name), name)
    return merged_filings.rows()


MERGE_RELEASE_SQL = """
SELECT DISTINCT * EXCLUDE (source_table), source_table FROM (
    SELECT *, 'filings' AS source_table FROM filings ANTI JOIN filings_next USING (case_number)
    UNION ALL BY NAME SELECT *, 'filings_next' AS source_table FROM filings_next)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type and non-null count per release, after the union and after cleaning."""
    return profile_releases(
        {name: table(spark, data_dir, name) for name in FISCAL_YEAR_RELEASES}
    )


def _profile_sql(stage: str) -> str:
    return f"""
SELECT '{stage}' AS stage, upper(if(name = 'wage', 'offered_wage_annual_usd', name)) AS column_name,
    CASE WHEN name = 'wage' THEN 'number' WHEN ends_with(name, '_date') THEN 'timestamp' ELSE 'text' END AS kind,
    (SELECT count(*) FROM {stage}) AS row_count, non_null_count
FROM (SELECT count(COLUMNS(*)) FROM {stage}) UNPIVOT (non_null_count FOR name IN (COLUMNS(*)))"""


COLUMN_PROFILE_SQL = sql.CLEANING_CTES + " UNION ALL ".join(
    map(_profile_sql, (*FISCAL_YEAR_RELEASES, "appended", "clean"))
)


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in status, visa class, occupation, employer, state and wage between consecutive releases."""
    return drift.compute_release_drift(
        {name: clean(table(spark, data_dir, name)) for name in ALL_RELEASES}
    )


_NUMBERED_RELEASES_SQL = f"""
SELECT 0 AS place, * FROM ({sql.TYPED_PRIOR_RELEASE})
UNION ALL BY NAME SELECT 1 AS place, * FROM filings UNION ALL BY NAME SELECT 2 AS place, * FROM filings_next"""
_DRIFT_LABELS = [
    "case_status",
    "visa_class",
    "soc_title",
    "employer_name",
    "employer_state",
    "worksite_state",
]

RELEASE_DRIFT_SQL = f"""{sql.build_cleaning_ctes(_NUMBERED_RELEASES_SQL)},
cells AS (
    SELECT place, 'wage' AS variable, NULL::VARCHAR AS label, wage FROM clean
    UNION ALL SELECT place, unnest({_DRIFT_LABELS}),
        unnest([{", ".join(map(sql.code, _DRIFT_LABELS))}]), NULL FROM clean),
comparisons AS (
    SELECT release, later, unnest({[*_DRIFT_LABELS, "wage"]}) AS variable
    FROM (VALUES ('filings', 1), ('filings_next', 2)) AS releases (release, later)),
counts AS (
    SELECT release, variable, wage, label IS NULL AND wage IS NULL AS missing,
        count(*) FILTER (place < later) AS a, count(*) FILTER (place = later) AS b
    FROM comparisons JOIN cells USING (variable) WHERE later - place IN (0, 1) GROUP BY release, variable, label, wage),
gaps AS (
    SELECT release, variable, abs(
        if(variable = 'wage', sum(a) OVER (own ORDER BY wage), a) / nullif(sum(a) OVER own, 0)
        - if(variable = 'wage', sum(b) OVER (own ORDER BY wage), b) / nullif(sum(b) OVER own, 0)) AS gap
    FROM counts WHERE NOT missing WINDOW own AS (PARTITION BY release, variable))
SELECT release, variable, old_missing, new_missing, distance FROM comparisons
LEFT JOIN (
    SELECT release, variable, sum(if(missing, a, 0)) / nullif(sum(a), 0) AS old_missing,
        sum(if(missing, b, 0)) / nullif(sum(b), 0) AS new_missing
    FROM counts GROUP BY ALL) USING (release, variable)
LEFT JOIN (
    SELECT release, variable, if(variable = 'wage', max(gap), sum(gap) / 2) AS distance
    FROM gaps GROUP BY release, variable) USING (release, variable)"""
