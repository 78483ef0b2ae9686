"""Loaders for the tables in a data directory, each stored at ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators.columns import union_releases
from wagelens.operators.identities import resolve_employers
from wagelens.plans.sections import prepare_filings
from wagelens.sources.parquet import scan_parquet
from wagelens.sources.workbook_files import read_workbook_table

# The prior fiscal year's release, the main release, and the release covering the rest of the main fiscal year.
PRIOR, MAIN, NEXT = ALL_RELEASES = ("filings_prior", "filings", "filings_next")
FISCAL_YEAR_RELEASES = (MAIN, NEXT)

# XLSX files stored as (path, modified_at, content) rows: the initial load and later updates.
WORKBOOKS = "workbooks"
WORKBOOK_UPDATES = "workbook_updates"

SAVED_SEARCHES = "saved_searches"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name."""
    return scan_parquet(spark, table_path(data_dir, name))


def workbooks(spark: SparkSession, data_dir: str, name: str = WORKBOOKS) -> DataFrame:
    """Read a table of XLSX files."""
    return read_workbook_table(spark, table_path(data_dir, name))


def appended(
    spark: SparkSession, data_dir: str, releases: tuple[str, ...] = FISCAL_YEAR_RELEASES
) -> DataFrame:
    """Union the given releases without cleaning them."""
    return union_releases(table(spark, data_dir, name) for name in releases)


def load_prepared_filings(
    spark: SparkSession, data_dir: str, releases: tuple[str, ...] = FISCAL_YEAR_RELEASES
) -> DataFrame:
    """Union and clean the given releases, and tag each filing with its cohorts."""
    return prepare_filings(table(spark, data_dir, name) for name in releases)


def load_employer_identities(
    spark: SparkSession, data_dir: str, releases: tuple[str, ...] = ALL_RELEASES
) -> DataFrame:
    """Resolve each employer name variant to an identity. Every query uses all releases, for consistent results."""
    return resolve_employers(appended(spark, data_dir, releases))
