"""Release management: validation, cohort assignment, partitioned archiving and upserts."""

from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.cohorts import explode_cohorts
from wagelens.operators.columns import (
    coerce_dates,
    lowercase_columns,
    union_all,
    union_releases,
)
from wagelens.operators.filters import unreadable_transfers
from wagelens.operators.joins import fill_missing_keys
from wagelens.operators.quality import CHECKED_COLUMNS, flag_invalid_columns
from wagelens.plans.ingest import convert_release
from wagelens.plans.sections import prepare_filings
from wagelens.plans.workbook_cache import WorkbookCache
from wagelens.settings import DEFAULTS, Settings
from wagelens.sources.files import Folder, get_input_bytes
from wagelens.sources.parquet import scan_parquet, write_parquet, write_release
from wagelens.sources.store import MARKERS_FOLDER, VersionedTable

_RELEASE_PARTITION_PREFIX = "source_table="


def validate_release(release: DataFrame, output: str) -> DataFrame:
    """Validate a raw release in one pass, write per-column ``failures`` counts, and return the quarantined rows.

    Rows are written to the partitions ``rows/OUTCOME=passed`` and ``rows/OUTCOME=quarantined``.
    """
    outcome = F.when(F.array_size("bad_columns") == 0, "passed").otherwise(
        "quarantined"
    )
    validated = flag_invalid_columns(lowercase_columns(release)).withColumn(
        "outcome", outcome
    )
    quarantine = (
        write_release(validated, f"{output}/rows", ["OUTCOME"])
        .filter("outcome = 'quarantined'")
        .drop("outcome")
    )
    failures = (
        quarantine.select(F.explode("bad_columns").alias("column_name"))
        .groupBy("column_name")
        .count()
    )
    failure_counts = (
        fill_missing_keys(failures, column_name=CHECKED_COLUMNS)
        .fillna(0)
        .withColumnRenamed("count", "failures")
    )
    write_parquet(failure_counts, f"{output}/failures")
    return quarantine


def build_cohorts(
    releases: Iterable[DataFrame], output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned filings, with one row for each ``cohort`` a filing belongs to.

    Data jobs with a non-integer transfer count are written to ``output/unreadable_transfers``, or raise in
    ``strict`` mode.
    """
    filings = prepare_filings(releases, settings)
    invalid_rows = unreadable_transfers(filings, settings.titles)
    error_report = invalid_rows.select(
        "case_number", "employer_name", "job_title", "soc_title", "change_employer"
    )
    write_release(error_report, f"{output}/unreadable_transfers")
    return explode_cohorts(filings)


def archive_release(release: DataFrame, name: str, archive: str) -> None:
    """Write a release with typed dates to its own archive partition, leaving other partitions untouched."""
    convert_release(
        release, f"{archive}/{_RELEASE_PARTITION_PREFIX}{quote(name, safe='')}"
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived releases with a merged schema. Filtering on ``source_table`` prunes the other releases."""
    partitions = [
        name
        for name in Folder(spark, archive).names()
        if name.startswith(_RELEASE_PARTITION_PREFIX)
    ]
    if not partitions:
        raise FileNotFoundError(f"{archive} holds no release")
    releases = union_releases(
        scan_parquet(spark, f"{archive}/{partition}").withColumn(
            "source_table",
            F.lit(unquote(partition.removeprefix(_RELEASE_PARTITION_PREFIX))),
        )
        for partition in partitions
    )
    return releases.selectExpr("source_table", "* EXCEPT (source_table)")


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read the current filings from a Parquet table, archive, workbook cache or versioned table at ``path``.

    A plain Parquet read would lose columns from an archive and include superseded rows from a versioned table.
    """
    entries = Folder(spark, path).names()
    if any(name.startswith(_RELEASE_PARTITION_PREFIX) for name in entries):
        return read_archive(spark, path)
    if "copy" in entries:
        return WorkbookCache(spark, path).rows()
    if "filings" in entries:
        return read_release(spark, f"{path}/filings")
    return (
        lowercase_columns(VersionedTable(spark, path).read())
        if MARKERS_FOLDER in entries
        else scan_parquet(spark, path)
    )


class MergedFilings:
    """Filings table under ``path``, upserted by case number: the last release containing a case supplies its rows.

    Merges are atomic, and reading the result is a plain scan. Rows with a null case number are append-only:
    they never replace other rows and are never replaced.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._filings = VersionedTable(spark, f"{path}/filings", key=["case_number"])
        self._merges = VersionedTable(spark, f"{path}/merges")

    def merge(self, release: DataFrame, name: str) -> None:
        """Upsert a release. Idempotent per ``name``: a rerun only completes an interrupted merge."""
        rows = coerce_dates(lowercase_columns(release))
        # Commit the counts first: they need the pre-merge table state, which a restart would no longer see.
        self._merges.commit(
            self._count_cases(rows).select(F.lit(name).alias("source_table"), "*"), name
        )
        rows_with_source = rows.withColumn("source_table", F.lit(name))
        self._filings.commit(
            rows_with_source,
            name,
            distinct=True,
            expected_bytes=get_input_bytes(release),
        )

    def rows(self) -> DataFrame:
        """Return the current filings, with each row's release name in ``source_table``."""
        return self._filings.read().selectExpr(
            "* EXCEPT (source_table)", "source_table"
        )

    def merges(self) -> DataFrame:
        """Return the ``added_cases`` and ``replaced_cases`` counts for each merged release."""
        return self._merges.read()

    def _count_cases(self, release: DataFrame) -> DataFrame:
        key_dfs = [release.selectExpr("case_number", "true AS is_new")]
        if self._filings.exists():
            key_dfs.append(
                self._filings.read().selectExpr("case_number", "false AS is_new")
            )
        return (
            union_all(key_dfs)
            .dropna()
            .groupBy("case_number")
            .agg(F.max("is_new").alias("published"), F.min("is_new").alias("added"))
            .selectExpr(
                "count_if(added) AS added_cases",
                "count_if(published AND NOT added) AS replaced_cases",
            )
        )
