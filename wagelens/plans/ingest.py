"""Ingest workbooks and all-string releases into Parquet tables with standardized column names and typed dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.columns import coerce_dates, lowercase_columns
from wagelens.session import run_concurrently
from wagelens.sources.files import Folder
from wagelens.sources.parquet import scan_parquet, write_parquet, write_release
from wagelens.sources.scratch import scratch_scope
from wagelens.sources.workbooks import read_workbooks, rejected_files


def convert_release(release: DataFrame, table_path: str) -> DataFrame:
    """Cast a release's date columns, write it, and return the written rows. Fails if column names collide."""
    return write_release(coerce_dates(lowercase_columns(release)), table_path)


def rejects_path(table_path: str) -> str:
    """Return the output path for a table's list of rejected workbooks."""
    return f"{table_path.rstrip('/')}_rejected"


@scratch_scope()
def ingest(files: DataFrame, table_path: str) -> DataFrame:
    """Convert workbooks into one table, list rejected files in a sibling table, and return the written rows.

    The table contains each row's ``path`` and ``sheet_row``, the standard columns, and any extra columns as strings.
    """
    rows, records = read_workbooks(files)
    written, _ = run_concurrently(
        files.sparkSession,
        [
            lambda: convert_release(rows.drop("modified_at"), table_path),
            lambda: write_parquet(rejected_files(records), rejects_path(table_path)),
        ],
    )
    return written


def ingest_if_changed(files: DataFrame, table_path: str) -> DataFrame:
    """Run ``ingest`` unless a completed run already covered exactly these file paths and modification times."""
    fingerprint = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "modified_at"))
    ).first()
    success_marker = f"_CONVERTED_{fingerprint[0]}_{fingerprint[1]}"
    folder = Folder(files.sparkSession, table_path)
    if folder.has(success_marker):
        return scan_parquet(files.sparkSession, table_path)
    written = ingest(files, table_path)
    folder.publish_text(success_marker, "")
    return written
