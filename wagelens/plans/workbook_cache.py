"""Incremental Parquet cache of a workbook folder that converts only new or modified files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.columns import lowercase_columns, standardize_columns, union_all
from wagelens.operators.joins import broadcast_by_row_count
from wagelens.sources.scratch import materialize, scratch_scope
from wagelens.sources.store import VersionedTable
from wagelens.sources.workbooks import (
    decode_and_materialize,
    further_headers,
    rejected_files,
    get_sheet_rows,
)

# Up to this many pending files are selected with an IN filter on the path, so other files are never opened.
MAX_NAMED_FILES = 10_000


class WorkbookCache:
    """Cache of workbook rows under ``path``, with all cells stored as strings.

    A file's rows and its version record are committed atomically, so an interrupted refresh is safe to rerun.
    A rejected file keeps its previously loaded rows and is retried on every refresh. A newer file version is
    appended and supersedes the older one on read, which avoids rewriting the rows of other files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._copy = VersionedTable(spark, f"{path}/copy", partition_by=["IS_HEADER"])
        self._rejected = VersionedTable(spark, f"{path}/rejected")

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._copy.exists()

    def rows(self) -> DataFrame:
        """Return the cached rows, each with the ``path`` and ``modified_at`` of its source file."""
        return self._current().filter("NOT is_header").drop("is_header")

    def loaded_files(self) -> DataFrame:
        """Return the latest loaded version of each file, including files with no data rows."""
        return (
            self._versions()
            .groupBy("path")
            .agg(F.max("modified_at").alias("modified_at"))
        )

    def rejected_files(self) -> DataFrame:
        """Return every file version rejected by a refresh, with the reason."""
        return self._rejected.read()

    @scratch_scope()
    def refresh(self, files: DataFrame, max_named_files: int = MAX_NAMED_FILES) -> int:
        """Load files that are uncached or strictly newer than their cached version, and return the number loaded."""
        is_initial_load = not self.exists()
        pending_files = files if is_initial_load else self._due(files, max_named_files)
        records = decode_and_materialize(pending_files)
        accepted_count, rejected_count = records.selectExpr(
            "count_if(verdict = 'ok')", "count_if(verdict != 'ok')"
        ).first()
        commit_label = uuid.uuid4().hex
        if not self._rejected.exists():
            self._rejected.commit(rejected_files(records), commit_label)
        elif rejected_count:
            new_rejects = rejected_files(records).subtract(self.rejected_files())
            if not new_rejects.isEmpty():
                self._rejected.commit(new_rejects, commit_label)
        if accepted_count or is_initial_load:
            rows = get_sheet_rows(records, further_headers(records)).withColumn(
                "is_header", F.lit(False)
            )
            versions = records.filter("verdict = 'ok'").selectExpr(
                "path", "modified_at", "true AS is_header"
            )
            self._copy.commit(
                standardize_columns(union_all([rows, versions])), commit_label
            )
        if (
            accepted_count
            and not is_initial_load
            and self._versions().count() > 2 * self.loaded_files().count()
        ):
            snapshot_table = VersionedTable(
                files.sparkSession,
                self._copy.path,
                snapshots=True,
                partition_by=["IS_HEADER"],
            )
            snapshot_table.commit(
                standardize_columns(self._current()),
                f"{commit_label}-without-hidden-versions",
            )
        return accepted_count

    def _versions(self) -> DataFrame:
        return (
            lowercase_columns(self._copy.read())
            .filter("is_header")
            .select("path", "modified_at")
        )

    def _current(self) -> DataFrame:
        stale_versions = self._versions().subtract(self.loaded_files())
        stale_keys = materialize(
            stale_versions.toDF("old_path", "old_at"), "hidden-versions"
        )
        cached_rows = lowercase_columns(self._copy.read())
        is_stale = (cached_rows.path == stale_keys.old_path) & (
            cached_rows.modified_at == stale_keys.old_at
        )
        return cached_rows.join(
            broadcast_by_row_count(stale_keys), is_stale, "left_anti"
        )

    def _due(self, files: DataFrame, max_named_files: int) -> DataFrame:
        loaded = self.loaded_files().toDF("loaded_path", "loaded_at")
        is_current = F.expr("path = loaded_path AND modified_at <= loaded_at")
        pending_files = materialize(
            files.join(loaded, is_current, "left_anti").select("path"), "due-files"
        )
        paths = [row.path for row in pending_files.take(max_named_files + 1)]
        if len(paths) <= max_named_files:
            return files.filter(F.col("path").isin(paths))
        return files.join(broadcast_by_row_count(pending_files), "path", "left_semi")
