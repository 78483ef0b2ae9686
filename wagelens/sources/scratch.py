"""Temporary tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wagelens.session import is_local
from wagelens.sources.files import Folder, TemporaryFolder
from wagelens.sources.parquet import write_parquet

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory if all executors can access it."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if is_local(spark):
        # In local mode, fall back to Spark's temp directory in case the working directory is read-only.
        return (
            warehouse.address() if warehouse.create() else SparkFiles.getRootDirectory()
        )
    if warehouse.address().startswith("file:"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse.address()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    return _create_temp_folder(spark, purpose).address()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage and give the planner accurate size statistics."""
    table = WorkingTable(purpose)
    if scope := _SCOPE.get():
        scope.callback(table.close)
    return table.replace(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized by this thread within the block on exit. Write out any results before then."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


class WorkingTable:
    """A temporary table for the state of an iterative computation. Only the latest version is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: TemporaryFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may depend on the current one, then delete the current one."""
        folder = _create_temp_folder(df.sparkSession, self._purpose)
        materialized_df = write_parquet(df, f"{folder.address()}/rows")
        self.close()
        self._folder = folder
        return materialized_df

    def close(self) -> None:
        """Delete the current version. It must not be read afterwards."""
        if self._folder:
            self._folder.remove()
            self._folder = None
