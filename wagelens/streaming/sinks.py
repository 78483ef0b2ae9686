"""Streaming sinks. Every sink writes each micro-batch exactly once, even across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wagelens.session import is_local, get_parallelism
from wagelens.sources.files import Folder
from wagelens.sources.scratch import scratch_scope
from wagelens.sources.store import VersionedTable

# These streams never evict state, so keep it on disk in RocksDB rather than on the JVM heap.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. Spark's metadata log hides files from incomplete batches."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}_checkpoint"
    )


def build_foreach_batch_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch`` with each micro-batch and its commit label.

    A batch's scratch tables are released when the batch ends.
    """
    checkpoint_path = f"{table.path}_checkpoint"
    if table.exists() and not Folder(table.spark, checkpoint_path).has("offsets"):
        # Batch IDs would restart at 0, so new batches would be mistaken for already committed ones.
        raise FileNotFoundError(
            f"{table.path} cannot be continued without {checkpoint_path}; choose a new output folder"
        )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(
        scratch_scope()(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
    )


def build_commit_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that applies ``transform`` to each micro-batch of updated rows and commits the result."""

    def commit_batch(batch_df: DataFrame, commit_label: str) -> None:
        if not table.commit(transform(batch_df), commit_label):
            # This batch was committed before a restart, but must still be executed to rebuild its state.
            batch_df.write.format("noop").mode("append").save()

    return build_foreach_batch_writer(stream_df, table, commit_batch)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count for a new stream. Every batch opens and commits each store, even if empty.

    The count cannot change later. Local mode uses one partition per core, while a cluster leaves room to scale.
    """
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_parallelism(spark)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. Queries copy the session config when they start."""
    with _STREAM_START_LOCK:
        options = _STATE_STORE_OPTIONS | {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
        }
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, options[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Process all available data and return, or keep running if given a trigger interval such as ``"1 minute"``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with _state_store_defaults(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
