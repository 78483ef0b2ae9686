"""Stateful deduplication across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.columns import named


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to the one task that holds its state, whereas an
    aggregation combines duplicates before the shuffle. All rows in a batch share the same ``current_timestamp``,
    even on retry, so a row is new when its minimum and maximum batch timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*map(named, stream_df.columns))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
