"""Streaming Parquet sources: read files from a landing folder or replay a stored table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagelens.operators.columns import lowercase_columns
from wagelens.sources.files import count_files
from wagelens.sources.scratch import create_scratch_folder


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, regardless of their modification time."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return lowercase_columns(reader.parquet(folder))


def replay(
    spark: SparkSession, path: str, columns: Sequence[str] = (), batches: int = 3
) -> DataFrame:
    """Replay a stored table, or selected columns of it, as a stream to backfill a streaming job.

    Produces about ``batches`` micro-batches, each made of whole files. A table with enough files is read in
    place; otherwise its rows are first rewritten unchanged to smaller files in the shared scratch folder.
    """
    source_df = spark.read.parquet(path).select(list(columns) or "*")
    file_count = count_files(source_df)
    if file_count < max(batches, 2):
        path = f"{create_scratch_folder(spark, 'replay')}/pieces"
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / batches)
        ).parquet(path)
        file_count = count_files(spark.read.schema(source_df.schema).parquet(path))
    return stream_parquet(
        spark, path, source_df.schema, math.ceil(file_count / batches)
    )
