"""Read and write Parquet tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.dates import from_epoch_micros
from wagelens.layout import DATE_COLUMNS
from wagelens.operators.columns import (
    lowercase_columns,
    named,
    normalize_column_name,
    standardize_columns,
    union_releases,
)
from wagelens.sources.files import Folder, read_parquet_schema


def scan_parquet(
    spark: SparkSession, path: str, merge_schema: bool = False
) -> DataFrame:
    """Read a Parquet table and lowercase its column names. Set ``merge_schema`` if the file schemas differ.

    Date columns stored with nanosecond precision, which Spark can only read as integers, are converted to timestamps.
    """
    df = spark.read.parquet(path, mergeSchema=merge_schema)
    if bigint_date_cols := [
        name
        for name, dtype in df.dtypes
        if normalize_column_name(name) in DATE_COLUMNS and dtype == "bigint"
    ]:
        parquet_schema = read_parquet_schema(df)
        micros_by_col = {
            name: F.call_function("div", named(name), F.lit(1000))
            for name in bigint_date_cols
            if f"int64 {name} (TIMESTAMP(NANOS" in parquet_schema
        }
        df = df.withColumns(
            {name: from_epoch_micros(micros) for name, micros in micros_by_col.items()}
        )
    return lowercase_columns(df)


def read_releases(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read each release with its own schema and union them by column name."""
    return union_releases(scan_parquet(spark, path) for path in paths)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return a DataFrame that reads it back."""
    Folder(df.sparkSession, path).require_replaceable()
    df.write.parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_release(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write filings with ``write_parquet``, storing their column names trimmed and uppercased."""
    return lowercase_columns(write_parquet(standardize_columns(df), path, partition_by))
