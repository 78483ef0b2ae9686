"""Table exports: directories of files, each with an uppercase header, whose strings round-trip unchanged."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wagelens.operators.columns import lowercase_columns, named, standardize_columns
from wagelens.operators.joins import join_lookup
from wagelens.session import get_parallelism
from wagelens.sources.files import Folder
from wagelens.sources.parquet import write_release
from wagelens.sources.xlsx_export import export_xlsx

# Use RFC 4180 quoting and disable the Spark writer's default whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep each file within the row limit of a single spreadsheet sheet.
ROWS_PER_FILE = 1_000_000


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    fields_to_cast = (
        field for field in schema if field.dataType != df.schema[field.name].dataType
    )
    return df.withColumns(
        {field.name: named(field.name).cast(field.dataType) for field in fields_to_cast}
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV export with an uppercase header, overwriting any previous export, and return the written rows.

    Nulls are written as empty fields and empty strings as ``""``. A single-column table writes both as ``""``,
    because readers skip blank lines.
    """
    Folder(df.sparkSession, path).require_replaceable()
    string_df = standardize_columns(_cast_to_schema(df, _to_string_schema(df.schema)))
    writer = string_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", quoteAll=len(df.columns) == 1, **_CSV_OPTIONS)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export with the given schema, or as string columns if no schema is given."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    if schema is None:
        return lowercase_columns(reader.csv(path))
    return _cast_to_schema(reader.csv(path, _to_string_schema(schema)), schema)


EXPORT_FORMATS = {"csv": export_csv, "parquet": write_release, "xlsx": export_xlsx}


def export_table(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Export a table in one of the ``EXPORT_FORMATS``."""
    EXPORT_FORMATS[file_format](df, path)


def _format_csv_line(cells: str) -> Column:
    fields = F.transform(
        cells,
        lambda cell: F.concat(
            F.lit('"'), F.regexp_replace(cell, '"', '""'), F.lit('"')
        ),
    )
    return F.coalesce(
        F.nullif(F.array_join(fields, ",", ""), F.lit("")), F.lit('""')
    ).alias("line")


def export_csv_per_key(
    rows: DataFrame, headers: DataFrame, key: str, path: str
) -> None:
    """Write multiple CSV exports with different schemas in one job, partitioned as ``path/key=value``.

    ``rows`` has the key and a ``cells`` array; ``headers`` has one row per key with a ``header`` array.
    Each key's rows are salted across a number of tasks based on their count, and the header is replicated to
    each of those tasks. Spark's CSV writer supports only one schema per write, so the text writer is used.
    """
    spark = rows.sparkSession
    Folder(spark, path).require_replaceable()
    num_partitions = get_parallelism(spark)
    file_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_FILE).alias("files")
    )
    partition_id = F.pmod(
        F.hash(key) + F.pmod(F.xxhash64("cells"), "files"), F.lit(num_partitions)
    ).cast("int")
    lines = join_lookup(rows, file_counts, [key]).select(
        key, partition_id.alias("task"), _format_csv_line("cells")
    )
    header_lines = (
        lines.select(key, "task")
        .distinct()
        .join(headers, key)
        .select(key, "task", _format_csv_line("header"))
    )
    (
        header_lines.withColumn("is_data", F.lit(False))
        .union(lines.withColumn("is_data", F.lit(True)))
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions(key, "is_data")
        .select(key, "line")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .partitionBy(key)
        .text(path)
    )
