"""Load XLSX files into a DataFrame with ``path``, ``modified_at`` and ``content`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.dates import from_epoch_micros
from wagelens.operators.columns import union_all
from wagelens.sources.files import Folder

_FOLDER_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_HIDDEN_FILE_MESSAGE = "Spark passes over files and folders whose names start with _ or a dot; rename it to have it loaded"


def _relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Convert a file URI to a path relative to ``folder``, always keeping at least the file name."""
    return F.regexp_replace(
        uri_col, rf"^[^:]+:(//[^/]*)?/([^/]+/){{0,{Folder(spark, folder).depth()}}}", ""
    )


def _select_file_columns(files_df: DataFrame, folder: str) -> DataFrame:
    encoded_path = _relative_path(files_df.sparkSession, folder, "_metadata.file_path")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("path")
    return files_df.select(
        path,
        from_epoch_micros(F.unix_micros("modificationTime")).alias("modified_at"),
        "content",
    )


def _scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    # List before scanning, so that a file arriving between the two steps is not reported as skipped.
    listing_df = (
        Folder(spark, folder)
        .tree()
        .select(_relative_path(spark, folder, "address").alias("path"))
    )
    scanned_df = _select_file_columns(
        spark.read.load(folder, "binaryFile", **_FOLDER_READ_OPTIONS), folder
    )
    subfolders_df = listing_df.select(
        F.regexp_extract("path", "(?s)(.*)/", 1).alias("path")
    )
    skipped_df = listing_df.filter(F.lower("path").endswith(".xlsx")).subtract(
        subfolders_df.union(scanned_df.select("path"))
    )
    return scanned_df, skipped_df.select(
        "path",
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(b"").alias("content"),
        F.when(F.col("path").rlike("(^|/)[_.]"), _HIDDEN_FILE_MESSAGE)
        .otherwise("the file is empty")
        .alias("problem"),
    )


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all XLSX files under a folder, with relative paths. Filtering on ``path`` avoids opening other files."""
    return union_all(_scan_folder(spark, folder))


def skipped_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden XLSX files that Spark skips, with the reason in ``problem`` and no content."""
    return _scan_folder(spark, folder)[1]


def read_workbook_table(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks stored as rows of a Parquet table, a common way to store many small files."""
    return spark.read.parquet(path)


def stream_workbook_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the XLSX files under a folder, excluding empty and hidden ones. Files must arrive atomically."""
    options = _FOLDER_READ_OPTIONS | {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return _select_file_columns(
        spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options),
        folder,
    )
