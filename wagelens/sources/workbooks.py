"""Tables of XLSX files as tables of filings.

Executors decode the files of ``workbook_files`` into the records of ``sheet_records``. The records are stored once,
and give both the data rows and the verdict on each file.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.layout import STANDARD_COLUMNS
from wagelens.operators.joins import broadcast_by_row_count
from wagelens.session import get_parallelism
from wagelens.sources.scratch import materialize
from wagelens.sources.sheet_records import (
    HEADER_ROW,
    RECORD_SCHEMA,
    STANDARD_HEADERS,
    decode_files,
)

# This many further headers become columns. The cells under any rarer ones are kept in the map ``other_cells``.
FURTHER_COLUMNS = 1000

# Names that the loading jobs use for their own columns.
_RESERVED_NAMES = (
    "path",
    "sheet_row",
    "modified_at",
    "commit",
    "is_header",
    "other_cells",
)

# Every piece of a file unpacks the sheet and reads all its shared strings, so more or smaller pieces gain nothing.
PIECE_BYTES, _MAX_PIECES = 4 << 20, 16


def decode_workbooks(
    files: DataFrame, with_rows: bool = True, verbatim: bool = False
) -> DataFrame:
    """Decode files into records, lazily. A rejected file gives only its header record, and stops nothing.

    Without rows, files are still read to their end, so the verdicts are the same. With ``verbatim``, empty
    texts and markers such as ``N/A`` stay text.
    """
    schema = from_arrow_schema(RECORD_SCHEMA, prefer_timestamp_ntz=True)
    files = files.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
    return files.mapInArrow(partial(decode_files, with_rows, verbatim), schema)


def _split_and_repartition(files: DataFrame) -> DataFrame:
    """Cut large files into pieces, and deal all pieces out in turn, however the files happen to be stored.

    Decoding costs far more than this one shuffle of the compressed bytes.
    """
    pieces = F.least(F.floor(F.length("content") / PIECE_BYTES) + 1, F.lit(_MAX_PIECES))
    cut = files.withColumn("pieces", pieces).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    return cut.repartition(get_parallelism(files.sparkSession))


def _reject_corrupt_files(records: DataFrame) -> DataFrame:
    """Leave only one verdict, and no rows, of a file in which some piece has met damage."""
    damaged = records.filter("pieces > 1 AND verdict = 'unreadable'")
    if not (found := damaged.count()):
        return records
    sound = records.join(
        broadcast_by_row_count(damaged.select("path"), found), "path", "left_anti"
    )
    return sound.unionByName(damaged.dropDuplicates(["path"]))


def decode_and_materialize(
    files: DataFrame, with_rows: bool = True, verbatim: bool = False
) -> DataFrame:
    """Read files once, decode them on all cores, and keep the records in a working table."""
    return _reject_corrupt_files(
        materialize(
            decode_workbooks(_split_and_repartition(files), with_rows, verbatim),
            "workbook-records",
        )
    )


def get_file_statuses(records: DataFrame) -> DataFrame:
    """One row per file, with the ``verdict`` ok, unreadable or header_clash."""
    about_file = ("path", "modified_at", "verdict", "reason", "headers")
    return records.filter(F.col("sheet_row") == HEADER_ROW).select(*about_file)


def rejected_files(records: DataFrame) -> DataFrame:
    """The files that were not loaded, and why."""
    return (
        get_file_statuses(records)
        .filter("verdict != 'ok'")
        .select("path", "modified_at", "verdict", "reason")
    )


def further_headers(records: DataFrame) -> list[str]:
    """The commonest headers of accepted files beyond the standard ones. They become columns, so this runs a job."""
    headers = (
        records.select(F.explode("further_headers").alias("header"))
        .groupBy("header")
        .count()
    )
    return sorted(
        row.header
        for row in headers.orderBy(F.desc("count"), "header").take(FURTHER_COLUMNS)
    )


def get_sheet_rows(records: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """The data rows, with a text column for every standard header and for each of ``further``."""
    headers = {}
    for header in further:
        name = header.lower()
        while name in _RESERVED_NAMES or name in STANDARD_COLUMNS or name in headers:
            name += "_in_sheet"
        headers[name] = header
    cells = [
        F.col("further_cells")[header].alias(name) for name, header in headers.items()
    ]
    if len(further) >= FURTHER_COLUMNS:
        cells.append(
            F.map_filter(
                "further_cells", lambda header, _: ~header.isin(*further)
            ).alias("other_cells")
        )
    rows = records.filter(F.col("sheet_row") > HEADER_ROW)
    return rows.select("path", "sheet_row", "modified_at", *STANDARD_COLUMNS, *cells)


def read_workbooks(
    files: DataFrame, verbatim: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Decode files once, and return their rows, with all cells as text, and their records."""
    records = decode_and_materialize(files, verbatim=verbatim)
    return get_sheet_rows(records, further_headers(records)), records


def audit_headers(files: DataFrame) -> DataFrame:
    """Per file: its verdict, its headers, and which standard columns it lacks and which others it has."""
    standard = F.lit(STANDARD_HEADERS)
    return get_file_statuses(decode_and_materialize(files, with_rows=False)).select(
        "path",
        "verdict",
        "headers",
        F.sort_array(F.array_except(standard, "headers")).alias("missing_columns"),
        F.sort_array(F.array_except("headers", standard)).alias("extra_columns"),
    )
