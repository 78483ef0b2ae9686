"""Export a DataFrame as XLSX workbooks for spreadsheet users.

Column expressions serialize each row to XML, each task zips its rows into workbooks, and Spark's text writer saves them.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from io import BytesIO
from itertools import chain, islice
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from wagelens.operators.columns import named, standardize_columns
from wagelens.session import register_pickle_by_value
from wagelens.sources.files import Folder
from wagelens.sources.xlsx import MAX_SHEET_ROWS

register_pickle_by_value(__name__)

_SCHEMAS = "http://schemas.openxmlformats.org"
_SHEET_XML = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main"'
_LINK = f"{_SCHEMAS}/officeDocument/2006/relationships"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Package parts the XLSX standard requires for a single-sheet workbook. Cell style 1 is the datetime format.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_TYPE}.styles+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPE}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
        <Relationship Id="book" Type="{_LINK}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
        <Relationship Id="rows" Type="{_LINK}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="looks" Type="{_LINK}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook {_SHEET_XML} xmlns:r="{_LINK}">
        <sheets><sheet name="Rows" sheetId="1" r:id="rows"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet {_SHEET_XML}>
        <fonts><font/></fonts><fills><fill/></fills><borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Matches characters that are invalid in XML, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE = r"[\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]|_(?=x[0-9A-Fa-f]{4})"

# Uncompressed XML size at which a new workbook is started. Tasks buffer it compressed, at about a tenth of the size.
_MAX_SHEET_BYTES = 256 << 20

# The epoch for Excel serial dates, and the first date for which they are correct (due to the 1900 leap year bug).
_DAY_ZERO = "TIMESTAMP_NTZ '1899-12-30'"
_FIRST_DAY = "TIMESTAMP_NTZ '1900-03-01'"
_DAY_SECONDS = 86_400


def export_xlsx(
    df: DataFrame, path: str, rows_per_file: int = MAX_SHEET_ROWS - 1
) -> int:
    """Write a DataFrame as XLSX with uppercase headers, overwriting any previous export, and return the row count.

    Numbers, and timestamps that Excel can represent exactly, are written as typed cells. Other values become text.
    """
    folder = Folder(df.sparkSession, path)
    standardized_df = standardize_columns(df)
    observation = Observation()
    folder.require_replaceable()
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    header = single_row_df.select(
        F.concat(*(_text_cell_xml(F.lit(name)) for name in standardized_df.columns))
    ).first()[0]
    # The null placeholder row is never written, but ensures a task writes the header even if there are no partitions.
    xml_df = standardized_df.select(
        F.concat(*map(_cell_xml, standardized_df.schema)).cast("binary").alias("cells")
    )
    xml_df = xml_df.union(single_row_df.select(F.lit(None)))
    workbooks_df = xml_df.mapInArrow(
        partial(_encode_workbooks, header.encode(), rows_per_file),
        "content binary, rows long",
    )
    content_df = workbooks_df.observe(observation, F.sum("rows").alias("rows")).select(
        F.col("content").cast("string")
    )
    # The text writer copies the bytes unchanged, one workbook per file, and appends the newline that completes each.
    content_df.write.mode("overwrite").options(
        maxRecordsPerFile=1, compression="none", lineSep="\n"
    ).text(path)
    folder.change_endings(".txt", ".xlsx")
    return observation.get["rows"] or 0


def _text_cell_xml(text: Column) -> Column:
    def escape_first_char(segment: Column) -> Column:
        escaped_char = F.format_string("_x%04X_", F.ascii(segment))
        return F.when(
            segment.rlike(f"^({_NEEDS_ESCAPE})"),
            F.concat(escaped_char, F.substr(segment, F.lit(2))),
        ).otherwise(segment)

    text = F.array_join(
        F.transform(F.split(text, f"(?={_NEEDS_ESCAPE})"), escape_first_char), ""
    )
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        text,
        F.lit("</t></is></c>"),
    )


def _cell_xml(field: StructField) -> Column:
    value, typed_cell = named(field.name), F.lit(None)
    if isinstance(field.dataType, NumericType):
        typed_cell = F.when(
            F.abs(value.cast("double")) < float("inf"),
            F.format_string("<c><v>%s</v></c>", value),
        )
    elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        value = value.cast("timestamp_ntz")
        serial_date = (value - F.expr(_DAY_ZERO)).cast("long") / _DAY_SECONDS
        is_representable = (value >= F.expr(_FIRST_DAY)) & ~value.cast(
            "string"
        ).contains(".")
        typed_cell = F.when(
            is_representable, F.format_string('<c s="1"><v>%s</v></c>', serial_date)
        )
    return F.coalesce(typed_cell, _text_cell_xml(value.cast("string")), F.lit("<c/>"))


def _encode_workbooks(
    header: bytes, rows_per_file: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's rows as workbooks. Partition 0 yields at least one, as Spark always writes a file for it."""
    rows = chain.from_iterable(
        batch["cells"].drop_null().to_pylist() for batch in batches
    )
    needs_empty_workbook = TaskContext.get().partitionId() == 0
    for first_row in rows:
        yield _build_workbook(
            chain([header, first_row], islice(rows, rows_per_file - 1))
        )
        needs_empty_workbook = False
    if needs_empty_workbook:
        yield _build_workbook([header])


def _build_workbook(rows: Iterable[bytes]) -> pa.RecordBatch:
    """Build a workbook without its last byte, a newline used as the ZIP comment. Rows that don't fit stay unconsumed."""
    buffer, sheet_bytes = BytesIO(), 0
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        package.comment = b"\n"
        for name, xml in _FIXED_PARTS.items():
            package.writestr(name, xml)
        with package.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet_format = '<sheetFormatPr defaultColWidth="24" defaultRowHeight="15"/>'
            sheet.write(f"<worksheet {_SHEET_XML}>{sheet_format}<sheetData>".encode())
            for row_number, cells in enumerate(rows, start=1):
                sheet_bytes += sheet.write(
                    b'<row r="%d">%b</row>' % (row_number, cells)
                )
                if row_number > 1 and sheet_bytes > _MAX_SHEET_BYTES:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return pa.record_batch(
        {"content": [buffer.getvalue()[:-1]], "rows": [row_number - 1]}
    )
