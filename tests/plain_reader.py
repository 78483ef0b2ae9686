"""Slow, simple reference reader for the sample workbooks. Shares no code with the library's reader."""

import io
import re
from datetime import datetime, timedelta
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

from pandas._libs.parsers import STR_NA_VALUES

# Number format IDs that the sample workbooks use for dates.
_DATE_FORMATS = ("14", "22", "164")


def _text(element, tag: str) -> str:
    return "".join(
        node.data
        for match in element.getElementsByTagName(tag)
        for node in match.childNodes
    )


def read_sheet(content: bytes) -> dict[int, dict[str, str | None]] | None:
    """Parse the first sheet into {row number: {lowercase header: value}}, or return None if the file is invalid."""
    try:
        package = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        part_path = "xl/" + part.removeprefix("/xl/")
        return (
            parseString(package.read(part_path)).getElementsByTagName(tag)
            if part_path in package.namelist()
            else []
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    (sheet_path,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        _text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = any(
        tag.getAttribute("date1904") in ("1", "true")
        for tag in find_elements("workbook.xml", "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = _text(cell, "v")
        if cell_type in ("s", "inlineStr", "e"):
            return (
                shared_strings[int(raw_value)] if cell_type == "s" else _text(cell, "t")
            )
        if cell_type == "str" or not raw_value:
            return raw_value
        if format_ids[int(cell.getAttribute("s") or 0)] in _DATE_FORMATS:
            return f"{epoch + timedelta(days=float(raw_value), milliseconds=500):%Y-%m-%d %H:%M:%S}"
        return repr(float(raw_value)).removesuffix(".0")

    cells = {}
    for cell in find_elements(sheet_path, "c"):
        column, row = re.fullmatch(r"([A-Z]+)([0-9]+)", cell.getAttribute("r")).groups()
        if text := parse_cell(cell):
            cells[int(row), column] = text
    headers = {
        column: text.strip().lower()
        for (row, column), text in cells.items()
        if row == 1
    }
    if len(set(headers.values())) < len(headers):
        return None
    last_row = max(row for row, _ in cells)
    cells = {
        position: text for position, text in cells.items() if text not in STR_NA_VALUES
    }
    return {
        row: {name: cells.get((row, column)) for column, name in headers.items()}
        for row in range(2, last_row + 1)
    }
