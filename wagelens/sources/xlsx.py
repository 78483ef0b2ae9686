"""Parse the cells of an XLSX file as strings. Spark has no built-in XLSX reader, so tasks call this per file."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from string import digits
from xml.etree.ElementTree import Element, XMLPullParser, fromstring
from zipfile import ZipFile

MAX_SHEET_ROWS = 1_048_576

# IDs of the built-in date and time number formats in the XLSX standard.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}

# Matches literal text and color or locale specifiers in a number format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# Matches the XLSX escape sequence for characters that are invalid in XML.
_ESCAPE = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")

# Matches the opening tag of a row with an explicit row number, which is a safe split point.
_NUMBERED_ROW = re.compile(rb"<(?:\w+:)?row\s(?:[^<>]*\s)?r=")

_BLOCK_BYTES = 16_384
_DAY_SECONDS = 86_400


class FirstSheetReader:
    """Reader for the first sheet of a workbook. Corrupt content raises on construction or while iterating rows."""

    def __init__(self, content: bytes, keep_empty_texts: bool = False):
        self._kept_if_empty = ("s", "inlineStr") if keep_empty_texts else ()
        self._package = ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        workbook = fromstring(self._package.read(workbook_part))
        rels = self._links(workbook_part)
        self._ns = workbook.tag.removesuffix("workbook")
        sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet_part = next(
            rels[rel_id] for name, rel_id in sheet.items() if name.endswith("}id")
        )
        self._from_1904 = any(
            tag.get("date1904") in ("1", "true")
            for tag in workbook.iterfind("{*}workbookPr")
        )
        string_items = (
            self._elements(rels["sharedStrings"], "si")
            if "sharedStrings" in rels
            else ()
        )
        self._strings = [self._rich_text(item) for _, item in string_items]
        self._date_styles = (
            self._find_date_styles(rels["styles"]) if "styles" in rels else set()
        )
        self._column_index = cache(_column_index)

    def rows(
        self, piece: int = 0, pieces: int = 1
    ) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Yield each row's number and its non-empty cells, keyed by zero-based column index. Error cells are None.

        Trailing empty rows are omitted. When a sheet is split into ``pieces``, each row is yielded exactly once:
        an empty row belongs to the piece that contains the preceding non-empty row.
        """
        row_number, last_nonempty_row = 0, None if piece else 0
        for row_piece, row in self._elements(self._sheet_part, "row", piece, pieces):
            prev_row_number, row_number = row_number, int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= MAX_SHEET_ROWS:
                raise ValueError(
                    f"row {row_number} cannot follow row {prev_row_number}"
                )
            if row_piece >= piece and (cells := self._cells(row)):
                if last_nonempty_row is not None:
                    yield from (
                        (empty_row, {})
                        for empty_row in range(last_nonempty_row + 1, row_number)
                    )
                if row_piece > piece:
                    return
                yield row_number, cells
                last_nonempty_row = row_number

    def _links(self, part: str) -> dict[str, str]:
        """Return a package part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in fromstring(
            self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels

    def _blocks(self, part: str, pieces: int) -> Iterator[tuple[int | None, bytes]]:
        """Yield a part's XML as (piece index, block) pairs. The index is None until the first split point."""
        size = self._package.getinfo(part).file_size
        block_piece = None
        with self._package.open(part) as xml:
            while block := xml.read(_BLOCK_BYTES):
                next_piece = (xml.tell() - len(block)) * pieces // size
                if (
                    pieces > 1
                    and next_piece != block_piece
                    and (row_match := _NUMBERED_ROW.search(block))
                ):
                    yield block_piece, block[: row_match.start()]
                    block_piece, block = next_piece, block[row_match.start() :]
                yield block_piece, block

    def _elements(
        self, part: str, name: str, piece: int = 0, pieces: int = 1
    ) -> Iterator[tuple[int, Element]]:
        """Stream (piece index, element) pairs for one tag name. Earlier pieces are decompressed but not parsed."""
        parser = XMLPullParser()
        tag = self._ns + name
        skipped = False
        for block_piece, block in self._blocks(part, pieces):
            if skipped := block_piece is not None and block_piece < piece:
                continue
            parser.feed(block)
            parser.flush()
            for _, element in parser.read_events():
                if element.tag == tag:
                    yield block_piece or 0, element
                    element.clear()
        if not skipped:
            parser.close()

    def _find_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._package.read(part))
        is_date_format = {str(format_id): True for format_id in _BUILT_IN_DATE_FORMATS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[custom_format.get("numFmtId")] = not set("dmyhs").isdisjoint(
                format_code.lower()
            )
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date_format.get(style.get("numFmtId"))
        }

    def _rich_text(self, item: Element) -> str:
        text = item.findtext(self._ns + "t", "")
        for run in item.findall(self._ns + "r"):
            text += run.findtext(self._ns + "t", "")
        return (
            _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _cells(self, row: Element) -> dict[int, str | None]:
        cells, column = {}, -1
        for cell in row.findall(self._ns + "c"):
            letters = cell.get("r", "").rstrip(digits)
            column = self._column_index(letters) if letters else column + 1
            if (text := self._text(cell)) != "" or cell.get("t") in self._kept_if_empty:
                cells[column] = text
        return cells

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t")
        raw_value = cell.findtext(self._ns + "v", "")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._ns + "is")))
        if cell_type == "str" or not raw_value:
            return raw_value
        match cell_type:
            case "s":
                return self._strings[int(raw_value)]
            case "e":
                return None
            case "b":
                return str(raw_value == "1")
            case "d":
                return (
                    datetime.fromisoformat(raw_value)
                    .replace(tzinfo=None)
                    .isoformat(" ", "seconds")
                )
        if cell.get("s", "0") in self._date_styles:
            return self._date_text(float(raw_value))
        number = int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)
        return str(int(number) if number.is_integer() else number)

    def _date_text(self, days: float) -> str | None:
        # Excel's 1900 date system counts the nonexistent February 29, 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(days * _DAY_SECONDS))).isoformat(
                " "
            )
        except OverflowError:
            return None


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
