"""Decode XLSX files on executors into one record per data row, plus a header record with the file's status."""

import pickle
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

from wagelens.functions.text import WHITE_SPACE
from wagelens.layout import STANDARD_COLUMNS
from wagelens.session import register_pickle_by_value
from wagelens.sources.xlsx import FirstSheetReader

register_pickle_by_value(__name__, FirstSheetReader.__module__)

HEADER_ROW = 1
STANDARD_HEADERS = [name.upper() for name in STANDARD_COLUMNS]

# Cell values treated as null, matching the default NA values pandas uses for spreadsheets.
MISSING_MARKERS = {
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "sheet_row": pa.int64(),
        **dict.fromkeys(STANDARD_HEADERS, pa.string()),
        "further_cells": pa.map_(pa.string(), pa.string()),
        "headers": pa.list_(pa.string()),
        "further_headers": pa.list_(pa.string()),
        "verdict": pa.string(),
        "reason": pa.string(),
        "pieces": pa.int64(),
    }
)
_RECORDS_PER_BATCH = 2048


def _iter_sheet_records(
    content: bytes, piece: int, pieces: int, with_rows: bool, verbatim: bool
) -> Iterator[dict]:
    reader = FirstSheetReader(content, keep_empty_texts=verbatim)
    rows = reader.rows(piece, pieces)
    _, first_row = next(rows if pieces == 1 else reader.rows(), (HEADER_ROW, {}))
    headers = {
        index: text.strip(WHITE_SPACE).upper()
        for index, text in sorted(first_row.items())
        if text
    }
    header_record = {
        "sheet_row": HEADER_ROW,
        "headers": list(headers.values()),
        "verdict": "ok",
    }
    if duplicates := [
        name for name, count in Counter(headers.values()).items() if count > 1
    ]:
        header_record |= {
            "verdict": "header_clash",
            "reason": f"repeated headers: {', '.join(duplicates)}",
        }
        headers, rows = {}, ()
    standard_headers = {
        index: name for index, name in headers.items() if name in STANDARD_HEADERS
    }
    extra_headers = {
        index: name
        for index, name in headers.items()
        if name and index not in standard_headers
    }
    for row_number, cells in rows:
        if with_rows and row_number > HEADER_ROW:
            record = {"sheet_row": row_number, "further_cells": []}
            for index, text in cells.items():
                if text in MISSING_MARKERS and not verbatim:
                    continue
                if index in standard_headers:
                    record[standard_headers[index]] = text
                else:
                    record["further_cells"].append(
                        (extra_headers.setdefault(index, f"UNNAMED: {index}"), text)
                    )
            yield record
    # Any piece can discover unnamed columns, but only the first emits the file's header record.
    yield {"further_headers": list(extra_headers.values())} | (
        header_record if piece == 0 else {}
    )


def _read_file_records(file: dict, with_rows: bool, verbatim: bool) -> Iterable[dict]:
    """Return a file's records, buffered compressed until fully read because any corruption rejects the file."""
    metadata = {
        "path": file["path"],
        "modified_at": file["modified_at"],
        "pieces": file.get("pieces", 1),
    }
    records = _iter_sheet_records(
        file["content"], file.get("piece", 0), metadata["pieces"], with_rows, verbatim
    )
    try:
        compressed_chunks = [
            zlib.compress(pickle.dumps(chunk), level=1)
            for chunk in batched(records, _RECORDS_PER_BATCH)
        ]
    except MemoryError:
        raise
    except Exception as error:
        reason = file.get("problem") or f"{type(error).__name__}: {error}"
        return [
            metadata
            | {"sheet_row": HEADER_ROW, "verdict": "unreadable", "reason": reason}
        ]
    return (
        metadata | record
        for chunk in compressed_chunks
        for record in pickle.loads(zlib.decompress(chunk))
    )


def decode_files(
    with_rows: bool, verbatim: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode Arrow batches of files, or file pieces, into batches of records."""
    files = (file for batch in batches for file in batch.to_pylist())
    records = (
        record
        for file in files
        for record in _read_file_records(file, with_rows, verbatim)
    )
    for chunk in batched(records, _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(RECORD_SCHEMA))
        )
