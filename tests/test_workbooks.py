"""Tests for workbook decoding, header auditing and ingestion. The corrupt files are synthetic."""

import os
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    EM_SPACE,
    FILES_SCHEMA,
    RawCell,
    build_cases_workbook,
    create_df,
    workbook,
)
from tests.plain_reader import read_sheet
from tests.support import assert_rows_equal, with_read_counter
from wagelens.layout import STANDARD_COLUMNS
from wagelens.plans.ingest import ingest, rejects_path
from wagelens.queries import loading, streams
from wagelens.sources import workbooks, xlsx
from wagelens.sources.sheet_records import MISSING_MARKERS
from wagelens.sources.workbook_files import read_workbook_files, read_workbook_table
from wagelens.sources.workbooks import (
    audit_headers,
    decode_and_materialize,
    get_file_statuses,
    read_workbooks,
)
from wagelens.sources.xlsx import FirstSheetReader

NOON = datetime(2025, 10, 1, 12)

INVALID_FILES = {
    "empty.xlsx": b"",
    "page.xlsx": b"<html>not found</html>",
    "cut file.xlsx": build_cases_workbook("A")[:300],
    "cut sheet.xlsx": workbook([["case_number"], *[["A"]] * 5000], cut_sheet=True),
    "twice.xlsx": workbook([["case_number", " CASE_NUMBER"], ["A", "B"]]),
}


def files(spark, contents):
    return create_df(
        spark,
        [(path, NOON, content) for path, content in contents.items()],
        FILES_SCHEMA,
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" 07030 ", " 07030 "),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        (1.0, "1"),
        (-12, "-12"),
        (12345678901234567890, "12345678901234567890"),
        (RawCell("><v>57.249999999999999</v>"), "57.25"),
        (RawCell("><v>1.2E5</v>"), "120000"),
        (RawCell('s="3"><f>2*3</f><v>6</v>'), "6"),
        (RawCell('t="str"><f>T("x")</f><v>x</v>'), "x"),
        (
            RawCell(
                't="inlineStr"><is><r><t>Da</t></r><r><t>ta </t></r><rPh><t>sound</t></rPh></is>'
            ),
            "Data ",
        ),
        (RawCell('t="b"><v>1</v>'), "True"),
        (RawCell('t="e"><v>#REF!</v>'), None),
        (RawCell('t="d"><v>2025-01-15T08:00:00Z</v>'), "2025-01-15 08:00:00"),
        (RawCell('s="1"><v>45672</v>'), "2025-01-15 00:00:00"),
        (RawCell('s="2"><v>45672.999999</v>'), "2025-01-16 00:00:00"),
        (RawCell('s="1"><v>59</v>'), "1900-02-28 00:00:00"),
        (RawCell('s="1"><v>61</v>'), "1900-03-01 00:00:00"),
        (RawCell('s="1"><v>1e9</v>'), None),
    ],
)
def test_decodes_cells_as_strings(cell, text):
    assert list(FirstSheetReader(workbook([[cell]])).rows()) == [(1, {0: text})]


def test_supports_1904_date_system():
    sheet = FirstSheetReader(
        workbook([[RawCell('s="1"><v>44210.5</v>')]], from_1904=True)
    )
    assert list(sheet.rows()) == [(1, {0: "2025-01-15 12:00:00"})]


def test_only_trailing_empty_rows_are_dropped():
    sheet = FirstSheetReader(
        workbook([["h"], None, [""], [*[None] * 27, "far"], [RawCell('s="1">')], [""]])
    )
    assert list(sheet.rows()) == [(1, {0: "h"}), (2, {}), (3, {}), (4, {27: "far"})]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.sampled_from(
            [None, [""], [""], ["a"], [None, "<row r="], [RawCell('t="e"><v>#N/A</v>')]]
        ),
        max_size=40,
    ),
    unnumbered=st.sets(st.integers(1, 40)),
    pieces=st.integers(2, 9),
    block_bytes=st.integers(5, 400),
)
def test_concatenated_splits_match_full_sheet(rows, unnumbered, pieces, block_bytes):
    sheet = FirstSheetReader(workbook(rows, unnumbered=unnumbered))
    expected = list(sheet.rows())
    with patch.object(xlsx, "_BLOCK_BYTES", block_bytes):
        assert [
            row
            for split_index in range(pieces)
            for row in sheet.rows(split_index, pieces)
        ] == expected


def test_large_file_is_split_across_tasks_but_accepted_or_rejected_atomically(
    spark, monkeypatch
):
    cases = [[f"C-{number}"] for number in range(6000)]
    contents = {
        "large.xlsx": workbook([["case_number"], *cases, None, ["last", "stray"]]),
        "spoilt.xlsx": workbook(
            [["case_number", "lost"], *cases, [RawCell("><v>no number</v>")]]
        ),
        "twice.xlsx": workbook([["note", "NOTE"], *cases]),
        "small.xlsx": build_cases_workbook("A"),
    }
    unsplit_rows_df, unsplit_records_df = read_workbooks(files(spark, contents))
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 10_000)
    rows_df, records_df = read_workbooks(files(spark, contents))
    assert records_df.filter("path = 'large.xlsx'").first().pieces >= 4
    assert rows_df.columns == unsplit_rows_df.columns and rows_df.count() == 6003
    assert_rows_equal(rows_df, unsplit_rows_df)
    assert_rows_equal(
        get_file_statuses(records_df), get_file_statuses(unsplit_records_df)
    )


def test_large_single_row_group_table_is_read_once_and_decoded_on_all_cores(
    spark, tmp_path
):
    # ZIP archives allow leading bytes. A random prefix makes the table incompressible.
    contents = [os.urandom(50_000) + build_cases_workbook("A") for _ in range(400)]
    files_df = files(
        spark, {f"{number}.xlsx": content for number, content in enumerate(contents)}
    )
    pq.write_table(
        files_df.toArrow(), tmp_path / "files.parquet", row_group_size=len(contents)
    )
    assert (tmp_path / "files.parquet").stat().st_size > 20e6
    stored_df, files_read = with_read_counter(
        read_workbook_table(spark, f"{tmp_path}/files.parquet")
    )
    accepted_df = get_file_statuses(decode_and_materialize(stored_df)).filter(
        "verdict = 'ok'"
    )
    per_task = (
        accepted_df.selectExpr("input_file_name() AS task")
        .toPandas()
        .groupby("task")
        .size()
    )
    assert per_task.sum() == files_read.value == len(contents)
    assert (
        len(per_task) >= spark.sparkContext.defaultParallelism
        and per_task.max() - per_task.min() <= 1
    )


def test_hidden_files_are_reported_as_rejected(spark, tmp_path):
    for name in ("a.xlsx", "_b.xlsx", "_late/c.xlsx", "folder.xlsx/.d.xlsx"):
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(build_cases_workbook("A"))
    assert_rows_equal(
        ingest(
            read_workbook_files(spark, f"{tmp_path}/in"), f"{tmp_path}/table"
        ).select("path"),
        [("a.xlsx",)],
    )
    rejects = spark.read.parquet(rejects_path(f"{tmp_path}/table")).collect()
    assert sorted(row.path for row in rejects) == [
        "_b.xlsx",
        "_late/c.xlsx",
        "folder.xlsx/.d.xlsx",
    ]
    assert all("rename" in row.reason for row in rejects)


def test_rare_columns_overflow_into_map_column(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "FURTHER_COLUMNS", 1)
    contents = {
        "a.xlsx": workbook([["note", "area"], ["x", "y"]]),
        "b.xlsx": workbook([["note"], ["z"]]),
    }
    rows_df, _ = read_workbooks(files(spark, contents))
    assert dict(rows_df.select("note", "other_cells").collect()) == {
        "x": {"AREA": "y"},
        "z": {},
    }


def test_only_exact_missing_value_markers_become_null(spark):
    near_misses = ["N/A ", "none", "na"]
    rows_df, _ = read_workbooks(
        files(spark, {"a.xlsx": build_cases_workbook(*near_misses, *MISSING_MARKERS)})
    )
    cases = [row.case_number for row in rows_df.orderBy("sheet_row").collect()]
    assert cases == near_misses + [None] * len(MISSING_MARKERS)


def test_header_audit_reports_status_and_missing_and_extra_columns(spark):
    valid_files = {
        "a.xlsx": workbook([[f"{EM_SPACE}zone", None, *STANDARD_COLUMNS[2:], "Area"]]),
        "bare.xlsx": workbook([]),
    }
    audit = {
        row.path: row
        for row in audit_headers(files(spark, INVALID_FILES | valid_files)).collect()
    }
    assert audit["a.xlsx"][1:] == (
        "ok",
        ["ZONE", *(name.upper() for name in STANDARD_COLUMNS[2:]), "AREA"],
        ["CASE_NUMBER", "CASE_STATUS"],
        ["AREA", "ZONE"],
    )
    assert audit["bare.xlsx"][1:3] == ("ok", [])
    assert audit["twice.xlsx"][1:3] == ("header_clash", ["CASE_NUMBER", "CASE_NUMBER"])
    for path in INVALID_FILES.keys() - {"twice.xlsx"}:
        assert audit[path][1:] == ("unreadable", None, None, None)


def test_ingest_writes_single_table_and_rejected_files(spark, tmp_path):
    input_dir = tmp_path / "in put+"
    table_path = str(tmp_path / "table")
    contents = INVALID_FILES | {
        "east/a 100% (final)+.xlsx": workbook(
            [
                [" Case_Number", "end_date", "Note.1"],
                *[["A", datetime(2027, 3, 14, 2, 30), 5]] * 2,
            ]
        ),
        "B.XLSX": workbook(
            [
                ["END_DATE", "path", "case_number"],
                ["3/14/2027", "own", "B", "stray"],
                [45672],
            ]
        ),
        "notes.txt": b"not a workbook",
    }
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(content)

    stored_df = ingest(read_workbook_files(spark, str(input_dir)), table_path)

    assert stored_df.columns == [
        "path",
        "sheet_row",
        *STANDARD_COLUMNS,
        "note.1",
        "path_in_sheet",
        "unnamed: 3",
    ]
    assert_rows_equal(
        stored_df.select(
            "path",
            "sheet_row",
            "case_number",
            "end_date",
            "`note.1`",
            "path_in_sheet",
            "unnamed: 3",
        ),
        [
            (
                "east/a 100% (final)+.xlsx",
                2,
                "A",
                datetime(2027, 3, 14, 2, 30),
                "5",
                None,
                None,
            ),
            (
                "east/a 100% (final)+.xlsx",
                3,
                "A",
                datetime(2027, 3, 14, 2, 30),
                "5",
                None,
                None,
            ),
            ("B.XLSX", 2, "B", datetime(2027, 3, 14), None, "own", "stray"),
            ("B.XLSX", 3, None, None, None, None, None),
        ],
    )
    metadata = pq.read_metadata(next((tmp_path / "table").glob("*.parquet")))
    assert metadata.schema.names == [name.upper() for name in stored_df.columns]
    rejects = spark.read.parquet(rejects_path(table_path)).collect()
    assert sorted(row.path for row in rejects) == sorted(INVALID_FILES)
    assert all(row.reason for row in rejects)


def test_ingest_overwrites_existing_table(spark, tmp_path):
    ingest(files(spark, {"a.xlsx": build_cases_workbook("A")}), str(tmp_path / "table"))
    stored_df = ingest(
        files(spark, {"b.xlsx": build_cases_workbook("B")}), str(tmp_path / "table")
    )
    assert_rows_equal(stored_df.select("case_number"), [("B",)])
    assert all(name.endswith(".snappy.parquet") for name in stored_df.inputFiles())


def test_read_workbook_files_accepts_single_file_path(spark, tmp_path):
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / name).write_bytes(build_cases_workbook("A"))
    assert_rows_equal(
        read_workbook_files(spark, f"{tmp_path}/a.xlsx").select("path"), [("a.xlsx",)]
    )


def test_modification_times_are_in_utc(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_cases_workbook("A"))
    os.utime(tmp_path / "a.xlsx", (0, NOON.replace(tzinfo=UTC).timestamp()))
    assert_rows_equal(
        read_workbook_files(spark, str(tmp_path)).select("path", "modified_at"),
        [("a.xlsx", NOON)],
    )


def test_batch_and_streaming_ingest_match_on_sample_data(spark, sample_dir):
    batch_df = loading.ingest_workbooks(spark, sample_dir)
    accepted_df = loading.workbook_header_audit(spark, sample_dir).filter(
        "verdict = 'ok'"
    )
    assert (
        batch_df.count() == batch_df.select("path", "sheet_row").distinct().count() > 0
    )
    assert batch_df.join(accepted_df, "path", "left_anti").isEmpty()
    assert_rows_equal(streams.stream_workbook_ingest(spark, sample_dir), batch_df)


def test_cache_refresh_matches_reference_reader_on_sample_data(spark, data_root):
    loaded = {}
    for table_name in ("workbooks", "workbook_updates"):
        for file in pq.read_table(
            data_root / "sf0.1" / f"{table_name}.parquet"
        ).to_pylist():
            should_load = (
                file["path"] not in loaded
                or file["modified_at"] > loaded[file["path"]][0]
            )
            if should_load and (sheet := read_sheet(file["content"])) is not None:
                loaded[file["path"]] = file["modified_at"], sheet
    expected = [
        (path, row_number, modified_at, *map(cells.get, STANDARD_COLUMNS))
        for path, (modified_at, sheet) in loaded.items()
        for row_number, cells in sheet.items()
    ]
    assert len(expected) > 1000
    assert_rows_equal(
        loading.refresh_workbook_cache(spark, str(data_root / "sf0.1")), expected
    )
