"""Tests for Parquet I/O, exports, versioned tables and scratch storage."""

import csv
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pytest

from tests.builders import column, create_df
from tests.support import (
    assert_rows_equal,
    counting_shuffled_rows,
    stop_before_commit,
    snapshot_files,
)
from wagelens.operators.columns import LayoutError
from wagelens.sources import exports, store, xlsx_export
from wagelens.sources.exports import export_csv, export_csv_per_key, read_csv_export
from wagelens.sources.files import Folder
from wagelens.sources.parquet import read_releases, scan_parquet, write_parquet
from wagelens.sources.scratch import (
    WorkingTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from wagelens.sources.store import VersionedTable
from wagelens.sources.xlsx import FirstSheetReader
from wagelens.sources.xlsx_export import export_xlsx

EDGE_CASE_TEXTS = [
    " ",
    " pad\t",
    "a,b",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "007",
    "<&>",
    "\x01",
    "_x000D_",
    "研究",
]
KEY_VALUE_SCHEMA = "k string, v long"


def read_csv_file(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_export_round_trips(spark, tmp_path):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 1, 1, 0, 0, 0, 1), None]
    rows = [
        (text, timestamp, text)
        for text in [*EDGE_CASE_TEXTS, "", None]
        for timestamp in timestamps
    ]
    assert_rows_equal(
        export_csv(
            create_df(spark, rows, "a string, at timestamp_ntz, b string"),
            str(tmp_path),
        ),
        rows,
    )
    parts = [read_csv_file(part) for part in tmp_path.glob("*.csv")]
    assert {tuple(lines[0]) for lines in parts} == {("A", "AT", "B")}
    assert {line[0] for lines in parts for line in lines[1:]} == {*EDGE_CASE_TEXTS, ""}


def test_single_column_csv_export_keeps_null_and_blank_rows(spark, tmp_path):
    assert_rows_equal(
        export_csv(column(spark, [None, " ", "a"]), str(tmp_path)),
        [("",), (" ",), ("a",)],
    )


def test_partitioned_csv_export_writes_partition_header_to_every_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 4)
    two_column_rows = [(text, "x") for text in [*EDGE_CASE_TEXTS, "", None]]
    rows_df = create_df(
        spark,
        [*((1, cells) for cells in two_column_rows), (2, ["only"])],
        "id long, cells array<string>",
    )
    headers_df = create_df(
        spark,
        [(1, ["A", "B"]), (2, ["C"]), (3, ["D"])],
        "id long, header array<string>",
    )
    export_csv_per_key(rows_df, headers_df, "id", str(tmp_path))
    assert sorted(folder.name for folder in tmp_path.glob("id=*")) == ["id=1", "id=2"]
    parts = [read_csv_file(part) for part in tmp_path.glob("id=1/part-*")]
    assert len(parts) > 1 and all(lines[0] == ["A", "B"] for lines in parts)
    assert_rows_equal(read_csv_export(spark, str(tmp_path / "id=1")), two_column_rows)
    assert read_csv_export(spark, str(tmp_path / "id=2")).first().asDict() == {
        "c": "only"
    }


def test_xlsx_export_round_trips(spark, tmp_path):
    timestamps = [datetime(2025, 3, 9, 2, 30, 7), datetime(1700, 1, 1)]
    rows = [
        (None, text, timestamp) for text in EDGE_CASE_TEXTS for timestamp in timestamps
    ]
    rows.append((None, "\x02a\x03_x0041__", datetime(2025, 3, 9, 2, 30, 7, 1)))
    df = create_df(
        spark, rows, "nothing string, text string, at timestamp_ntz"
    ).repartition(2)
    assert export_xlsx(df, str(tmp_path / "out put"), rows_per_file=10) == len(rows)
    sheets = [
        [cells for _, cells in FirstSheetReader(part.read_bytes()).rows()]
        for part in tmp_path.glob("out put/*.xlsx")
    ]
    assert [sheet[0] for sheet in sheets] == [{0: "NOTHING", 1: "TEXT", 2: "AT"}] * 4
    assert_rows_equal(
        [
            (cells.get(0), cells[1], datetime.fromisoformat(cells[2]))
            for sheet in sheets
            for cells in sheet[1:]
        ],
        rows,
    )


def test_empty_xlsx_export_writes_header_only_workbook(spark, tmp_path):
    assert export_xlsx(column(spark, []), str(tmp_path)) == 0
    assert [
        list(FirstSheetReader(part.read_bytes()).rows())
        for part in tmp_path.glob("part-*")
    ] == [[(1, {0: "X"})]]


def test_xlsx_export_rolls_over_to_new_workbook_at_sheet_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xlsx_export, "_MAX_SHEET_BYTES", 500)
    assert (
        export_xlsx(
            spark.range(40, numPartitions=1).selectExpr("id", "id / 2 AS half"),
            str(tmp_path),
        )
        == 40
    )
    sheets = [
        list(FirstSheetReader(part.read_bytes()).rows())[1:]
        for part in tmp_path.glob("*.xlsx")
    ]
    assert len(sheets) > 1
    assert_rows_equal(
        [map(float, cells.values()) for sheet in sheets for _, cells in sheet],
        [(n, n / 2) for n in range(40)],
    )


@pytest.mark.parametrize("write", [write_parquet, export_csv, export_xlsx])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "thesis.docx").write_text("keep me")
    for target in (tmp_path, tmp_path / "thesis.docx"):
        with pytest.raises(FileExistsError):
            write(column(spark, ["a"]), str(target))
    assert (tmp_path / "thesis.docx").read_text() == "keep me"


def test_parquet_scan_merges_schemas(spark, tmp_path):
    for name in ("A", "B"):
        column(spark, ["x"], f"{name} string").write.parquet(
            str(tmp_path), mode="append"
        )
    assert sorted(scan_parquet(spark, str(tmp_path), merge_schema=True).columns) == [
        "a",
        "b",
    ]


def test_releases_written_by_pandas_can_be_read_and_unioned(spark, tmp_path):
    """pandas writes nanosecond timestamps and infers column types from the values, so schemas can differ."""
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1960, 1, 1), None]
    q3_data = {
        "END_DATE": pd.to_datetime(timestamps).as_unit("ns"),
        "CHANGE_EMPLOYER": [1, 0, 2],
        "SUPPORT_H1B": None,
    }
    pd.DataFrame(q3_data).to_parquet(tmp_path / "q3")
    pd.DataFrame(
        {"END_DATE": ["1/5/2025"], "CHANGE_EMPLOYER": "Y", "SUPPORT_H1B": "Yes"}
    ).to_parquet(tmp_path / "q4")
    assert_rows_equal(
        scan_parquet(spark, f"{tmp_path}/q3").select("end_date"),
        [(timestamp,) for timestamp in timestamps],
    )
    assert_rows_equal(
        read_releases(spark, [f"{tmp_path}/q3", f"{tmp_path}/q4"]),
        [
            *zip(timestamps, "102", [None] * 3, strict=True),
            (datetime(2025, 1, 5), "Y", "Yes"),
        ],
    )


def test_integers_in_date_column_are_read_as_null(spark, tmp_path):
    pd.DataFrame({"END_DATE": [45672]}).to_parquet(tmp_path / "q3")
    assert_rows_equal(read_releases(spark, [f"{tmp_path}/q3"]), [(None,)])


def test_append_is_idempotent_per_label_and_can_add_columns(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.commit(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "Q3 2025/a-b")
    assert not table.commit(
        create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "Q3 2025/a-b"
    )
    assert table.commit(create_df(spark, [("new", "a")], "w string, k string"), "next")
    assert_rows_equal(table.read(), [("a", 1, None), ("a", None, "new")])
    assert [table.has_label(label) for label in ("Q3 2025/a-b", "next", "Q3")] == [
        True,
        True,
        False,
    ]
    with pytest.raises(LayoutError, match="v is stored as bigint"):
        table.commit(column(spark, ["1"], "v string"), "retyped")


def test_upsert_replaces_all_rows_for_matching_non_null_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    for commit_index, rows in enumerate(
        [
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
            [("a", 3), (None, 2)],
            [],
            [("a", 4), ("a", 5)],
        ]
    ):
        table.commit(create_df(spark, rows, KEY_VALUE_SCHEMA), str(commit_index))
    expected = [("a", 4), ("a", 5), ("b", 1), (None, 1), (None, 2)]
    assert_rows_equal(table.read(), expected)

    reopened_df = VersionedTable(spark, str(tmp_path)).read()
    assert_rows_equal(reopened_df, expected)
    assert "Join" not in reopened_df._jdf.queryExecution().analyzed().toString()
    assert all(map(table.has_label, "0123"))
    assert table.unused_folders() == [
        f"{tmp_path}/commit={commit_number}" for commit_number in (1, 2, 3)
    ]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_BYTES", 1000)
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    table.commit(spark.range(1000).selectExpr("string(id) AS k", "0L AS v"), "all")
    table.commit(create_df(spark, [("1", 1)], KEY_VALUE_SCHEMA), "outgrown")
    files_before = set(table.read().inputFiles())
    snapshot_before = snapshot_files(tmp_path)
    table.commit(create_df(spark, [("2", 2)], KEY_VALUE_SCHEMA), "one key")
    assert (
        len(files_before) > 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert snapshot_before < snapshot_files(tmp_path)
    assert_rows_equal(
        table.read(), [(str(key), key if key < 3 else 0) for key in range(1000)]
    )
    single_key_df = table.read_keys(column(spark, ["2"], "k string"))
    assert_rows_equal(single_key_df, [("2", 2)])
    assert len(single_key_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("broadcast_bytes", "rows_moved"), [(store.MAX_BROADCAST_BYTES, 0), (0, 70_000)]
)
def test_large_upsert_replaces_only_matching_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes, rows_moved
):
    monkeypatch.setattr(store, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(store, "MAX_BROADCAST_BYTES", broadcast_bytes)
    existing_df = spark.range(70_000, numPartitions=2).selectExpr(
        "string(nullif(id % 50021, 0)) AS k", "id AS v"
    )
    updates_df = existing_df.filter("k IS NULL OR hash(k) % 3 = 0").selectExpr(
        "k", "-1L AS v"
    )
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    table.commit(existing_df, "old")
    with counting_shuffled_rows("v") as shuffled_rows:
        table.commit(updates_df, "new")
    assert sum(shuffled_rows) == rows_moved
    assert_rows_equal(
        table.read(),
        existing_df.filter("k IS NULL OR hash(k) % 3 != 0").union(updates_df),
    )


def test_buckets_split_as_table_grows_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(store, "_COMMITS_PER_COMPACTION", 3)
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    layouts = []
    for commit_index in range(3):
        df = spark.range(500 * commit_index, 500 * commit_index + 1000).selectExpr(
            "string(id) AS k", f"{commit_index}L AS v"
        )
        table.commit(df, str(commit_index), expected_bytes=8000)
        assert_rows_equal(
            table.read_keys(column(spark, ["7", "999"], "k string")),
            [("7", 0), ("999", min(commit_index, 1))],
        )
        files = table.read().inputFiles()
        layouts.append((len({path.rpartition("/")[0] for path in files}), len(files)))
    initial, split, compacted = layouts
    assert (
        initial == (2, 2) and 2 < split[0] < split[1] and compacted[0] == compacted[1]
    )
    assert_rows_equal(
        table.read(), [(str(key), min(key // 500, 2)) for key in range(2000)]
    )


def test_hot_key_rows_are_deduplicated_before_bucket_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_CROWDED_KEY_ROWS", 100)
    rows = [("a", 1), (None, 1)] * 2000 + [
        ("a", 2),
        ("b", None),
        ("b", None),
        (None, None),
    ]
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    with counting_shuffled_rows("v") as shuffled_rows:
        table.commit(
            create_df(spark, rows, KEY_VALUE_SCHEMA),
            "copies",
            distinct=True,
            expected_bytes=2 * store.BUCKET_BYTES,
        )
    assert sum(shuffled_rows) < 400
    assert_rows_equal(table.read(), set(rows))


def test_commit_and_read_overhead_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_FOLDERS_PER_TIER", 3)
    with patch.object(
        Folder, "names", side_effect=AssertionError("a folder was listed")
    ):
        for commit_index in range(11):
            assert VersionedTable(spark, str(tmp_path)).commit(
                create_df(spark, [("a", commit_index)], KEY_VALUE_SCHEMA),
                str(commit_index),
            )
        table = VersionedTable(spark, str(tmp_path))
        assert not table.commit(create_df(spark, [("a", 0)], KEY_VALUE_SCHEMA), "0")
        assert_rows_equal(
            table.read(), [("a", commit_index) for commit_index in range(11)]
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    assert len(table.unused_folders()) == 8


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with stop_before_commit("table"):
        table.commit(create_df(spark, [("lost", 1)], KEY_VALUE_SCHEMA), "first")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(create_df(spark, [("kept", 1)], KEY_VALUE_SCHEMA), "first")
    assert_rows_equal(table.read(), [("kept", 1)])


def test_scratch_tables_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_path = create_scratch_folder(spark, "work")
    second_path = create_scratch_folder(spark, "work")
    assert first_path != second_path and first_path.startswith(
        f"file:{checkpoint_dir}/work-"
    )
    assert all(
        path.startswith(f"file://{checkpoint_dir}/")
        for path in materialize(column(spark, ["a"]), "work").inputFiles()
    )


def test_loops_and_scopes_clean_up_scratch_tables(spark):
    def count_scratch_tables():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("freed-*")))

    working_table = WorkingTable("freed")
    df = spark.range(2)
    for _ in range(3):
        with scratch_scope():
            df = working_table.replace(
                materialize(df.selectExpr("id + 1 AS id"), "freed")
            )
            assert count_scratch_tables() == 2
        assert count_scratch_tables() == 1
    assert_rows_equal(df, [(3,), (4,)])
    working_table.close()
    assert count_scratch_tables() == 0


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_shared_storage_on_cluster(
    spark, tmp_path, monkeypatch, master
):
    monkeypatch.setitem(vars(spark), "conf", {"spark.sql.warehouse.dir": str(tmp_path)})
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert create_scratch_folder(spark, "work").startswith(f"file:{tmp_path}/")
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "work")
