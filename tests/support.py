"""Test helpers for comparing results with expected rows or DuckDB queries, and for injecting job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from wagelens.sources.files import Folder

SQL_TABLES = ("filings", "filings_next", "filings_prior", "saved_searches")


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def sorted_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SQL_TABLES:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(query, data_dir)
    assert actual_table.schema.names == expected_table.schema.names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert_rows_equal(actual_table, expected_table)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.filter(count_row_udf()), rows_read


@contextmanager
def counting_shuffled_rows(column: str) -> Iterator[list[int]]:
    """Record the row count of each shuffle that includes `column`, for all Parquet writes in the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def collect_shuffle_counts(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            collect_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            collect_shuffle_counts(node.plan())
        elif node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        for index in range(node.children().size()):
            collect_shuffle_counts(node.children().apply(index))

    def write_with_metrics(writer: DataFrameWriter, *args, **options) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        collect_shuffle_counts(plan)
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield counts


def snapshot_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every file under `directory`, recursively."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


@contextmanager
def stop_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure after the table's rows are written but before the commit, and assert that the job raises it."""
    original_publish = Folder.publish_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.address().endswith(f"/{table_name}/_commits"):
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", fail_on_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
