"""Skew-tolerant joins of per-group aggregates back to rows, even when one key holds a third of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast thresholds: a row limit for tables with a few short columns, and a byte limit for all others.
MAX_BROADCAST_ROWS = 300_000
MAX_BROADCAST_BYTES = 32 << 20


def hint_shuffle_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side of its next join is broadcast.

    Spark estimates table size from compressed file sizes, which can be 100 times too low for a
    table derived from a few columns of a release.
    """
    return side.hint("merge")


def broadcast_by_row_count(side: DataFrame, rows: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow table within ``MAX_BROADCAST_ROWS``, or a shuffle join otherwise.

    If ``rows`` is omitted, the table is counted eagerly. For a materialized table this is a cheap metadata read.
    """
    return (
        F.broadcast(side)
        if (side.count() if rows is None else rows) <= MAX_BROADCAST_ROWS
        else hint_shuffle_join(side)
    )


def broadcast_by_size(side: DataFrame) -> DataFrame:
    """Like ``broadcast_by_row_count``, but for rows of any width. Eagerly runs a job to measure their JSON size."""
    size_bytes = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (
        F.broadcast(side)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else hint_shuffle_join(side)
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, using null-safe equality.

    Only the lookup table can be broadcast, never ``rows``. In a shuffle join, adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if the join reads both shuffles directly. A plain join
    to an aggregate on the same key does not, because it reuses the aggregate's partitioning. The null-safe
    keys force a separate shuffle on each side.
    """
    key_aliases = {key: f"{key}_looked_up" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's summary columns to its rows. If ``by`` is empty, the summary must be a single row."""
    if by:
        return join_lookup(rows, summary_df, by)
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return rows.select("*", F.inline(F.array(summary_struct)))


def cross_join_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Repeat every row once per distinct value in a short list, storing the value in ``column``."""
    return df.withColumn(column, F.explode(F.lit(list(dict.fromkeys(values)))))


def fill_missing_keys(df: DataFrame, **keys: Sequence[object]) -> DataFrame:
    """Return rows for every combination of the given key values, with nulls for combinations missing from ``df``."""
    expected_keys_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    for column, values in keys.items():
        expected_keys_df = cross_join_values(expected_keys_df, column, values)
    return expected_keys_df.join(df, list(keys), "left")


def select_non_null_keys(
    df: DataFrame, *columns: Column | str, **keys: Column
) -> DataFrame:
    """Select the computed ``keys`` and other ``columns``, dropping rows where any key is null.

    The keys are projected through a single-row generator so that the null filter does not evaluate them again.
    """
    key_columns = F.inline(
        F.array(F.struct(*(key.alias(name) for name, key in keys.items())))
    )
    return df.select(key_columns, *columns).filter(reduce(and_, map(F.isnotnull, keys)))
