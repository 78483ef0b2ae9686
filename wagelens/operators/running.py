"""Running sums and maxima within groups of any size.

A plain window sorts a whole group in one task. Here the rows are first range-partitioned into roughly equal parts,
at boundaries that Spark samples from the sort keys, so a large group spans many partitions. The window covers one
group's rows in one partition, and its result is combined with the aggregate of the group's preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.joins import join_lookup
from wagelens.sources.scratch import materialize

type Order = Sequence[Column | str]


def add_running_sum(
    df: DataFrame, name: str, value: Column, by: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name`` with the group's running sum of ``value``, including the current row. Nulls are ignored."""
    return _add_running_aggregate(
        df, name, F.sum, lambda a, b: F.coalesce(a + b, a, b), value, by, order
    )


def add_running_max(
    df: DataFrame, name: str, value: Column, by: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name`` with the group's running maximum of ``value``, including the current row. Nulls are ignored."""
    return _add_running_aggregate(df, name, F.max, F.greatest, value, by, order)


def _add_running_aggregate(
    df: DataFrame,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    by: Sequence[str],
    order: Order,
) -> DataFrame:
    partition_col = f"{name}_range"
    carry_col = f"{name}_carried"
    # Materialize the partitions, because recomputing the same plan would sample different range boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy(*by, partition_col).agg(
        aggregate(value).alias(carry_col)
    )
    # Only a group that continues from the previous partition has a carry-over, so this has at most one row per partition.
    carry_df = totals_df.withColumn(
        carry_col, aggregate(F.col(carry_col)).over(preceding_window)
    ).filter(F.isnotnull(carry_col))
    running_window = (
        Window.partitionBy(*by, partition_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = join_lookup(
        partitioned_df.withColumn(name, aggregate(value).over(running_window)),
        F.broadcast(carry_df),
        [*by, partition_col],
    )
    return joined_df.withColumn(name, combine(F.col(name), F.col(carry_col))).drop(
        partition_col, carry_col
    )
