"""Top-k lists, ranks and running totals that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.running import add_running_sum


def rank_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` to every row within its group. Scales to groups of any size."""
    return add_running_sum(df, "rank", F.lit(1), by, order)


def top_k(
    df: DataFrame, k: int | None, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``. A ``k`` of None, 0 or less keeps all rows.

    For a small ``k``, Spark limits a hot group before the shuffle. A larger ``k`` uses a distributed sort.
    """
    if k is None or k <= 0:
        return rank_rows(df, order, by)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_rows(df, order, by).filter(F.col("rank") <= k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_key: Column | None,
    weight: Column,
    only_slices: Column | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the weight of the group.

    A window over the group would sort it in one task. Instead, the group is split by ``slice_key``, a coarse
    key that must be non-decreasing along ``order``. Each slice is sorted independently, and only the slice
    totals, one row each, are combined to compute every slice's starting offset.

    ``only_slices`` is a predicate on ``slice_start``, ``slice_weight`` and ``total``. Rows of slices that fail it
    still count toward the totals, but are neither sorted nor returned. If the number of groups grows with the data,
    apply ``hint_shuffle_join`` to the input. If it is bounded, set ``few_groups`` to broadcast the slices instead.

    Groups that are known to be small need no ``slice_key``. Each is then sorted in full, with at most one
    shuffle and no join, and every row is treated as its own slice.
    """
    if slice_key is None:
        running_window = (
            Window.partitionBy(*by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        total = F.sum(weight).over(
            running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        start = F.sum(weight).over(running_window) - weight
        totals_df = df.withColumns(
            {"total": total, "slice_start": start, "slice_weight": weight}
        )
        filtered_df = (
            totals_df if only_slices is None else totals_df.filter(only_slices)
        )
        return filtered_df.withColumnRenamed("slice_start", "before").drop(
            "slice_weight"
        )
    sliced_df = df.withColumn("slice", slice_key)
    join_key = F.struct(*by, "slice").alias("address")
    slice_window = Window.partitionBy(*by).orderBy("slice")
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*by, "slice")
        .agg(F.sum(weight).alias("slice_weight"))
        .select(
            join_key,
            "slice_weight",
            (F.sum("slice_weight").over(slice_window) - F.col("slice_weight")).alias(
                "slice_start"
            ),
            F.sum("slice_weight").over(group_window).alias("total"),
        )
    )
    if only_slices is not None:
        offsets_df = offsets_df.filter(only_slices)
    running_window = (
        Window.partitionBy("address")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.select("*", join_key)
        .join(F.broadcast(offsets_df) if few_groups else offsets_df, "address")
        .withColumn(
            "before", F.col("slice_start") + F.sum(weight).over(running_window) - weight
        )
        .drop("address", "slice", "slice_start", "slice_weight")
    )


def most_frequent_first(count_column: str, label_column: str) -> list[Column]:
    """Return the standard ranking order: count descending, then label in code point order with nulls last."""
    return [F.desc(count_column), F.asc_nulls_last(label_column)]


def order_results(
    df: DataFrame,
    keys: Sequence[str],
    custom_orders: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Sort a table for display by ``keys``: ascending, or in the value order given for a key in ``custom_orders``."""
    value_orders = custom_orders or {}
    order = [
        (
            F.array_position(F.lit(list(value_orders[key])), F.col(key))
            if key in value_orders
            else F.col(key)
        )
        for key in keys
    ]
    return df.orderBy(*order) if order else df


def preview(
    df: DataFrame, num_rows: int = 5, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first rows of a table. Pass ``order`` for a deterministic result."""
    return (df.orderBy(*order) if order else df).limit(num_rows)
