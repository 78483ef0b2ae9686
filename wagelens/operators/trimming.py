"""Iterative removal of IQR outliers, repeated until a group has none left."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.columns import union_all
from wagelens.operators.joins import broadcast_by_row_count, join_lookup
from wagelens.operators.quantiles import (
    QUARTILES,
    iqr_fences,
    interpolate_quantile,
    place_values,
    compute_value_weights,
)
from wagelens.sources.scratch import WorkingTable, materialize, scratch_scope


@scratch_scope()
def trim_outliers(df: DataFrame, column: str, group: str) -> DataFrame:
    """Return per group the number of ``rounds`` that removed outliers, ``n_start``, ``n_kept`` and the remaining range.

    The values are counted and sorted once, and no group is collected in one task. The retained values always occupy
    contiguous positions, so an iteration only updates ``start`` and ``n_kept`` for groups that have not converged.
    """
    positions_df = materialize(
        place_values(compute_value_weights(df, column, [group]), [group]),
        "trimming-positions",
    )
    initial_df = positions_df.selectExpr(
        "*", "0 AS rounds", "0L AS start", "total AS n_start", "total AS n_kept"
    )
    state_table = WorkingTable("trimming-state")
    state_df = state_table.replace(_trim_range_to_fences(initial_df, group))
    while active_count := state_df.filter("shrunk").count():
        ranges_df = state_df.filter("shrunk").select(
            group, "rounds", "start", "n_start", "n_kept"
        )
        active_df = join_lookup(
            positions_df,
            broadcast_by_row_count(ranges_df, active_count),
            [group],
            "inner",
        )
        state_df = state_table.replace(
            union_all(
                [state_df.filter("NOT shrunk"), _trim_range_to_fences(active_df, group)]
            )
        )
    return state_df.select(
        group, "rounds", "n_start", "n_kept", "minimum", "median", "maximum"
    )


def _trim_range_to_fences(positions_df: DataFrame, group: str) -> DataFrame:
    """Return each group's range after removing the values outside the IQR fences of its current range."""
    rebased_df = positions_df.withColumns(
        {"before": F.col("before") - F.col("start"), "total": F.col("n_kept")}
    )
    in_range_df = rebased_df.filter("before >= 0 AND before < total")
    quartiles_df = in_range_df.groupBy(group).agg(
        *(
            interpolate_quantile(percentile).alias(name)
            for name, percentile in QUARTILES.items()
        )
    )
    has_shrunk = F.sum("weight") < F.max("total")
    return (
        join_lookup(in_range_df, quartiles_df, [group])
        .filter(F.col("value").between(*iqr_fences()))
        .groupBy(group, "n_start", "median")
        .agg(
            has_shrunk.alias("shrunk"),
            (F.max("rounds") + has_shrunk.cast("int")).alias("rounds"),
            F.min(F.col("start") + F.col("before")).alias("start"),
            F.sum("weight").alias("n_kept"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
