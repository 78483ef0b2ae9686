"""Worker placement metrics by state and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import month_key, month_start, month_range
from wagelens.functions.numbers import lenient_int, percent
from wagelens.functions.text import label
from wagelens.operators.cases import with_status
from wagelens.operators.joins import select_non_null_keys, join_lookup


def state_flows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count filings from each employer state to each worksite state, with percent of origin total and net flow."""
    origin_keys = [*by, "from_state"]
    flows_df = (
        select_non_null_keys(
            df,
            *by,
            from_state=label("employer_state", "upper"),
            to_state=label("worksite_state", "upper"),
        )
        .groupBy(*origin_keys, "to_state")
        .agg(F.count("*").alias("row_count"))
    )
    origin_totals_df = flows_df.groupBy(*origin_keys).agg(
        F.sum("row_count").alias("origin_rows")
    )
    reverse_flows_df = flows_df.selectExpr(
        *by,
        "to_state AS from_state",
        "from_state AS to_state",
        "row_count AS rows_back",
    )
    return join_lookup(
        join_lookup(flows_df, origin_totals_df, origin_keys),
        reverse_flows_df,
        [*origin_keys, "to_state"],
    ).select(
        *flows_df.columns,
        percent("row_count", "origin_rows").alias("pct_of_origin"),
        F.expr("row_count - coalesce(rows_back, 0)").alias("net_rows"),
    )


def active_positions(df: DataFrame) -> DataFrame:
    """Count active certified periods, active positions and expiring positions per worksite state and month.

    To avoid exploding each period into one row per month, it emits a positive delta in its first month and a
    negative delta after its last. A running sum of the deltas per state gives the active counts.
    """
    certified_df = with_status(df).filter(
        "status = 'CERTIFIED' AND begin_date <= end_date"
    )
    periods_df = (
        select_non_null_keys(
            certified_df,
            "case_number",
            "begin_date",
            "end_date",
            state=label("worksite_state", "upper"),
            positions=lenient_int("total_worker_positions"),
        )
        .filter("positions > 0")
        .distinct()
        .withColumns(
            {"first": month_start("begin_date"), "last": month_start("end_date")}
        )
    )
    deltas_df = periods_df.selectExpr(
        "state",
        """stack(3,
            first, 1, positions, 0L,
            last, 0, 0L, positions,
            add_months(last, 1), -1, -positions, 0L
        ) AS (month, periods, positions, expiring)""",
    )
    month_window = Window.partitionBy("state").orderBy("month")
    return (
        deltas_df.groupBy("state", "month")
        .agg(
            *(F.sum(name).alias(name) for name in ("periods", "positions", "expiring"))
        )
        .withColumns(
            {
                "active_periods": F.sum("periods").over(month_window),
                "active_positions": F.sum("positions").over(month_window),
                "next_month": F.lead("month").over(month_window),
            }
        )
        .filter("active_periods > 0")
        .withColumn("month", F.explode(month_range("month", "next_month")))
        .select(
            "state",
            month_key("month").alias("month"),
            "active_periods",
            "active_positions",
            F.col("expiring").alias("expiring_positions"),
        )
    )
