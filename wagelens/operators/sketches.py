"""Approximate aggregations based on fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.dates import month_key, month_start
from wagelens.functions.text import label
from wagelens.operators.joins import select_non_null_keys

# 2^15 HyperLogLog registers give a standard error of 0.6%, so a 5% error is over eight standard errors.
_HLL_LOG_REGISTERS = 15

# The rank error of an approximate quantile is at most about 0.1% of the group's rows.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch with this many counters has a count error below 0.04% of the rows.
_FREQUENT_ITEM_COUNTERS = 10_000


def _distinct_sketch(text: Column) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(text.isNotNull(), F.xxhash64(text)), _HLL_LOG_REGISTERS
    )


def sketch_cases(df: DataFrame) -> DataFrame:
    """Return the row count and sketches of distinct cases and employers per decision month and worksite state."""
    return (
        select_non_null_keys(
            df,
            "case_number",
            label("employer_name").alias("employer"),
            month=month_start("decision_date"),
            state=label("worksite_state", "upper"),
        )
        .groupBy("month", "state")
        .agg(
            F.count("*").alias("row_count"),
            _distinct_sketch(F.col("case_number")).alias("cases"),
            _distinct_sketch(F.col("employer")).alias("employers"),
        )
    )


def estimate_cases(sketches_df: DataFrame) -> DataFrame:
    """Merge ``sketch_cases`` output from any number of releases and estimate distinct counts over a month/state cube."""
    level = F.get(
        F.lit(["month_state", "month", "state", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches_df.withColumn("decision_month", month_key("month"))
        .cube("decision_month", "state")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("case_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("employers")).alias(
                "employer_estimate"
            ),
        )
        .select(
            "level",
            "decision_month",
            "state",
            "row_count",
            "case_estimate",
            "employer_estimate",
        )
    )


def approx_quantile_table(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int] = range(10, 100, 10),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact value count ``n`` and the approximate quantile per group and ``percentile``."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.dropna(subset=column)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(*by, F.explode("estimates").alias("percentile", "value"), "n")
        .select(*by, "percentile", "n", "value")
    )


def approx_frequent_items(
    df: DataFrame, column: str, min_share: float = 0.004, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of their group's rows. Only sketches are shuffled."""
    if min_share < 10 / _FREQUENT_ITEM_COUNTERS:
        raise ValueError(
            f"shares below {10 / _FREQUENT_ITEM_COUNTERS} are too close to the sketch's error"
        )
    top_items = F.call_function(
        "approx_top_k",
        column,
        F.lit(int(1 / min_share) * 2),
        F.lit(_FREQUENT_ITEM_COUNTERS),
    )
    return (
        df.dropna(subset=column)
        .groupBy(*by)
        .agg(top_items.alias("leaders"), F.count("*").alias("total_rows"))
        .select(*by, F.inline("leaders").alias(column, "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= F.col("total_rows") * min_share)
    )
