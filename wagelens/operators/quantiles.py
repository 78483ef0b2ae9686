"""Exact quantiles, and the statistics built on them, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. These operators
pre-aggregate equal values before the shuffle, bucket each group into narrow value ranges (slices), and sort
only the slices that contain a requested position. Quantile p lies at zero-based position p * (n - 1) of
the n sorted values, and is interpolated linearly. Nulls are ignored; a group without values has no row.
Where an operator takes ``weight``, that column holds each row's frequency weight.

When a table is split with ``build_hot_key_predicate``, pass ``groups`` for each part to get the same results with
fewer shuffles. Ordinary groups are sorted without slicing, since nearly every value would get its own slice.
Hot groups are few, so their required slices are broadcast.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagelens.functions.numbers import format_thousands
from wagelens.operators.columns import as_number, named, require_columns
from wagelens.operators.joins import join_group_summary
from wagelens.operators.ranking import add_running_totals

QUARTILES = {"q1": 25, "median": 50, "q3": 75}

# The fences of a box plot lie this many interquartile ranges outside the box.
FENCE_FACTOR = 1.5

# A slice's width is about 0.1% of its values' magnitude. Wages up to ten million dollars fall into at most
# 17,000 slices and all doubles into 1.5 million, regardless of the row count.
_BUCKETS_PER_LOG_UNIT = 1024

type Groups = Literal["any", "ordinary", "hot"]


def compute_value_weights(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    *,
    merge: bool = True,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its row count or summed weights as ``weight``.

    With ``merge=False``, equal values are not aggregated and no shuffle occurs.
    """
    value = as_number(require_columns(df, [column]), column)
    non_null_df = df.filter(value.isNotNull())
    if not merge:
        return non_null_df.select(
            *by,
            value.alias("value"),
            (F.col(weight) if weight else F.lit(1)).alias("weight"),
        )
    total_weight = F.sum(weight) if weight else F.count("*")
    return non_null_df.groupBy(*by, value.alias("value")).agg(
        total_weight.alias("weight")
    )


def place_values(
    weights: DataFrame,
    by: Sequence[str] = (),
    only_slices: Column | None = None,
    *,
    groups: Groups = "any",
) -> DataFrame:
    """Add the count of smaller values (``before``) and of all values (``total``) to ``compute_value_weights`` output."""
    if groups == "ordinary":
        return add_running_totals(
            weights, by, ["value"], None, F.col("weight"), only_slices
        )
    slice_key = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    return add_running_totals(
        weights,
        by,
        ["value"],
        slice_key,
        F.col("weight"),
        only_slices,
        few_groups=groups == "hot",
    )


def interpolate_quantile(percentile: float, window: WindowSpec | None = None) -> Column:
    """Return an aggregate that computes the quantile from ``place_values`` output, optionally over a ``window``.

    Dividing by 100 last keeps integer positions exact.
    """

    def max_of(expression: str) -> Column:
        aggregate = F.max(F.expr(expression))
        return aggregate if window is None else aggregate.over(window)

    position = f"{percentile}D * (total - 1)"
    lower = max_of(f"if(before <= floor({position} / 100), value, NULL)")
    upper = max_of(f"if(before <= ceil({position} / 100), value, NULL)")
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * max_of(f"{position} % 100 / 100")
    )


def compute_weighted_quantiles(
    weights: DataFrame,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    groups: Groups = "any",
) -> DataFrame:
    """Like ``compute_quantiles``, for input that is pre-aggregated into ``value`` and ``weight``."""
    positions = (
        f"{percentile}D * (total - 1) / 100" for percentile in percentiles.values()
    )
    slice_filter = " OR ".join(
        f"{position} BETWEEN slice_start - 1 AND slice_start + slice_weight"
        for position in positions
    )
    positions_df = place_values(weights, by, F.expr(slice_filter), groups=groups)
    if groups == "ordinary":
        # The rows are already sorted. A window reuses that order and buffers one group, whereas groupBy would hold all.
        value_window = Window.partitionBy(*by).orderBy("value")
        group_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        quantile_cols = (
            interpolate_quantile(p, group_window).alias(name)
            for name, p in percentiles.items()
        )
        numbered_df = positions_df.select(
            *by,
            F.col("total").alias("n"),
            *quantile_cols,
            F.row_number().over(value_window).alias("row"),
        )
        return numbered_df.filter(F.col("row") == 1).drop("row")
    return (
        positions_df.groupBy(*by)
        .agg(
            F.max("total").alias("n"),
            *(interpolate_quantile(p).alias(name) for name, p in percentiles.items()),
        )
        .filter("n IS NOT NULL")
    )


def compute_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    *,
    groups: Groups = "any",
) -> DataFrame:
    """Return per group ``n`` and one column per entry of ``percentiles``, which maps names to values from 0 to 100."""
    weights = compute_value_weights(df, column, by, weight, merge=groups != "ordinary")
    return compute_weighted_quantiles(weights, percentiles, by, groups=groups)


def percentile_steps(step: float) -> list[int] | list[float]:
    """Return evenly spaced percentiles from 0 up to 100, for a step given as a fraction such as 0.1."""
    if not 0 < step <= 1:
        raise ValueError(
            f"the step between quantiles must be above 0 and at most 1, not {step}"
        )
    stride = 100 * Fraction(step).limit_denominator(1_000_000)
    number_type = int if stride.is_integer() else float
    return [number_type(stride * index) for index in range(100 // stride + 1)]


def build_quantile_table(
    df: DataFrame,
    column: str,
    step: float = 0.1,
    by: Sequence[str] = (),
    weight: str | None = None,
    formatted: bool = False,
) -> DataFrame:
    """Return one row per group and ``percentile``, with its ``value`` and, if ``formatted``, the string ``value_fmt``."""
    steps = {
        f"step_{index}": percentile
        for index, percentile in enumerate(percentile_steps(step))
    }
    quantile_map = F.map_from_arrays(F.lit(list(steps.values())), F.array(*steps))
    quantiles_df = compute_quantiles(df, column, steps, by, weight).select(
        *by, F.explode(quantile_map).alias("percentile", "value")
    )
    return (
        quantiles_df.withColumn("value_fmt", format_thousands("value"))
        if formatted
        else quantiles_df
    )


def _aggregate_with_quartiles(
    weights: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's quartiles to its weighted values and aggregate. The source is still scanned only once."""
    quartiles_df = compute_weighted_quantiles(weights, QUARTILES, by)
    return (
        join_group_summary(weights, quartiles_df, by)
        .groupBy(*by, "n", *QUARTILES)
        .agg(*aggregates)
    )


def describe(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return per group ``n``, ``mean``, sample ``stddev``, ``minimum``, the quartiles and ``maximum``."""
    # The median is within one standard deviation of the mean, so centering the sums on it avoids precision loss.
    offset = F.col("value") - F.col("median")
    frequency = F.col("weight")
    n = F.col("n")
    mean_offset = F.sum(frequency * offset) / n
    variance = F.try_divide(
        F.sum(frequency * offset * offset) - n * mean_offset * mean_offset, n - 1
    )
    return _aggregate_with_quartiles(
        compute_value_weights(df, column, by, weight),
        by,
        (F.col("median") + mean_offset).alias("mean"),
        F.sqrt(variance).alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ).select(*by, "n", "mean", "stddev", "minimum", *QUARTILES, "maximum")


def iqr_fences() -> tuple[Column, Column]:
    """Return the lower and upper box plot fences, computed from the columns ``q1`` and ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * FENCE_FACTOR
    return q1 - margin, q3 + margin


def compute_box_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute box plot statistics. A whisker ends at the furthest value within its fence, never inside the box."""
    value = F.col("value")
    low, high = iqr_fences()
    return _aggregate_with_quartiles(
        compute_value_weights(df, column, by, weight),
        by,
        F.least("q1", F.min(F.when(value >= low, value))).alias("whisker_low"),
        F.greatest("q3", F.max(F.when(value <= high, value))).alias("whisker_high"),
        F.sum(F.when(value.between(low, high), 0).otherwise(F.col("weight"))).alias(
            "outlier_count"
        ),
    )


def find_box_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), box: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose value lies outside their group's IQR fences, with ``side`` set to low or high.

    Passing the table's ``compute_box_stats`` result as ``box`` saves a scan.
    """
    value = as_number(df, column)
    low, high = iqr_fences()
    side = F.when(value < low, "low").when(value > high, "high").alias("side")
    box = (
        compute_quantiles(df, column, {"q1": 25, "q3": 75}, by) if box is None else box
    )
    return (
        join_group_summary(df, box.select(*by, "q1", "q3"), by)
        .select(*map(named, df.columns), side)
        .dropna(subset="side")
    )
