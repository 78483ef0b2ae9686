"""Distribution drift between consecutive releases."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import label, matching_names
from wagelens.layout import STATE_COLUMNS, WAGE_COLUMN
from wagelens.operators.columns import union_all
from wagelens.operators.counts import count_column_values
from wagelens.operators.joins import fill_missing_keys, join_lookup
from wagelens.operators.quantiles import place_values
from wagelens.sources.scratch import materialize

DRIFT_COLUMNS = (
    "case_status",
    "visa_class",
    "soc_title",
    "employer_name",
    *STATE_COLUMNS,
)

_COMPARISON_KEYS = ["release", "variable"]


def compute_release_drift(
    releases: Mapping[str, DataFrame], columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure drift between consecutive cleaned releases for the given categorical columns and ``wage``.

    ``old_missing`` and ``new_missing`` are the null rates. ``distance`` ranges from 0 to 1: the total variation
    distance for categorical values (trimmed and upper-cased), and the Kolmogorov-Smirnov statistic for wages.
    It is null if either release has no values. Each release is scanned once.
    """
    counts_df = materialize(
        _count_old_and_new_values(releases, columns), "drift-counts"
    )
    totals_df = counts_df.groupBy(*_COMPARISON_KEYS).agg(
        *_count_and_null_rate("old"), *_count_and_null_rate("new")
    )
    # The totals are safe to broadcast: one row per release and variable.
    joined_df = join_lookup(
        counts_df.dropna(subset="value"), F.broadcast(totals_df), _COMPARISON_KEYS
    )
    share_diffs_df = joined_df.selectExpr(
        *_COMPARISON_KEYS,
        "value",
        "try_divide(new, new_rows) - try_divide(old, old_rows) AS weight",
    )
    label_drift_df = (
        share_diffs_df.filter("variable != 'wage'")
        .groupBy(*_COMPARISON_KEYS)
        .agg(F.expr("sum(abs(weight)) / 2 AS distance"))
    )
    wage_diffs_df = share_diffs_df.filter("variable = 'wage'").withColumn(
        "value", F.col("value").try_cast("double")
    )
    wage_drift_df = (
        place_values(wage_diffs_df, _COMPARISON_KEYS)
        .groupBy(*_COMPARISON_KEYS)
        .agg(F.expr("max(abs(before + weight))"))
    )
    drift_df = totals_df.drop("old_rows", "new_rows").join(
        label_drift_df.union(wage_drift_df), _COMPARISON_KEYS, "left"
    )
    return fill_missing_keys(
        drift_df, release=list(releases)[1:], variable=[*columns, "wage"]
    )


def _count_and_null_rate(count_column: str) -> tuple[Column, Column]:
    null_count = F.sum(F.when(F.isnull("value"), F.col(count_column)).otherwise(0))
    return (F.sum(count_column) - null_count).alias(
        f"{count_column}_rows"
    ), F.try_divide(null_count, F.sum(count_column)).alias(f"{count_column}_missing")


def _count_old_and_new_values(
    releases: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count rows per ``release``, ``variable`` and ``value`` in that release (``new``) and the previous one (``old``)."""
    combined_df = union_all(
        release.select(
            F.lit(name).alias("source"), *columns, F.col(WAGE_COLUMN).alias("wage")
        )
        for name, release in releases.items()
    )
    comparison_releases = matching_names(
        (new, F.col("source").isin(old, new)) for old, new in pairwise(releases)
    )
    return (
        count_column_values(combined_df, [*columns, "wage"], ["source"])
        .withColumn("release", F.explode(comparison_releases))
        .groupBy(*_COMPARISON_KEYS, label("value", "upper").alias("value"))
        .agg(
            F.expr("sum(if(source = release, 0, row_count)) AS old"),
            F.expr("sum(if(source = release, row_count, 0)) AS new"),
        )
    )
