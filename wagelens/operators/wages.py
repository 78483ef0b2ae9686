"""Wage comparisons between occupations, states and employers. All operate on cleaned filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import fiscal_year
from wagelens.functions.numbers import percent
from wagelens.functions.text import label
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.columns import require_columns, union_all
from wagelens.operators.joins import (
    broadcast_by_row_count,
    cross_join_values,
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.operators.quantiles import (
    QUARTILES,
    place_values,
    compute_quantiles,
    compute_weighted_quantiles,
    compute_value_weights,
)
from wagelens.operators.ranking import top_k
from wagelens.operators.skew import build_hot_key_predicate
from wagelens.sources.scratch import materialize


def compute_group_medians(
    df: DataFrame,
    min_count: int = 50,
    *,
    group_column: str = "soc_title",
    wage_column: str = WAGE_COLUMN,
    weight: str | None = None,
) -> DataFrame:
    """Return ``n`` and ``median_annual`` for each trimmed, non-blank label that has at least ``min_count`` wages."""
    require_columns(df, [group_column, wage_column])
    wages_df = select_non_null_keys(
        df, wage_column, *filter(None, [weight]), **{group_column: label(group_column)}
    )
    medians_df = compute_quantiles(
        wages_df, wage_column, {"median_annual": 50}, [group_column], weight
    )
    return medians_df.filter(F.col("n") >= min_count)


def top_bottom_medians(
    medians_df: DataFrame,
    k: int = 10,
    by: Sequence[str] = (),
    *,
    group_column: str = "soc_title",
) -> DataFrame:
    """Return the top and bottom ``k`` rows of ``compute_group_medians``, labeled by ``side``. The two can overlap."""
    median = F.col("median_annual")
    sort_key = F.when(F.col("side") == "top", -median).otherwise(median)
    ranked_df = top_k(
        cross_join_values(medians_df, "side", ["top", "bottom"]),
        k,
        [sort_key, group_column],
        [*by, "side"],
    )
    return ranked_df.select(*by, "side", "rank", group_column, "n", "median_annual")


def wage_histogram(
    df: DataFrame, by: Sequence[str] = (), bin_width: int = 10_000, num_bins: int = 30
) -> DataFrame:
    """Count the wages in each bin [``wage_from``, ``wage_below``), with their percentage and cumulative percentage.

    Wages beyond the first ``num_bins`` bins fall into an overflow bin with no upper bound. Empty bins have no row.
    """
    bin_index = F.floor(F.least(F.col(WAGE_COLUMN) / bin_width, F.lit(num_bins))).alias(
        "band"
    )
    group_window = Window.partitionBy(*by)
    total, running_total = (
        F.sum("row_count").over(window)
        for window in (group_window, group_window.orderBy("band"))
    )
    counts_df = (
        df.dropna(subset=WAGE_COLUMN)
        .groupBy(*by, bin_index)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(
        *by,
        (F.col("band") * bin_width).alias("wage_from"),
        F.when(F.col("band") < num_bins, (F.col("band") + 1) * bin_width).alias(
            "wage_below"
        ),
        "row_count",
        percent("row_count", total).alias("pct"),
        percent(running_total, total).alias("cumulative_pct"),
    )


def wage_benchmarks(df: DataFrame, min_count: int = 50) -> DataFrame:
    """Return quartiles over a cube of occupation and worksite state, for groups with at least ``min_count`` wages."""
    wages_df = select_non_null_keys(
        df,
        WAGE_COLUMN,
        occupation=label("soc_title"),
        state=label("worksite_state", "upper"),
    )
    keys = ["occupation", "state"]
    level = F.col("level")
    levels_df = cross_join_values(
        compute_value_weights(wages_df, WAGE_COLUMN, keys),
        "level",
        ["occupation_state", "occupation", "state", "total"],
    )
    grouping_cols = (F.when(level.contains(key), F.col(key)).alias(key) for key in keys)
    weights = levels_df.groupBy(level, *grouping_cols, "value").agg(
        F.sum("weight").alias("weight")
    )
    return compute_weighted_quantiles(weights, QUARTILES, ["level", *keys]).filter(
        F.col("n") >= min_count
    )


def wage_percentile_ranks(df: DataFrame) -> DataFrame:
    """Return, for each positive offer, the percentage of offers that pay the same or less, in its occupation and overall.

    The percentile ranks are computed once per distinct wage and then joined back to the offers.
    """
    offers_df = select_non_null_keys(
        df,
        "case_number",
        F.col(WAGE_COLUMN).alias("wage"),
        occupation=label("soc_title"),
    ).filter("wage > 0")
    weights = hint_shuffle_join(
        compute_value_weights(offers_df, "wage", ["occupation"])
    )
    cumulative_pct = percent(F.col("before") + F.col("weight"), "total")
    occupation_ranks_df = place_values(weights, ["occupation"]).withColumn(
        "occupation_pct", cumulative_pct
    )
    overall_weights = weights.groupBy("value").agg(F.sum("weight").alias("weight"))
    overall_ranks_df = place_values(overall_weights).select(
        "value", cumulative_pct.alias("overall_pct")
    )
    ranks_df = join_lookup(
        occupation_ranks_df, hint_shuffle_join(overall_ranks_df), ["value"]
    ).withColumnRenamed("value", "wage")
    ranked_offers_df = join_lookup(
        offers_df, hint_shuffle_join(ranks_df), ["occupation", "wage"]
    )
    return ranked_offers_df.select(
        "case_number", "occupation", "wage", "occupation_pct", "overall_pct"
    )


def _median_wages_split_by_skew(
    offers_df: DataFrame, name: str, keys: Sequence[str], within: Sequence[str] = ()
) -> list[DataFrame]:
    """Return ``n`` and the median wage per key, or per group ``within`` a key, as two tables: ordinary keys and hot keys.

    Ordinary keys are shuffled once and stay partitioned by key, so a window over them needs no further shuffle.
    """
    is_hot = build_hot_key_predicate(offers_df, keys)
    by = [*keys, *within]
    return [
        compute_quantiles(
            offers_df.filter(~is_hot).repartition(*keys),
            WAGE_COLUMN,
            {name: 50},
            by,
            groups="ordinary",
        ),
        compute_quantiles(
            offers_df.filter(is_hot), WAGE_COLUMN, {name: 50}, by, groups="hot"
        ),
    ]


def compute_employer_pay_index(df: DataFrame) -> DataFrame:
    """Compute each employer's median ratio of its offers to the market median for the same occupation and state."""
    market_keys = ["occupation", "state"]
    offers_df = select_non_null_keys(
        df.filter(F.col(WAGE_COLUMN) > 0),
        WAGE_COLUMN,
        employer=label("employer_name"),
        occupation=label("soc_title"),
        state=label("worksite_state", "upper"),
    )
    offers_df = materialize(offers_df, "offers")
    market_medians_df = union_all(
        _median_wages_split_by_skew(offers_df, "going_rate", market_keys)
    ).drop("n")
    # Materialize a surrogate key for each market, so that its string labels stay out of the shuffle by employer.
    market_medians_df = materialize(
        market_medians_df.withColumn("market_id", F.monotonically_increasing_id()),
        "going-rates",
    )
    enriched_df = join_lookup(
        offers_df, broadcast_by_row_count(market_medians_df), market_keys
    ).withColumn("ratio", F.col(WAGE_COLUMN) / F.col("going_rate"))
    ratios_df = compute_value_weights(
        enriched_df, "ratio", ["employer", "market_id"], merge=False
    )
    is_hot = build_hot_key_predicate(offers_df, ["employer"])

    # For ordinary employers, the market count and the median share a single shuffle.
    employer_window = Window.partitionBy("employer")
    market_count = (
        F.max(F.dense_rank().over(employer_window.orderBy("market_id")))
        .over(employer_window)
        .cast("long")
    )
    ordinary_ratios_df = ratios_df.filter(~is_hot).withColumn(
        "market_count", market_count
    )
    ordinary_result_df = compute_weighted_quantiles(
        ordinary_ratios_df,
        {"pay_index": 50},
        ["employer", "market_count"],
        groups="ordinary",
    )

    hot_index_df = compute_quantiles(
        ratios_df.filter(is_hot), "value", {"pay_index": 50}, ["employer"], groups="hot"
    )
    hot_market_counts_df = (
        ratios_df.filter(is_hot)
        .groupBy("employer")
        .agg(F.count_distinct("market_id").alias("market_count"))
    )
    hot_result_df = hot_market_counts_df.join(
        hint_shuffle_join(hot_index_df), "employer"
    )
    return ordinary_result_df.unionByName(hot_result_df).select(
        "employer", "n", "market_count", "pay_index"
    )


def compute_wage_growth(df: DataFrame) -> DataFrame:
    """Compute the median positive wage and its year-over-year growth per occupation and fiscal year of decision.

    ``raw_ratio`` compares the two medians, so it also reflects changes in the employer mix. ``matched_ratio`` compares
    only the ``matched_pairs`` of employer and state present in both years: it is the geometric mean of the ratios
    of their own medians, weighted by their prior-year row counts.
    """
    year_keys = ["occupation", "fiscal_year"]
    employer_keys = ["employer", "state"]
    offers_df = select_non_null_keys(
        df.filter(F.col(WAGE_COLUMN) > 0),
        WAGE_COLUMN,
        occupation=label("soc_title", "upper"),
        fiscal_year=fiscal_year("decision_date"),
        employer=label("employer_name", "upper"),
        state=label("worksite_state", "upper"),
    )
    offers_df = materialize(offers_df, "yearly-offers")

    def prior_year_value(column: str, *keys: str) -> Column:
        return F.max(column).over(
            Window.partitionBy("occupation", *keys)
            .orderBy("fiscal_year")
            .rangeBetween(-1, -1)
        )

    overall_df = union_all(
        _median_wages_split_by_skew(offers_df, "median_wage", year_keys)
    )
    employer_median_dfs = _median_wages_split_by_skew(
        offers_df, "wage", ["occupation", *employer_keys], within=["fiscal_year"]
    )
    growth_cols = {
        "ratio": F.col("wage") / prior_year_value("wage", *employer_keys),
        "rows": prior_year_value("n", *employer_keys),
    }
    ratios_df = union_all(
        medians_df.withColumns(growth_cols) for medians_df in employer_median_dfs
    )
    matched_df = ratios_df.groupBy(*year_keys).agg(
        F.count("ratio").alias("matched_pairs"),
        F.expr("exp(sum(rows * ln(ratio)) / sum(rows))").alias("matched_ratio"),
    )
    raw_ratio = F.col("median_wage") / prior_year_value("median_wage")
    return overall_df.withColumn("raw_ratio", raw_ratio).join(
        hint_shuffle_join(matched_df), year_keys
    )
