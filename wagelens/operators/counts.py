"""Counts, shares and rankings of categorical values.

Where an operator accepts ``weight``, it names the column holding the number of filings each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import month_key, month_start
from wagelens.functions.filings import count_cases, is_yes
from wagelens.functions.numbers import lenient_number, percent
from wagelens.functions.text import label, matching_names
from wagelens.layout import STATEMENT_COLUMNS
from wagelens.operators.columns import (
    as_timestamp,
    column_or_null,
    named,
    present_columns,
    union_all,
)
from wagelens.operators.joins import (
    fill_missing_keys,
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
    join_group_summary,
)
from wagelens.operators.ranking import most_frequent_first, rank_rows, top_k

OTHER_LABEL = "Other"


def monthly_cases(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    case_column: str = "case_number",
    decision_column: str = "decision_date",
    received_column: str = "received_date",
) -> DataFrame:
    """Count distinct cases per group and non-empty calendar ``month`` (``decision_month`` as a string).

    Rows are bucketed by decision date. Only groups with no decision dates fall back to the received date,
    and ``date_column`` records which was used. Both options are counted in one pass, and the choice is made
    on the monthly aggregates.
    """
    has_decision = column_or_null(df, decision_column).isNotNull()
    event_time = F.when(has_decision, as_timestamp(df, decision_column)).otherwise(
        as_timestamp(df, received_column)
    )
    return (
        df.groupBy(
            *by, has_decision.alias("decided"), month_start(event_time).alias("month")
        )
        .agg(count_cases(case_column).alias("case_count"))
        .withColumn("any_decided", F.max("decided").over(Window.partitionBy(*by)))
        .filter("decided = any_decided AND month IS NOT NULL")
        .select(
            *by,
            "month",
            month_key("month").alias("decision_month"),
            F.when(F.col("decided"), decision_column)
            .otherwise(received_column)
            .alias("date_column"),
            "case_count",
        )
    )


def _row_count(weight: str | None = None) -> Column:
    return (F.sum(weight) if weight else F.count("*")).alias("row_count")


def sum_row_counts(df: DataFrame) -> DataFrame:
    """Sum ``row_count``, grouping by all other columns."""
    return df.groupBy([named(name) for name in df.columns if name != "row_count"]).agg(
        _row_count("row_count")
    )


def count_column_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``row_count`` per column (``variable``) and ``value`` (exact string or null) in one pass.

    Downstream transforms, such as trimming or parsing, then run once per distinct value.
    """
    name_value_pairs = F.array(
        *(
            F.struct(F.lit(name), named(name).cast("string").alias("value"))
            for name in columns
        )
    )
    unpivoted = F.inline(
        name_value_pairs.cast("array<struct<variable string, value string>>")
    )
    return (
        df.select(*by, *filter(None, [weight]), unpivoted)
        .groupBy(*by, "variable", "value")
        .agg(_row_count(weight))
    )


def value_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    keep_null: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``row_count`` for each ``value`` of a column, comparing values as exact strings."""
    value = named(column).cast("string")
    filtered_df = df if keep_null else df.filter(value.isNotNull())
    return filtered_df.groupBy(*by, value.alias("value")).agg(_row_count(weight))


def label_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``row_count`` for each ``label``, the column's trimmed, non-blank string value."""
    labels_df = select_non_null_keys(
        df, *by, *filter(None, [weight]), label=label(named(column).cast("string"))
    )
    return labels_df.groupBy(*by, "label").agg(_row_count(weight))


def _aggregate_totals(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*by).agg(
        F.count("*").alias("label_count"), F.sum("row_count").alias("total_rows")
    )


def add_share_and_rank(
    counts_df: DataFrame,
    by: Sequence[str] = (),
    key: str = "value",
    decimals: int | None = 2,
) -> DataFrame:
    """Add the within-group ``pct`` and ``rank`` to pre-aggregated counts. Null counts are dropped."""
    counts_df = counts_df.dropna(subset="row_count")
    ranked_df = rank_rows(
        join_group_summary(counts_df, _aggregate_totals(counts_df, by), by),
        most_frequent_first("row_count", key),
        by,
    )
    share = F.coalesce(percent("row_count", "total_rows", decimals), F.lit(0.0))
    return ranked_df.select(*counts_df.columns, share.alias("pct"), "rank")


def _top_n_with_totals(counts_df: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    """Return each group's ``n`` most frequent labels, plus a totals row with a null rank."""
    return union_all(
        [
            top_k(counts_df, n, most_frequent_first("row_count", "label"), by),
            _aggregate_totals(counts_df, by),
        ]
    )


def top_n_with_other(
    df: DataFrame,
    column: str,
    top_n: int | None = 20,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent labels, rolling up the rest into a final ``Other`` row flagged by ``is_other``.

    The ``Other`` count is the total minus the top labels, so the long tail is never ranked. If ``top_n`` is
    None or <= 0, all labels are ranked.
    """
    counts_df = label_counts(df, column, by, weight)
    if top_n is None or top_n <= 0:
        ranked_df = add_share_and_rank(counts_df, by, "label", decimals=1).withColumn(
            "is_other", F.lit(False)
        )
    else:
        group_window = Window.partitionBy(*by)
        other_count = F.col("total_rows") - F.sum("row_count").over(group_window)
        ranked_df = (
            _top_n_with_totals(counts_df, top_n, by)
            .select(
                *by,
                F.coalesce("rank", F.lit(top_n + 1)).alias("rank"),
                F.coalesce("label", F.lit(OTHER_LABEL)).alias("label"),
                F.isnull("rank").alias("is_other"),
                F.coalesce("row_count", other_count).alias("row_count"),
                F.max("total_rows").over(group_window).alias("total_rows"),
            )
            .filter("row_count > 0")
            .withColumn("pct", percent("row_count", "total_rows", 1))
        )
    return ranked_df.select(
        *by, F.col("rank").cast("int"), "label", "is_other", "row_count", "pct"
    )


def top_n_concentration(
    df: DataFrame,
    column: str,
    n: int = 40,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's ``label_count``, ``total_rows``, and the ``top_rows`` and ``top_pct`` of its top n labels.

    If ``n`` is <= 0, all labels are included.
    """
    return (
        _top_n_with_totals(label_counts(df, column, by, weight), n, by)
        .groupBy(*by)
        .agg(
            F.max("label_count").alias("label_count"),
            F.max("total_rows").alias("total_rows"),
            F.sum("row_count").alias("top_rows"),
        )
        .withColumn("top_pct", percent("top_rows", "total_rows"))
    )


def nonzero_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with a positive numeric value in each column, and rank the columns by share of all rows.

    Missing columns are skipped.
    """
    existing_columns = present_columns(df, columns)
    return nonzero_share_from_counts(
        count_column_values(df, existing_columns), existing_columns
    )


def nonzero_share_from_counts(
    counts_df: DataFrame, columns: Sequence[str], **groups: Sequence[str]
) -> DataFrame:
    """Compute ``nonzero_share`` from the output of ``count_column_values``.

    ``groups`` maps additional grouping columns to the values to report.
    """
    nonzero_count = F.when(lenient_number("value") > 0, F.col("row_count"))
    aggregated_df = (
        counts_df.filter(F.col("variable").isin(list(columns)))
        .groupBy(*groups, F.upper("variable").alias("variable"))
        .agg(
            F.sum(nonzero_count).alias("nonzero_count"),
            F.sum("row_count").alias("total_rows"),
        )
    )
    rank_window = Window.partitionBy(*groups).orderBy(
        *most_frequent_first("pct_nonzero", "variable")
    )
    return (
        fill_missing_keys(
            aggregated_df, **groups, variable=[name.upper() for name in columns]
        )
        .fillna(0)
        .withColumn("pct_nonzero", percent("nonzero_count", "total_rows", 1))
        .withColumn("rank", F.row_number().over(rank_window))
    )


def find_flagged_employers(
    df: DataFrame, statements: Sequence[str] = STATEMENT_COLUMNS
) -> DataFrame:
    """For each statement (``flag``), return the distinct raw names of employers that answered ``Yes``."""
    flags = matching_names((statement, is_yes(statement)) for statement in statements)
    return df.select(F.explode(flags).alias("flag"), "employer_name").distinct()


def compare_cohorts(
    counts_df: DataFrame, pairs: Sequence[tuple[str, str]], top_n: int = 40
) -> DataFrame:
    """Compare the count, share and rank of a cohort's top labels with its baseline, per pair and variable.

    ``counts_df`` is the output of ``label_counts`` grouped by ``cohort`` and ``variable``, and ``pairs`` holds
    (cohort, baseline) tuples. If ``top_n`` is <= 0, all labels are kept.
    """
    shares_df = add_share_and_rank(
        counts_df, ["cohort", "variable"], "label", decimals=None
    )

    def select_metrics(prefix: str) -> DataFrame:
        metric_exprs = (
            f"row_count AS {prefix}_rows",
            f"pct AS {prefix}_pct",
            f"rank AS {prefix}_rank",
        )
        return shares_df.selectExpr(
            f"cohort AS {prefix}", "variable", "label", *metric_exprs
        )

    baselines = matching_names(
        (baseline, F.col("cohort") == cohort) for cohort, baseline in pairs
    )
    top_labels_df = select_metrics("cohort").filter(
        (F.col("cohort_rank") <= top_n) | F.lit(top_n <= 0)
    )
    paired_df = top_labels_df.select(
        "cohort", F.explode(baselines).alias("baseline"), *top_labels_df.columns[1:]
    )
    return join_lookup(
        paired_df,
        hint_shuffle_join(select_metrics("baseline")),
        ["baseline", "variable", "label"],
        "inner",
    )
