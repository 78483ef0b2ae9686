"""Per-employer metrics over time. The employer key is the trimmed, case-sensitive employer name.

Window functions here run on rows already aggregated by employer and period, so even for the largest employer
the window partition size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import fiscal_year, month_key, month_range
from wagelens.functions.filings import count_cases, is_yes
from wagelens.functions.text import label, normalize_text
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.cohorts import DATA, DATA_TRANSFER, in_cohort
from wagelens.operators.counts import monthly_cases
from wagelens.operators.joins import (
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.operators.quantiles import compute_quantiles
from wagelens.operators.ranking import most_frequent_first, top_k
from wagelens.operators.roles import explode_roles
from wagelens.settings import ANALYTICS_ROLES, Role
from wagelens.sources.scratch import materialize

WAVE_GAP_DAYS = 14


def with_employer_key(df: DataFrame) -> DataFrame:
    """Add the ``employer`` key column and drop filings without an employer name."""
    return select_non_null_keys(df, "*", employer=label("employer_name"))


def compute_year_over_year(df: DataFrame) -> DataFrame:
    """Count cases per employer and fiscal year of decision, and compare each count with the previous year's."""
    decided_df = with_employer_key(df.dropna(subset=["case_number", "decision_date"]))
    previous_year_window = (
        Window.partitionBy("employer").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return (
        decided_df.groupBy(
            "employer", fiscal_year("decision_date").alias("fiscal_year")
        )
        .agg(count_cases().alias("case_count"))
        .withColumn(
            "previous_cases",
            F.coalesce(F.sum("case_count").over(previous_year_window), F.lit(0)),
        )
        .withColumn("growth_ratio", F.try_divide("case_count", "previous_cases"))
    )


def compute_monthly_trend(df: DataFrame) -> DataFrame:
    """Return zero-filled monthly case counts per employer, with a rolling 3-month sum and a running total."""
    month_window = Window.partitionBy("employer").orderBy("month")
    counts_df = monthly_cases(with_employer_key(df), ["employer"]).withColumn(
        "next_month", F.lead("month").over(month_window)
    )
    filled_df = counts_df.select(
        "employer",
        "date_column",
        "case_count",
        F.posexplode(month_range("month", "next_month")).alias("months_since", "month"),
    ).withColumn("case_count", F.expr("if(months_since = 0, case_count, 0)"))
    return filled_df.select(
        "employer",
        month_key("month").alias("month"),
        "date_column",
        "case_count",
        F.sum("case_count")
        .over(month_window.rowsBetween(-2, 0))
        .alias("last_three_months"),
        F.sum("case_count").over(month_window).alias("running_total"),
    )


def compute_track_record(tagged_df: DataFrame) -> DataFrame:
    """Return each employer's case counts by category, median wage for data jobs and latest decision date.

    Rows are first aggregated to one per case, so a single deduplication replaces five distinct counts.
    """
    filings_df = with_employer_key(tagged_df)
    status = normalize_text("case_status", "upper")
    categories = {
        "data_cases": in_cohort(DATA),
        "data_transfer_cases": in_cohort(DATA_TRANSFER),
        "denied_cases": status == "DENIED",
        "withdrawn_cases": status.contains("WITHDRAWN"),
    }
    case_exprs = categories | {
        "last_decision": F.col("decision_date"),
        "dependent": is_yes("h_1b_dependent"),
    }
    cases_df = filings_df.groupBy("employer", "case_number").agg(
        *(F.max(expr).alias(name) for name, expr in case_exprs.items())
    )
    summary_df = cases_df.groupBy("employer").agg(
        F.count("case_number").alias("all_cases"),
        *(
            F.count(F.when(F.col(category), F.col("case_number"))).alias(category)
            for category in categories
        ),
        F.max("last_decision").alias("last_decision"),
        F.max("dependent").alias("dependent"),
    )
    paid_data_jobs_df = filings_df.filter(in_cohort(DATA) & (F.col(WAGE_COLUMN) > 0))
    median_wage_df = compute_quantiles(
        hint_shuffle_join(paid_data_jobs_df),
        WAGE_COLUMN,
        {"median_data_wage": 50},
        ["employer"],
    )
    return summary_df.join(
        hint_shuffle_join(median_wage_df), "employer", "left"
    ).select(
        "employer",
        "all_cases",
        *categories,
        "median_data_wage",
        "last_decision",
        "dependent",
    )


def rank_top_sponsors(
    df: DataFrame, k: int = 10, roles: Sequence[Role] = ANALYTICS_ROLES
) -> DataFrame:
    """Return the top ``k`` employers by case count per role and worksite state, with their median offered wage."""
    sponsor_keys = ["role", "state", "employer"]
    filings_df = select_non_null_keys(
        explode_roles(df, roles),
        "role",
        WAGE_COLUMN,
        case_number=F.col("case_number"),
        state=label("worksite_state", "upper"),
        employer=label("employer_name"),
    )
    # Few filings match a role, so materializing them is cheaper than computing them twice.
    filings_df = materialize(filings_df, "role-filings")
    counts_df = filings_df.groupBy(*sponsor_keys).agg(count_cases().alias("case_count"))
    top_sponsors_df = top_k(
        counts_df, k, most_frequent_first("case_count", "employer"), ["role", "state"]
    )
    offers_df = join_lookup(
        filings_df.filter(F.col(WAGE_COLUMN) > 0),
        top_sponsors_df,
        sponsor_keys,
        "left_semi",
    )
    median_wage_df = compute_quantiles(
        offers_df, WAGE_COLUMN, {"median_wage": 50}, sponsor_keys
    )
    return top_sponsors_df.join(median_wage_df, sponsor_keys, "left").select(
        "role", "state", "rank", "employer", "case_count", "median_wage"
    )


def build_daily_intervals(df: DataFrame) -> DataFrame:
    """Aggregate filings to one interval per employer and day: ``first_received``, ``last_received``, ``row_count``."""
    return (
        with_employer_key(df.dropna(subset="received_date"))
        .groupBy("employer", F.to_date("received_date").alias("day"))
        .agg(
            F.min("received_date").alias("first_received"),
            F.max("received_date").alias("last_received"),
            F.count("*").alias("row_count"),
        )
        .drop("day")
    )


def sessionize_intervals(
    intervals_df: DataFrame, gap_days: int = WAVE_GAP_DAYS
) -> DataFrame:
    """Merge each employer's intervals that overlap or are at most ``gap_days`` apart into sessions (waves).

    The output has the same interval columns as the input, so it can be sessionized again.
    """
    if gap_days < 1:
        raise ValueError("the gap between waves must be at least a day")
    time_window = Window.partitionBy("employer").orderBy(
        "first_received", "last_received"
    )
    previous_max_end = F.max("last_received").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens",
            F.col("first_received")
            > previous_max_end + F.make_dt_interval(F.lit(gap_days)),
        )
        .withColumn("wave", F.count_if("opens").over(time_window))
        .groupBy("employer", "wave")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("wave")
    )


def transfer_workers(transfers_df: DataFrame) -> DataFrame:
    """Count cases and ``workers`` per employer and integer ``change_employer``.

    ``workers`` is null on 64-bit overflow.
    """
    cases_df = with_employer_key(transfers_df.dropna(subset="case_number"))
    counts_df = cases_df.groupBy("employer", "change_employer").agg(
        count_cases().alias("case_count")
    )
    return counts_df.withColumn(
        "workers", F.try_multiply("change_employer", "case_count")
    )
