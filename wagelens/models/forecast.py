"""Forecast monthly case counts per cohort and worksite state.

Each forecast is the series' recent level times a seasonal index. Most states have too few cases to estimate
their own seasonality, so each index is shrunk towards the pooled index of all series. Indices are estimated within
complete fiscal years, so that volume changes between one year's releases and the next are not mistaken for
seasonality. After aggregation, each series has at most one row per month.

Releases contain a few misdated cases and can end mid-month. The affected months are treated as missing, not zero:
they are excluded from the fit, and the exclusions are reported by ``month_coverage`` and in every forecast row.
"""

from bisect import bisect_left
from collections.abc import Mapping
from datetime import date
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import fiscal_year, month_key, month_start
from wagelens.functions.filings import count_cases
from wagelens.functions.text import label
from wagelens.operators.cohorts import explode_cohorts
from wagelens.operators.joins import select_non_null_keys, join_group_summary
from wagelens.sources.scratch import materialize

SERIES_KEY = ["cohort", "state"]

# Lookback window, in months, for estimating the level.
_RECENT_MONTHS = 6

# A release spans at least a quarter, and each month it covers has at least this share of a typical month's cases.
_MIN_RUN_MONTHS, _COVERED_SHARE = 3, 0.1

# The first or last month of a run is partial if its case count is below this share of every neighboring month's.
_COMPLETE_MONTH_MIN_SHARE = 0.5

# Cases per calendar month at which a series' own seasonal index and the pooled index have equal weight.
_SEASON_PRIOR_CASES = 300

# The z-score for a 90% prediction interval, and the relative error allowed on top of Poisson noise.
_NORMAL_90, _RELATIVE_ERROR = 1.645, 0.08


def monthly_history(tagged_df: DataFrame) -> DataFrame:
    """Count distinct cases per series and decision ``month``, and materialize the result for downstream steps."""
    state = label("worksite_state", "upper")
    month = month_start("decision_date")
    cohort_rows = explode_cohorts(
        select_non_null_keys(tagged_df, "*", state=state, month=month)
    )
    return materialize(
        cohort_rows.groupBy(*SERIES_KEY, "month").agg(count_cases().alias("cases")),
        "monthly-history",
    )


def _classify_months(totals: Mapping[date, int], as_of: date | None) -> dict[date, str]:
    """Classify each month as ``used``, ``stray``, ``partial`` or, if it is after ``as_of``, ``later``."""
    statuses = {
        month: "later" if as_of and month > as_of else "stray" for month in totals
    }
    eligible_months = sorted(
        month for month, status in statuses.items() if status != "later"
    )
    counts = sorted(map(totals.get, eligible_months))
    # The case-weighted median is robust to many months that contain only a misdated case.
    weighted_median = (
        counts[bisect_left(list(accumulate(counts)), sum(counts) / 2)] if counts else 0
    )
    covered_months = [
        month
        for month in eligible_months
        if totals[month] >= max(_COVERED_SHARE * weighted_median, 1)
    ]
    consecutive_groups = groupby(
        enumerate(covered_months),
        lambda entry: 12 * entry[1].year + entry[1].month - entry[0],
    )
    runs = [[month for _, month in run] for _, run in consecutive_groups]
    for run in runs:
        if len(run) >= min(_MIN_RUN_MONTHS, max(map(len, runs))):
            statuses |= dict.fromkeys(run, "used")
            for boundary, neighbors in ((run[0], run[1:4]), (run[-1], run[-4:-1])):
                if boundary != as_of and totals[
                    boundary
                ] < _COMPLETE_MONTH_MIN_SHARE * min(
                    map(totals.get, neighbors), default=0
                ):
                    statuses[boundary] = "partial"
    return statuses


def _collect_month_totals(history: DataFrame) -> dict[date, int]:
    return dict(history.groupBy("month").agg(F.sum("cases")).collect())


def _get_usable_months(history: DataFrame, as_of: date | None) -> list[date]:
    return sorted(
        month
        for month, status in _classify_months(
            _collect_month_totals(history), as_of
        ).items()
        if status == "used"
    )


def month_coverage(history: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each ``month`` with its ``cases`` and ``status``: used, stray, partial, or later than ``as_of``."""
    totals = _collect_month_totals(history)
    rows = [
        (month, totals[month], status)
        for month, status in sorted(_classify_months(totals, as_of).items())
    ]
    return history.sparkSession.createDataFrame(
        rows, "month date, cases long, status string"
    )


def _build_calendar(
    history: DataFrame, usable_months: list[date], cutoff_month: Column, horizon: int
) -> DataFrame:
    """Build a row per series and training or forecast month, with ``cases`` and the months ``ahead`` of the cutoff."""
    training_months = F.lit(usable_months).cast("array<date>")
    forecast_months = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda offset: F.add_months(cutoff_month, offset),
    )
    excluded_cases = F.sum(
        F.when(F.array_contains(training_months, F.col("month")), 0).otherwise(
            F.col("cases")
        )
    )
    return (
        history.groupBy(*SERIES_KEY)
        .agg(excluded_cases.alias("cases_left_out"))
        .withColumn("month", F.explode(F.array_union(training_months, forecast_months)))
        .join(history, [*SERIES_KEY, "month"], "left")
        .fillna(0, "cases")
        .withColumn("ahead", F.months_between("month", cutoff_month).cast("int"))
    )


def _with_seasonal_index(calendar: DataFrame) -> DataFrame:
    """Add ``season``: the ratio of a calendar month's cases to the monthly average, over complete fiscal years."""
    training_cases = F.when(F.col("ahead") <= 0, F.col("cases"))
    year_window = Window.partitionBy(*SERIES_KEY, fiscal_year("month"))
    is_complete_year = F.count(training_cases).over(year_window) == 12
    monthly_stats = calendar.withColumns(
        {
            "of_year": F.month("month"),
            "observed": F.when(is_complete_year, F.col("cases")).otherwise(0),
            "average": F.when(
                is_complete_year, F.avg(training_cases).over(year_window)
            ).otherwise(0),
        }
    )
    pooled_index = monthly_stats.groupBy("of_year").agg(
        F.expr("(sum(observed) + 1) / (sum(average) + 1)").alias("common")
    )
    month_window = Window.partitionBy(*SERIES_KEY, "of_year")
    observed = (
        F.sum("observed").over(month_window) + F.col("common") * _SEASON_PRIOR_CASES
    )
    average = F.sum("average").over(month_window) + _SEASON_PRIOR_CASES
    return monthly_stats.join(pooled_index, "of_year").withColumn(
        "season", observed / average
    )


def _forecast_series(
    history: DataFrame, usable_months: list[date], as_of: date | None, horizon: int
) -> DataFrame:
    """Compute ``forecast`` from ``usable_months``. Later months of the history only supply the actual ``cases``."""

    def sum_recent(column: str, num_months: int = _RECENT_MONTHS) -> Column:
        return F.sum(
            F.when(F.col("month").isin(usable_months[-num_months:]), F.col(column))
        ).over(Window.partitionBy(*SERIES_KEY))

    cutoff_month = F.lit(as_of or max(usable_months, default=None)).cast("date")
    calendar = materialize(
        _with_seasonal_index(
            _build_calendar(history, usable_months, cutoff_month, horizon)
        ),
        "calendar",
    )
    # Rescale all levels by the median-to-mean ratio of the recent months, so one outlier month does not skew them.
    recent_df = calendar.filter(F.col("month").isin(usable_months[-_RECENT_MONTHS:]))
    monthly_totals = recent_df.groupBy("month", "common").agg(
        F.sum("cases").alias("cases")
    )
    level_adjustment = monthly_totals.selectExpr(
        "median(cases / common) * sum(common) / sum(cases) AS steadying"
    )
    level = F.col("steadying") * sum_recent("cases") / sum_recent("season")
    return (
        join_group_summary(calendar, level_adjustment, [])
        .withColumns(
            {"forecast": level * F.col("season"), "latest": sum_recent("cases", 1)}
        )
        .filter("ahead > 0")
    )


def _prediction_interval() -> tuple[Column, Column]:
    expected = F.col("forecast")
    margin = (
        F.sqrt(expected * (1 + 1 / _RECENT_MONTHS) + (expected * _RELATIVE_ERROR) ** 2)
        * _NORMAL_90
    )
    return F.greatest(F.floor(expected - margin), F.lit(0)), F.ceil(expected + margin)


def forecast_cases(
    history: DataFrame, horizon: int = 12, as_of: date | None = None
) -> DataFrame:
    """Return ``forecast_cases``, a 90% prediction interval and the ``season`` index per series and future month.

    ``as_of`` is the first day of the last training month and defaults to the last complete month. Every
    series gets a forecast, and ``cases_left_out`` counts its cases in the months excluded from training.
    """
    lower_bound, upper_bound = _prediction_interval()
    return _forecast_series(
        history, _get_usable_months(history, as_of), as_of, horizon
    ).select(
        *SERIES_KEY,
        month_key("month").alias("month"),
        F.col("ahead").alias("months_ahead"),
        F.col("forecast").alias("forecast_cases"),
        lower_bound.alias("low_cases"),
        upper_bound.alias("high_cases"),
        "season",
        "cases_left_out",
    )


def backtest(
    history: DataFrame, held_out: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast the last ``held_out`` months from the earlier ones and compare with a naive last-value baseline.

    Errors are reported per cohort as WAPE: the sum of absolute errors divided by the total actual cases.
    """
    usable_months = _get_usable_months(history, as_of)
    return (
        _forecast_series(history, usable_months[:-held_out], None, held_out)
        .filter(F.col("month").isin(usable_months))
        .groupBy("cohort")
        .agg(
            F.sum("cases").alias("true_cases"),
            F.expr("try_divide(sum(abs(forecast - cases)), sum(cases))").alias(
                "forecast_error"
            ),
            F.expr("try_divide(sum(abs(latest - cases)), sum(cases))").alias(
                "naive_error"
            ),
            F.avg(F.col("cases").between(*_prediction_interval()).cast("int")).alias(
                "share_in_range"
            ),
        )
    )
