"""Case lifecycle analysis: release diffs, status history, processing times and refilings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import month_key, month_start
from wagelens.functions.numbers import percent
from wagelens.functions.text import label
from wagelens.operators.columns import named, union_all
from wagelens.operators.joins import (
    broadcast_by_row_count,
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.operators.quantiles import (
    interpolate_quantile,
    place_values,
    compute_value_weights,
)
from wagelens.operators.ranking import top_k
from wagelens.operators.skew import build_hot_key_predicate
from wagelens.sources.scratch import materialize


def with_status(df: DataFrame) -> DataFrame:
    """Add a trimmed, upper-case ``status`` column and drop rows with no status or case number."""
    return select_non_null_keys(
        df.dropna(subset="case_number"), "*", status=label("case_status", "upper")
    )


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each case in the new release as new, unchanged or changed, and list its changed columns.

    A column has changed if one of its values appears for the case in only one release. Aggregating per
    value avoids collecting a case's rows. Only cases present in both releases are compared.
    """
    common_columns = [
        name for name in new.columns if name in old.columns and name != "case_number"
    ]
    combined_df = union_all(
        release.dropna(subset="case_number").select(
            "case_number", F.lit(is_new).alias("is_new"), *map(named, common_columns)
        )
        for release, is_new in ((old, False), (new, True))
    )
    is_new = F.col("is_new")
    count_aggs = F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias(
        "new_rows"
    )
    row_counts_df = materialize(
        combined_df.groupBy("case_number").agg(*count_aggs).filter("new_rows > 0"),
        "case-sizes",
    )
    common_cases_df = broadcast_by_row_count(row_counts_df.filter("old_rows > 0"))
    string_values = F.array(*(named(name).cast("string") for name in common_columns))
    changes_df = (
        join_lookup(combined_df, common_cases_df, ["case_number"], "left_semi")
        .select(
            "case_number",
            "is_new",
            F.posexplode(string_values).alias("position", "text"),
        )
        .groupBy("case_number", "position", "text")
        .agg((F.min(is_new) == F.max(is_new)).alias("in_one_release"))
        .filter("in_one_release")
        .groupBy("case_number")
        .agg(
            F.sort_array(F.collect_set(F.get(F.lit(common_columns), "position"))).alias(
                "changed_columns"
            )
        )
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "new")
        .when(F.isnull("changed_columns"), "unchanged")
        .otherwise("changed")
    )
    return row_counts_df.join(
        hint_shuffle_join(changes_df), "case_number", "left"
    ).select(
        "case_number",
        change_type.alias("verdict"),
        "old_rows",
        "new_rows",
        F.coalesce("changed_columns", F.array()).alias("changed_columns"),
    )


def status_history(df: DataFrame) -> DataFrame:
    """Build each case's SCD Type 2 status history, with ``version``, ``valid_from`` and ``valid_to``.

    Eagerly scans the case numbers to detect hot keys. All other cases need one shuffle and one sort.
    """
    is_hot_key = build_hot_key_predicate(
        df.dropna(subset="case_number"), ["case_number"]
    )
    non_skewed_history_df = _find_status_runs(
        _select_decisions(df.filter(~is_hot_key)), ["case_number"]
    ).selectExpr(
        "case_number",
        "step AS version",
        "status",
        "decision_date AS valid_from",
        "until AS valid_to",
    )
    return non_skewed_history_df.unionByName(
        _status_history_by_day(_select_decisions(df.filter(is_hot_key)))
    )


def _select_decisions(df: DataFrame) -> DataFrame:
    """Select the case number, decision timestamp, day and status, dropping rows where any is missing."""
    return select_non_null_keys(
        df,
        "decision_date",
        case_number=F.col("case_number"),
        day=F.to_date("decision_date"),
        status=label("case_status", "upper"),
    )


def _find_status_runs(decisions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the first decision of each status run per group, with run number ``step`` and end time ``until``."""
    decision_window = Window.partitionBy(*by).orderBy("decision_date", "status")
    return (
        decisions_df.withColumn("previous", F.lag("status").over(decision_window))
        .filter("previous IS DISTINCT FROM status")
        .withColumns(
            {
                "step": F.row_number().over(decision_window),
                "until": F.lead("decision_date").over(decision_window),
            }
        )
    )


def _status_history_by_day(decisions_df: DataFrame) -> DataFrame:
    """Compute ``status_history`` for skewed case numbers.

    Runs are first found per case and day. The case-level windows then process one summary row per day,
    so no single task has to sort all the rows of a hot key.
    """
    day_keys = ["case_number", "day"]
    runs_df = _find_status_runs(decisions_df.distinct(), day_keys)
    day_window = Window.partitionBy("case_number").orderBy("day")
    later_days_window = (
        Window.partitionBy("case_number")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_summary_df = (
        runs_df.groupBy(*day_keys)
        .agg(
            F.count("*").alias("steps"),
            F.min(F.struct("step", "status", "decision_date", "until")).alias(
                "opening"
            ),
            F.max_by("status", "step").alias("closing"),
        )
        .withColumn(
            "continues",
            F.col("opening.status").eqNullSafe(F.lag("closing").over(day_window)),
        )
        .select(
            *day_keys,
            "continues",
            (
                F.sum(F.expr("steps - int(continues)")).over(day_window)
                - F.col("steps")
            ).alias("versions_before"),
            F.min(F.expr("if(continues, opening.until, opening.decision_date)"))
            .over(later_days_window)
            .alias("next_change"),
        )
    )
    return (
        runs_df.join(hint_shuffle_join(daily_summary_df), day_keys)
        .filter("step > 1 OR NOT continues")
        .select(
            "case_number",
            F.expr("int(versions_before + step)").alias("version"),
            "status",
            F.col("decision_date").alias("valid_from"),
            F.coalesce("until", "next_change").alias("valid_to"),
        )
    )


def current_status(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each case's latest decision and row count, using one aggregation that is independent of row order."""
    latest_decision = F.max(F.struct("decision_date", "status")).alias("latest")
    cases_df = (
        with_status(df)
        .groupBy(*by, "case_number")
        .agg(latest_decision, F.count("*").alias("row_count"))
    )
    return cases_df.select(
        *by, "case_number", "latest.status", "latest.decision_date", "row_count"
    )


def approval_rates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute outcome counts and rates by latest status. A certified, then withdrawn case counts as both."""
    status = F.col("status")
    outcomes = {
        "approved": status.startswith("CERTIFIED"),
        "withdrawn": status.contains("WITHDRAWN"),
        "denied": status == "DENIED",
    }
    count_aggs = (
        F.count_if(condition).alias(f"{outcome}_cases")
        for outcome, condition in outcomes.items()
    )
    pct_columns = {
        f"{outcome}_pct": percent(f"{outcome}_cases", "case_count")
        for outcome in outcomes
    }
    return (
        current_status(df, by)
        .groupBy(*by)
        .agg(F.count("*").alias("case_count"), *count_aggs)
        .withColumns(pct_columns)
    )


def decision_times(df: DataFrame) -> DataFrame:
    """Summarize calendar days from filing to decision by filing month and status. Duplicates count once."""
    group_keys = ["month", "status"]
    decisions_df = (
        with_status(df)
        .select("case_number", "status", "received_date", "decision_date")
        .distinct()
        .withColumns(
            {
                "month": month_start("received_date"),
                "days": F.datediff("decision_date", "received_date"),
            }
        )
        .filter("days >= 0")
    )
    return (
        place_values(
            compute_value_weights(decisions_df, "days", group_keys), group_keys
        )
        .groupBy(month_key("month").alias("received_month"), "status")
        .agg(
            F.sum("weight").alias("n"),
            F.expr("sum(value * weight) / sum(weight)").alias("mean_days"),
            interpolate_quantile(50).alias("median_days"),
            interpolate_quantile(90).alias("p90_days"),
            F.max("value").cast("int").alias("max_days"),
        )
    )


def refiled_cases(df: DataFrame) -> DataFrame:
    """Link each withdrawn filing to the next different case with the same employer, job and state.

    Only the two smallest case numbers of a day can be a successor, so the window processes at most two
    rows per calendar day, regardless of how many filings share the job.
    """
    job_keys = ["employer", "job", "state"]
    day_keys = [*job_keys, "received_day"]
    filings_df = select_non_null_keys(
        df.filter(label("case_number").isNotNull()),
        "case_number",
        F.lower("case_status").contains("withdrawn").alias("withdrawn"),
        employer=label("employer_name", "upper"),
        job=label("job_title", "upper"),
        state=label("worksite_state", "upper"),
        received_day=F.to_date("received_date"),
    )
    descending_window = Window.partitionBy(*job_keys).orderBy(
        F.desc("received_day"), F.desc("case_number")
    )
    next_different_case = F.when(
        F.col("following.case_number") != F.col("case_number"), F.col("following")
    )
    daily_first_cases_df = (
        top_k(
            filings_df.select(*day_keys, "case_number").distinct(),
            2,
            ["case_number"],
            day_keys,
        )
        .withColumn("opener", F.struct("case_number", "received_day"))
        .withColumn("following", F.lag("opener").over(descending_window))
        .withColumn(
            "after_opener",
            F.last(next_different_case, ignorenulls=True).over(descending_window),
        )
        .filter("rank = 1")
        .select(*day_keys, "opener", "after_opener")
    )
    withdrawn_df = (
        filings_df.filter("withdrawn").select("case_number", *day_keys).distinct()
    )
    successor = F.expr("if(opener.case_number = case_number, after_opener, opener)")
    return join_lookup(
        withdrawn_df, hint_shuffle_join(daily_first_cases_df), day_keys
    ).select(
        "case_number",
        *day_keys,
        successor.case_number.alias("next_case_number"),
        F.datediff(successor.received_day, "received_day").alias("days_later"),
    )
