"""Streaming jobs. Each takes a stream and an output folder, runs the query, and returns its output table.

Rerunning a job on the same folder resumes from its checkpoint. Filings arrive months late and cases are
republished years later, so no job sets a watermark: late data is never dropped, and the result matches
that of the batch job over the same rows.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.functions.dates import month_key, month_start
from wagelens.functions.filings import is_transfer
from wagelens.functions.numbers import lenient_int
from wagelens.operators.cases import current_status
from wagelens.operators.cleaning import mark_outliers
from wagelens.operators.cohorts import explode_cohorts
from wagelens.operators.columns import (
    coerce_dates,
    lowercase_columns,
    present_columns,
    select_columns,
    standardize_columns,
)
from wagelens.operators.contacts import outreach_candidates
from wagelens.operators.employers import (
    WAVE_GAP_DAYS,
    build_daily_intervals,
    sessionize_intervals,
)
from wagelens.plans.sections import prepare_filings
from wagelens.settings import DEFAULTS, Settings
from wagelens.sources.scratch import materialize, scratch_scope
from wagelens.sources.store import VersionedTable
from wagelens.sources.workbook_files import (
    stream_workbook_files,
    skipped_workbook_files,
)
from wagelens.sources.workbooks import (
    decode_and_materialize,
    decode_workbooks,
    further_headers,
    rejected_files,
    get_sheet_rows,
)
from wagelens.streaming.sinks import (
    build_append_writer,
    build_commit_writer,
    build_foreach_batch_writer,
    run,
)
from wagelens.streaming.state import deduplicate_stream


def ingest_workbook_stream(
    files_df: DataFrame,
    output: str,
    *,
    skipped: Callable[[], DataFrame] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the rows of valid incoming workbooks to ``filings``, and record invalid files in ``rejected``.

    ``skipped`` returns the files the stream ignores. They are rejected with the next batch or when the run ends.
    """
    filings_table = VersionedTable(files_df.sparkSession, f"{output}/filings")
    rejected_table = VersionedTable(files_df.sparkSession, f"{output}/rejected")

    def parse_filings(decoded_df: DataFrame, extra_headers: list[str]) -> DataFrame:
        return standardize_columns(
            coerce_dates(get_sheet_rows(decoded_df, extra_headers).drop("modified_at"))
        )

    @scratch_scope()
    def reject_skipped_files() -> None:
        if skipped:
            rejected_df = rejected_files(decode_workbooks(skipped()))
            new_rejected_df = materialize(
                rejected_df.subtract(rejected_table.read(if_empty=rejected_df.schema)),
                "skipped-files",
            )
            if not new_rejected_df.isEmpty():
                rejected_table.commit(new_rejected_df, f"skipped-{uuid.uuid4().hex}")

    def write_batch(batch_df: DataFrame, commit_label: str) -> None:
        decoded_df = decode_and_materialize(batch_df)
        rejected_table.commit(rejected_files(decoded_df), commit_label)
        filings_table.commit(
            parse_filings(decoded_df, further_headers(decoded_df)), commit_label
        )
        if every:
            reject_skipped_files()

    run(
        files_df.sparkSession,
        build_foreach_batch_writer(files_df, filings_table, write_batch),
        every=every,
    )
    reject_skipped_files()
    return lowercase_columns(
        filings_table.read(
            if_empty=parse_filings(decode_workbooks(files_df), []).schema
        )
    )


def ingest_landing_folder(
    spark: SparkSession, folder: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Run ``ingest_workbook_stream`` on the XLSX files under a folder. Every file is either loaded or rejected."""
    list_skipped_files = partial(skipped_workbook_files, spark, folder)
    return ingest_workbook_stream(
        stream_workbook_files(spark, folder),
        output,
        skipped=list_skipped_files,
        every=every,
    )


def clean_filing_stream(
    filings: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append filings with their annual wage to ``rows``, and return the clean ones.

    The table is partitioned by ``outcome``: ``quarantined`` for wage outliers and ``clean`` for the rest.
    """
    outcome = F.when(F.col("is_outlier"), "quarantined").otherwise("clean")
    classified_df = (
        mark_outliers(filings, settings.cleaning)
        .withColumn("outcome", outcome)
        .drop("is_outlier")
    )
    run(
        filings.sparkSession,
        build_append_writer(classified_df, f"{output}/rows").partitionBy("outcome"),
        every=every,
    )
    stored_df = filings.sparkSession.read.schema(classified_df.schema).parquet(
        f"{output}/rows"
    )
    return stored_df.filter("outcome = 'clean'").drop("outcome")


def list_arriving_contacts(
    filings: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated outreach rows to ``contacts``, and rows with an invalid transfer count to ``quarantine``."""
    if settings.contacts.worksite_states:
        raise ValueError(
            "an employer's worksite states keep changing, so they cannot go into an appended list"
        )
    contacts_table = VersionedTable(filings.sparkSession, f"{output}/contacts")
    quarantine_table = VersionedTable(filings.sparkSession, f"{output}/quarantine")
    has_invalid_count = (
        is_transfer(settings.strict).isNull()
        if settings.contacts.transfers_only
        else F.lit(False)
    )
    quarantine_record = F.struct(
        *present_columns(
            filings, ["case_number", "employer_name", "job_title", "change_employer"]
        )
    )
    flagged_df = outreach_candidates(filings, settings).withColumn(
        "bad", F.when(has_invalid_count, quarantine_record)
    )
    if settings.contacts.transfers_only:
        flagged_df = flagged_df.withColumn(
            "change_employer", lenient_int("change_employer")
        )
    deduplicated_df = deduplicate_stream(
        select_columns(flagged_df, [*settings.contacts.columns, "bad"])
    )

    def write_batch(batch_df: DataFrame, commit_label: str) -> None:
        new_contacts_df = materialize(batch_df, "new-contacts")
        quarantine_table.commit(
            new_contacts_df.filter("bad IS NOT NULL").select("bad.*"), commit_label
        )
        contacts_table.commit(
            new_contacts_df.filter("bad IS NULL").drop("bad"), commit_label
        )

    run(
        filings.sparkSession,
        build_foreach_batch_writer(deduplicated_df, contacts_table, write_batch),
        every=every,
    )
    return contacts_table.read(if_empty=deduplicated_df.drop("bad").schema)


def count_arriving_cases(
    filings: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``monthly_cases``, the exact distinct case count per cohort and decision month.

    State holds one entry per case rather than one set per month, so high-volume months do not skew partitions.
    Each batch increments a month's stored count by the number of cases not yet seen in that month.
    """
    decided_df = explode_cohorts(prepare_filings([filings], settings)).dropna(
        subset=["case_number", "decision_date"]
    )
    cases_df = deduplicate_stream(
        decided_df.select(
            "cohort", month_start("decision_date").alias("month"), "case_number"
        )
    )
    table = VersionedTable(
        filings.sparkSession, f"{output}/monthly_cases", snapshots=True
    )
    schema = StructType.fromDDL("cohort string, decision_month string, case_count long")

    def merge_counts(batch_df: DataFrame) -> DataFrame:
        batch_counts_df = (
            batch_df.groupBy("cohort", "month")
            .count()
            .select("cohort", month_key("month"), "count")
        )
        counts_df = table.read(if_empty=schema).union(batch_counts_df)
        return counts_df.groupBy("cohort", "decision_month").agg(
            F.sum("case_count").alias("case_count")
        )

    run(
        filings.sparkSession,
        build_commit_writer(cases_df, table, merge_counts),
        every=every,
    )
    return table.read(if_empty=schema)


def track_case_status(
    filings: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Maintain ``case_status``, the latest decision for each case. Each batch is upserted by case number."""
    status_df = current_status(filings)
    table = VersionedTable(
        filings.sparkSession, f"{output}/case_status", key=["case_number"]
    )
    run(filings.sparkSession, build_commit_writer(status_df, table), every=every)
    return table.read(if_empty=status_df.schema)


def track_filing_waves(
    filings: DataFrame,
    output: str,
    *,
    gap_days: int = WAVE_GAP_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``waves``, each employer's filings sessionized with a maximum gap of ``gap_days``.

    The stored waves serve as state. Each batch is aggregated to one interval per employer and day, then merged
    with the stored waves of only those employers, so a late row can bridge two waves of any age.
    """
    table = VersionedTable(filings.sparkSession, f"{output}/waves", key=["employer"])
    schema = build_daily_intervals(filings).schema

    def merge_waves(batch_df: DataFrame) -> DataFrame:
        intervals_df = materialize(build_daily_intervals(batch_df), "spans")
        return sessionize_intervals(
            intervals_df.unionByName(table.read_keys(intervals_df, if_empty=schema)),
            gap_days,
        )

    writer = build_commit_writer(
        filings.select("employer_name", "received_date"), table, merge_waves
    )
    run(filings.sparkSession, writer, every=every)
    return table.read(if_empty=schema)
