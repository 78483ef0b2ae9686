"""Tests that streaming jobs recover from failures, handle late data and converge to the batch result."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import build_cases_workbook, filings, workbook
from tests.support import assert_rows_equal, stop_before_commit
from wagelens.settings import ContactRules, Settings
from wagelens.sources.store import VersionedTable
from wagelens.streaming import jobs
from wagelens.streaming.feeds import stream_parquet, replay
from wagelens.streaming.sinks import run
from wagelens.streaming.state import deduplicate_stream

START_TIME = datetime(2025, 3, 1)


def day(offset):
    return START_TIME + timedelta(days=offset)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes filings to the landing directory and returns a stream over it.

    Each new file gets an earlier modification time than the previous one.
    """
    landing_dir = tmp_path / "landing"
    file_numbers = count(1)
    landing_dir.mkdir()

    def land_filings(*rows):
        df = filings(spark, *rows)
        if rows:
            file_number = next(file_numbers)
            pq.write_table(df.toArrow(), landing_dir / f"{file_number}.parquet")
            os.utime(
                landing_dir / f"{file_number}.parquet",
                (0, 1_700_000_000 // file_number),
            )
        return stream_parquet(spark, str(landing_dir), df.schema, files_per_batch=1)

    return land_filings


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def crash_before_checkpoint_commit(job, stream_df, output_path):
    """Fail a job between the table commit and the checkpoint commit, so Spark replays the micro-batch on restart."""
    original_commit = VersionedTable.commit

    def commit_then_fail(table, df, label):
        original_commit(table, df, label)
        raise OSError("stopped for the test")

    with patch.object(VersionedTable, "commit", commit_then_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        job(stream_df, output_path)


def test_stream_without_files_produces_empty_table(land, output):
    assert jobs.track_case_status(land(), output).collect() == []
    assert jobs.clean_filing_stream(land(), output).collect() == []


def test_clean_rows_and_outliers_are_written_exactly_once(spark, land, output):
    jobs.clean_filing_stream(land({}, {"wage_unit_of_pay": "Hour"}), output)
    assert (
        jobs.clean_filing_stream(land({}, {"decision_date": None}), output).count() == 3
    )
    quarantined_df = spark.read.parquet(f"{output}/rows").filter(
        "outcome = 'quarantined'"
    )
    assert_rows_equal(quarantined_df.select("wage_unit_of_pay"), [("Hour",)])


def test_late_duplicate_contacts_are_exported_once(spark, land, output):
    jobs.list_arriving_contacts(
        land({}, {"received_date": None}, {"received_date": day(4000)}), output
    )
    contacts_df = jobs.list_arriving_contacts(
        land({}, {"received_date": None}, {"change_employer": "Y"}), output
    )
    assert contacts_df.count() == 3
    assert_rows_equal(
        VersionedTable(spark, f"{output}/quarantine").read().select("change_employer"),
        [("Y",)],
    )


@pytest.mark.parametrize("stored", [False, True])
def test_contact_export_is_idempotent_on_batch_replay(land, output, stored):
    list_all_contacts = partial(
        jobs.list_arriving_contacts,
        settings=Settings(contacts=ContactRules(transfers_only=False)),
    )
    list_all_contacts(land({}), output)
    stream_df = land({}, {"employer_name": "Birch Works"})
    if stored:
        crash_before_checkpoint_commit(list_all_contacts, stream_df, output)
    else:
        with stop_before_commit("contacts"):
            list_all_contacts(stream_df, output)
    contacts_df = list_all_contacts(land({"employer_name": "Birch Works"}), output)
    assert_rows_equal(
        contacts_df.select("employer_name"), [("Alder Labs",), ("Birch Works",)]
    )


def test_resuming_table_without_checkpoint_raises(spark, land, output):
    VersionedTable(spark, f"{output}/case_status").commit(filings(spark, {}), "batch-0")
    with pytest.raises(FileNotFoundError, match="cannot be continued"):
        jobs.track_case_status(land({}), output)


def test_deduplication_emits_rows_in_first_batch_containing_them(land, tmp_path):
    for case_numbers in ("ABB", "BC", "A"):
        stream_df = land(
            *({"case_number": case_number} for case_number in case_numbers)
        )
    batches = []
    writer = deduplicate_stream(stream_df.select("case_number")).writeStream.outputMode(
        "update"
    )
    writer.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(row.case_number for row in batch_df.collect())
        )
    )
    run(
        stream_df.sparkSession,
        writer.option("checkpointLocation", f"{tmp_path}/checkpoint"),
    )
    assert batches == [["A"], ["B", "C"], []]


def test_monthly_counts_deduplicate_cases_across_restarts(land, output):
    jobs.count_arriving_cases(land({}, {"decision_date": day(900)}), output)
    crash_before_checkpoint_commit(
        jobs.count_arriving_cases, land({}, {"case_number": "C-2"}), output
    )
    counts_df = jobs.count_arriving_cases(
        land({"case_number": "C-2"}, {"case_number": "C-3"}), output
    )
    assert_rows_equal(
        counts_df.filter("cohort = 'all'"),
        [("all", "2025-01", 3), ("all", "2027-08", 1)],
    )


def test_older_decision_does_not_overwrite_newer_decision(land, output):
    jobs.track_case_status(
        land(
            {"case_status": "Withdrawn", "decision_date": day(9)},
            {"case_number": "C-2", "decision_date": None},
        ),
        output,
    )
    with stop_before_commit("case_status"):
        jobs.track_case_status(land({"decision_date": day(1)}), output)
    crash_before_checkpoint_commit(jobs.track_case_status, land(), output)
    cases_df = jobs.track_case_status(
        land({"decision_date": day(9)}, {"decision_date": None}), output
    )
    assert_rows_equal(
        cases_df, [("C-1", "WITHDRAWN", day(9), 4), ("C-2", "CERTIFIED", None, 1)]
    )


def test_late_row_merges_adjacent_filing_waves(land, output):
    just_past_gap = day(42) + timedelta(microseconds=1)
    waves_df = jobs.track_filing_waves(
        land(
            *(
                {"received_date": timestamp}
                for timestamp in (day(0), day(28), just_past_gap)
            )
        ),
        output,
    )
    assert waves_df.count() == 3
    crash_before_checkpoint_commit(
        jobs.track_filing_waves,
        land({"received_date": day(14)}, {"received_date": day(14)}),
        output,
    )
    waves_df = jobs.track_filing_waves(land({"received_date": day(3)}), output)
    assert_rows_equal(
        waves_df,
        [
            ("Alder Labs", day(0), day(28), 5),
            ("Alder Labs", just_past_gap, just_past_gap, 1),
        ],
    )


def test_workbooks_are_ingested_incrementally(spark, tmp_path, output):
    landing_dir = tmp_path / "in"
    (landing_dir / "east").mkdir(parents=True)

    def ingest():
        return jobs.ingest_landing_folder(spark, str(landing_dir), output)

    (landing_dir / "east" / "a b.xlsx").write_bytes(build_cases_workbook("A"))
    (landing_dir / "empty.xlsx").touch()
    ingest()
    (landing_dir / "_hidden.xlsx").write_bytes(build_cases_workbook("B"))
    # Simulate a corrupt workbook.
    (landing_dir / "bad.xlsx").write_bytes(b"PK cut short")
    (landing_dir / "c.xlsx").write_bytes(
        workbook([["note", "case_number"], ["x", "A"]])
    )
    with stop_before_commit("filings"):
        ingest()
    assert_rows_equal(
        ingest().select("path", "case_number", "note"),
        [("east/a b.xlsx", "A", None), ("c.xlsx", "A", "x")],
    )
    rejected_df = (
        VersionedTable(spark, f"{output}/rejected").read().select("path", "verdict")
    )
    assert_rows_equal(
        rejected_df,
        [(name, "unreadable") for name in ("bad.xlsx", "empty.xlsx", "_hidden.xlsx")],
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, land, output
):
    jobs.track_case_status(land({}), output)
    assert (
        "RocksDBStateStoreProvider"
        in Path(f"{output}/case_status_checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("chosen", [False, True])
def test_local_mode_uses_one_state_partition_per_core_unless_configured(
    spark, spark_options, land, output, chosen
):
    conf_key = "spark.sql.shuffle.partitions"
    with spark_options({conf_key: "3"}):
        if not chosen:
            spark.conf.unset(conf_key)
        jobs.track_case_status(land({}), output)
        assert spark.conf.get(conf_key, None) == ("3" if chosen else None)
    state_partitions = list(
        Path(f"{output}/case_status_checkpoint/state/0").glob("[0-9]*")
    )
    assert len(state_partitions) == (
        3 if chosen else spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    spark.range(30, numPartitions=files).write.parquet(f"{tmp_path}/table")
    writer = replay(spark, f"{tmp_path}/table").writeStream.trigger(availableNow=True)
    query = writer.start(
        f"{tmp_path}/copy", "parquet", checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10, 10]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/copy"), spark.range(30))
