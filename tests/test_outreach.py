"""Tests for the contact list exports."""

from datetime import datetime

import pytest

from tests.builders import FILES_SCHEMA, filings, create_df, workbook
from tests.support import assert_rows_equal, snapshot_files
from wagelens.operators.columns import LayoutError
from wagelens.operators.contacts import build_contact_list, deduplicate_contacts
from wagelens.plans.outreach import (
    export_contact_list,
    export_from_workbooks,
    export_saved_searches,
    export_transfer_workers,
)
from wagelens.queries import loading, outreach
from wagelens.queries.tables import table
from wagelens.settings import CONTACT_COLUMNS, ContactRules, Settings, TitleRules
from wagelens.sources.exports import read_csv_export


@pytest.fixture
def release(spark):
    return filings(
        spark,
        {},
        {"case_number": "C-2", "worksite_state": " tx"},
        {"employer_name": "Birch Works", "change_employer": "0"},
        {
            "employer_name": "Cedar Trust",
            "change_employer": "1.0",
            "worksite_state": "CA",
            "employer_state": "CA",
        },
        {"employer_name": "Dogwood Diner", "change_employer": "Y", "job_title": "Cook"},
        {"employer_name": None, "worksite_state": None},
    )


def test_full_export_does_not_overwrite_transfer_export(spark, tmp_path, release):
    transfers_df = export_contact_list(release, str(tmp_path))
    assert transfers_df.columns == list(CONTACT_COLUMNS)
    assert_rows_equal(transfers_df.select("employer_name"), [("Alder Labs",), (None,)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/contacts_transfer_quarantine").select(
            "employer_name"
        ),
        [("Cedar Trust",)],
    )
    transfer_snapshot = snapshot_files(tmp_path / "contacts_transfer")

    all_contacts_df = export_contact_list(
        release, str(tmp_path), Settings(contacts=ContactRules(transfers_only=False))
    )
    assert_rows_equal(
        all_contacts_df.select("employer_name"),
        [("Alder Labs",), ("Birch Works",), (None,)],
    )
    assert snapshot_files(tmp_path / "contacts_transfer") == transfer_snapshot


def test_deduplicate_contacts_is_idempotent(release):
    assert_rows_equal(
        deduplicate_contacts(deduplicate_contacts(release.union(release))),
        deduplicate_contacts(release),
    )


def test_titles_states_and_columns_are_configurable(release):
    rules = ContactRules(
        states=["NY"], transfers_only=False, columns=["JOB_TITLE", "Employer_Name"]
    )
    contacts_df = build_contact_list(
        release.drop("change_employer"),
        Settings(titles=TitleRules([], ["cook"]), contacts=rules),
    )
    assert_rows_equal(contacts_df, [("Cook", "Dogwood Diner")])


def test_worksite_states_are_aggregated_per_employer(release):
    contacts_df = build_contact_list(
        release,
        Settings(
            contacts=ContactRules(columns=["employer_name"], worksite_states=True)
        ),
    )
    assert_rows_equal(contacts_df, [("Alder Labs", "NY,TX"), (None, "")])


def test_failed_job_preserves_previous_export(tmp_path, release):
    export_contact_list(release, str(tmp_path))
    before = snapshot_files(tmp_path)
    with pytest.raises(LayoutError, match="absent: employer_fax"):
        export_contact_list(
            release,
            str(tmp_path),
            Settings(contacts=ContactRules(columns=["employer_fax"])),
        )
    with pytest.raises(ValueError, match="change_employer is no integer: '1.0'"):
        export_contact_list(release, str(tmp_path), Settings(strict=True))
    assert snapshot_files(tmp_path) == before


def test_workbooks_are_reconverted_only_when_changed(spark, tmp_path):
    header = ["job_title", "employer_state", "change_employer", "received_date"]
    job = ["Data Analyst", "NJ", 1]
    day = datetime(2025, 1, 6)
    files = [
        ("a", day, workbook([header, [*job, day]])),
        ("b", day, workbook([header, [*job, "1/6/2025"]])),
    ]
    assert (
        export_from_workbooks(
            create_df(spark, files, FILES_SCHEMA), str(tmp_path)
        ).count()
        == 1
    )
    filings_snapshot = snapshot_files(tmp_path / "filings")

    assert (
        export_from_workbooks(
            create_df(spark, files[::-1], FILES_SCHEMA), str(tmp_path)
        ).count()
        == 1
    )
    assert snapshot_files(tmp_path / "filings") == filings_snapshot

    files.append(("c", day, workbook([header, job])))
    assert (
        export_from_workbooks(
            create_df(spark, files, FILES_SCHEMA), str(tmp_path)
        ).count()
        == 2
    )


def test_saved_search_exports_are_partitioned_by_search_id(
    spark, tmp_path, awkward_dir
):
    searches_df = table(spark, awkward_dir, "saved_searches")
    results_df = export_saved_searches(
        table(spark, awkward_dir, "filings"), searches_df, str(tmp_path)
    )
    partition_dirs = sorted(path.name for path in tmp_path.glob("exports/search_id=*"))
    assert partition_dirs == [f"search_id={n}" for n in (1, 2, 3, 4)]
    exported_df = read_csv_export(spark, f"{tmp_path}/exports/search_id=1")
    assert exported_df.columns == ["employer_name", "received_date"]
    assert_rows_equal(
        exported_df, [row.cells for row in results_df.filter("search_id = 1").collect()]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected"),
        [
            (5, "unknown columns: employer_fax"),
            (6, "no output columns"),
            (8, "no output columns"),
        ],
    )


def test_contact_list_from_workbooks_matches_list_from_ingested_rows(spark, sample_dir):
    assert_rows_equal(
        outreach.workbooks_to_contact_list(spark, sample_dir),
        build_contact_list(loading.ingest_workbooks(spark, sample_dir)),
    )


def test_contact_list_round_trips_through_workbooks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_rows_equal(
        outreach.contact_list_workbooks(spark, data_dir),
        outreach.contact_list_transfer(spark, data_dir),
    )


def test_transfer_count_is_exported_as_parsed_integer(spark):
    filings_df = filings(
        spark, *({"change_employer": text} for text in ("1", "01", "+1", " 2"))
    )
    assert_rows_equal(
        build_contact_list(
            filings_df, Settings(contacts=ContactRules(columns=["CHANGE_EMPLOYER"]))
        ),
        [(1,), (2,)],
    )


def test_workers_are_counted_per_case_size_and_invalid_counts_are_quarantined(
    spark, tmp_path
):
    counts = [
        ("A", "2"),
        ("A", "02"),
        ("B", "+2"),
        ("C", "1.0"),
        ("D", str(2**62)),
        ("E", str(2**62)),
    ]
    filings_df = filings(
        spark,
        *(
            {"case_number": case_number, "change_employer": text}
            for case_number, text in counts
        ),
    )
    exported_df = export_transfer_workers(filings_df, str(tmp_path))
    assert_rows_equal(
        exported_df, [("Alder Labs", 2, 2, 4), ("Alder Labs", 2**62, 2, None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/transfer_workers_quarantine").select(
            "case_number"
        ),
        [("C",)],
    )
    with pytest.raises(ValueError, match="no integer: '1.0'"):
        export_transfer_workers(filings_df, str(tmp_path), Settings(strict=True))
