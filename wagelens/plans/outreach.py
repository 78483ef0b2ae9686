"""Employer contact exports: a single contact list, an end-to-end run from workbooks, and batched saved searches."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.cleaning import clean
from wagelens.operators.contacts import build_contact_list, outreach_candidates
from wagelens.operators.employers import transfer_workers
from wagelens.operators.filters import (
    filter_change_employer,
    filter_positions,
    unreadable_transfers,
)
from wagelens.operators.searches import validate_searches, build_search_lists
from wagelens.plans.ingest import ingest_if_changed
from wagelens.session import run_concurrently
from wagelens.settings import DEFAULTS, Settings
from wagelens.sources.exports import export_csv, export_csv_per_key
from wagelens.sources.parquet import write_parquet, write_release
from wagelens.sources.scratch import materialize
from wagelens.sources.xlsx_export import export_xlsx

# XLSX files are nested in the CSV export directory so that both are always overwritten together.
XLSX_FOLDER = "xlsx"


def export_path(output: str, settings: Settings = DEFAULTS) -> str:
    """Return the contact list's output path. Transfer-only lists get a suffix so that both exports can coexist."""
    return f"{output}/contacts{'_transfer' if settings.contacts.transfers_only else ''}"


def export_contact_list(
    filings: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the outreach list as CSV under ``output`` and return the exported rows.

    Target jobs with a non-integer transfer count go to a sibling quarantine table, or raise in ``strict`` mode.
    """
    contact_settings = settings.contacts
    path = export_path(output, settings)
    lenient_settings = replace(settings, strict=False)
    if contact_settings.transfers_only or contact_settings.worksite_states:
        # The small candidate set is read twice, so materialize it to scan the release only once.
        filings = materialize(
            outreach_candidates(filings, lenient_settings), "outreach-candidates"
        )
    jobs = [partial(export_csv, build_contact_list(filings, lenient_settings), path)]
    if contact_settings.transfers_only:
        jobs.append(
            partial(
                write_release,
                _find_invalid_transfer_counts(filings, settings),
                f"{path}_quarantine",
            )
        )
    exported = run_concurrently(filings.sparkSession, jobs)[0]
    if contact_settings.xlsx:
        export_xlsx(exported, f"{path}/{XLSX_FOLDER}")
    return exported


def _find_invalid_transfer_counts(filings: DataFrame, settings: Settings) -> DataFrame:
    """Return target jobs with a non-integer transfer count. In ``strict`` mode, raise on the first one."""
    invalid_rows = unreadable_transfers(filings, settings.titles)
    if settings.strict and (example := invalid_rows.select("change_employer").first()):
        raise ValueError(f"change_employer is no integer: {example[0]!r}")
    return invalid_rows


def export_transfer_workers(
    filings: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export each employer's count of workers transferring into target jobs as CSV, and return the exported rows.

    Wage outliers are excluded. Rows with non-integer counts are quarantined, or raise in ``strict`` mode.
    """
    path = f"{output}/transfer_workers"
    required_columns = ("case_number", "employer_name", "job_title", "soc_title")
    target_filings = filter_positions(
        clean(filings, settings.cleaning), settings.titles
    )
    target_filings = materialize(
        target_filings.select(*required_columns, "change_employer"), "wanted-jobs"
    )
    jobs = [
        partial(
            export_csv,
            transfer_workers(filter_change_employer(target_filings, as_integer=True)),
            path,
        ),
        partial(
            write_release,
            _find_invalid_transfer_counts(target_filings, settings),
            f"{path}_quarantine",
        ),
    ]
    return run_concurrently(filings.sparkSession, jobs)[0]


def export_from_workbooks(
    files: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest workbooks into ``output/filings`` and export the contact list. A rerun skips completed ingestion."""
    return export_contact_list(
        ingest_if_changed(files, f"{output}/filings"), output, settings
    )


def export_saved_searches(
    filings: DataFrame, searches: DataFrame, output: str
) -> DataFrame:
    """Run all saved searches in one batch and return their results as ``search_id`` and ``cells``.

    Under ``output``, ``exports`` holds one CSV export per non-empty search, and ``rejected`` lists the searches
    whose columns cannot be exported.
    """
    validated = validate_searches(searches, filings)
    valid_searches = validated.filter("reason IS NULL")
    results, _ = run_concurrently(
        filings.sparkSession,
        [
            lambda: write_parquet(
                build_search_lists(filings, valid_searches), f"{output}/lists"
            ),
            lambda: write_parquet(
                validated.select("search_id", "reason").dropna(), f"{output}/rejected"
            ),
        ],
    )
    headers = valid_searches.select(
        "search_id", F.transform("columns", lambda name: F.upper(name)).alias("header")
    )
    export_csv_per_key(results, headers, "search_id", f"{output}/exports")
    return results
