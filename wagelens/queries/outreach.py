"""Outreach queries: contact lists, saved searches and keyword suggestions."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators.contacts import (
    contact_directory,
    build_contact_funnel,
    filter_matching_filings,
    build_outreach_shortlist,
)
from wagelens.operators.identities import with_canonical_names
from wagelens.operators.keywords import suggest_keywords
from wagelens.operators.searches import find_newly_matching_employers
from wagelens.plans.outreach import (
    XLSX_FOLDER,
    export_contact_list,
    export_from_workbooks,
    export_path,
    export_saved_searches,
    export_transfer_workers,
)
from wagelens.queries import sql
from wagelens.queries.tables import (
    MAIN,
    NEXT,
    SAVED_SEARCHES,
    appended,
    load_employer_identities,
    table,
    workbooks,
)
from wagelens.settings import ContactRules, Settings
from wagelens.sources.scratch import create_scratch_folder
from wagelens.sources.workbook_files import read_workbook_files
from wagelens.sources.workbooks import read_workbooks

_CONTACT_COLUMNS_SQL = """received_date, job_title, soc_title, total_worker_positions, wage_rate_of_pay_from,
    wage_unit_of_pay, employer_name, employer_address1, employer_poc_last_name, employer_poc_first_name,
    employer_poc_job_title, employer_poc_email, employer_poc_address1, employer_poc_address2, employer_poc_city,
    employer_poc_state, employer_poc_postal_code, employer_state"""

_LOCAL_DATA_JOBS_SQL = f"FROM filings WHERE {sql.IS_DATA_JOB} AND {sql.IS_TARGET_STATE}"


def _export_contacts(
    spark: SparkSession, data_dir: str, rules: ContactRules
) -> DataFrame:
    output_dir = create_scratch_folder(spark, "outreach")
    return export_contact_list(
        table(spark, data_dir, MAIN), output_dir, Settings(contacts=rules)
    )


def contact_list_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default outreach list: contacts for data jobs with a change of employer in the target states."""
    return _export_contacts(spark, data_dir, ContactRules())


CONTACT_LIST_TRANSFER_SQL = f"SELECT DISTINCT {_CONTACT_COLUMNS_SQL} {_LOCAL_DATA_JOBS_SQL} AND {sql.IS_TRANSFER}"


def contact_list_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contacts for data jobs in the target states, regardless of petition type."""
    return _export_contacts(spark, data_dir, ContactRules(transfers_only=False))


CONTACT_LIST_ALL_SQL = f"SELECT DISTINCT {_CONTACT_COLUMNS_SQL} {_LOCAL_DATA_JOBS_SQL}"


def contact_list_worksite_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default outreach list with a column listing each employer's distinct worksite states."""
    return _export_contacts(spark, data_dir, ContactRules(worksite_states=True))


CONTACT_LIST_WORKSITE_STATES_SQL = f"""
SELECT DISTINCT {_CONTACT_COLUMNS_SQL}, coalesce(array_to_string(list_sort(list_distinct(
    list({sql.code("worksite_state")}) OVER (PARTITION BY employer_name))), ','), '') AS worksite_states
{_LOCAL_DATA_JOBS_SQL} AND {sql.IS_TRANSFER}"""


def contact_list_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default outreach list as XLSX workbooks, then read it back and cast it to the original schema."""
    output_dir = create_scratch_folder(spark, "outreach")
    settings = Settings(contacts=ContactRules(xlsx=True))
    contacts_df = export_contact_list(
        table(spark, data_dir, MAIN), output_dir, settings
    )
    reloaded_df, _ = read_workbooks(
        read_workbook_files(
            spark, f"{export_path(output_dir, settings)}/{XLSX_FOLDER}"
        ),
        verbatim=True,
    )
    return reloaded_df.select(
        *(reloaded_df[field.name].cast(field.dataType) for field in contacts_df.schema)
    )


CONTACT_LIST_WORKBOOKS_SQL = CONTACT_LIST_TRANSFER_SQL


def contact_list_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings and employers remaining after each outreach filter, to show which filter to relax."""
    return build_contact_funnel(table(spark, data_dir, MAIN))


CONTACT_LIST_FUNNEL_SQL = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{filter_name}' AS test, count(*) AS row_count,
        count(DISTINCT {sql.label("employer_name")}) AS employer_count FROM filings WHERE {condition}"""
    for step, filter_name, condition in (
        (0, "none", "true"),
        (1, "title", sql.IS_DATA_JOB),
        (2, "transfer", f"{sql.IS_DATA_JOB} AND {sql.IS_TRANSFER}"),
        (
            3,
            "state",
            f"{sql.IS_DATA_JOB} AND {sql.IS_TRANSFER} AND {sql.IS_TARGET_STATE}",
        ),
    )
)


def resolved_outreach_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fiscal year's outreach list to one contact per canonical employer name."""
    matches_df = filter_matching_filings(appended(spark, data_dir))
    return build_outreach_shortlist(
        with_canonical_names(matches_df, load_employer_identities(spark, data_dir))
    )


def workbooks_to_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: convert downloaded workbooks to Parquet and export the outreach list."""
    return export_from_workbooks(
        workbooks(spark, data_dir), create_scratch_folder(spark, "outreach")
    )


def saved_search_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-export a contact list per saved search, each with its own titles, keywords, states and columns."""
    filings_df = table(spark, data_dir, MAIN)
    searches_df = table(spark, data_dir, SAVED_SEARCHES)
    return export_saved_searches(
        filings_df, searches_df, create_scratch_folder(spark, "searches")
    )


_SEARCH_MATCHES_SQL = f"""
    (list_contains(target_states, {sql.upper(sql.trim("worksite_state"))})
        OR list_contains(target_states, {sql.upper(sql.trim("employer_state"))}))
    AND (change_employer_only IS FALSE OR {sql.IS_TRANSFER})
    AND (coalesce(list_count(job_title_keywords), 0) = 0
        OR list_contains(list_transform(soc_targets, lambda name: lower(name)), lower({sql.trim("soc_title")}))
        OR len(list_filter(job_title_keywords, lambda word: contains(lower(job_title), lower(word)))) > 0)"""

SAVED_SEARCH_LISTS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id,
        COLUMNS(lambda name: NOT ends_with(name, '_date')), strftime(COLUMNS('_date$'), '%Y-%m-%d %H:%M:%S')
    FROM filings),
cells AS (
    SELECT row_id, map_from_entries(list((name, cell))) AS by_name
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id)))) GROUP BY row_id),
searches AS (SELECT *, [lower(name) FOR name IN output_columns IF name IS NOT NULL] AS names FROM saved_searches)
SELECT DISTINCT search_id, list_transform(names, lambda name: by_name[name]) AS cells
FROM texts JOIN searches ON {_SEARCH_MATCHES_SQL} JOIN cells USING (row_id)
WHERE len(names) > 0 AND list_has_all(map_keys(by_name), names)"""


def saved_search_new_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers that match each saved search in the next release but not in the main release."""
    return find_newly_matching_employers(
        *(table(spark, data_dir, name) for name in (MAIN, NEXT, SAVED_SEARCHES))
    )


SAVED_SEARCH_NEW_EMPLOYERS_SQL = f"""
WITH earlier AS (SELECT search_id, {sql.code("employer_name")} AS employer
    FROM filings JOIN saved_searches ON {_SEARCH_MATCHES_SQL}),
later AS (SELECT search_id, {sql.code("employer_name")} AS employer, case_number, received_date
    FROM filings_next JOIN saved_searches ON {_SEARCH_MATCHES_SQL})
SELECT search_id, employer, count(DISTINCT case_number) AS case_count, min(received_date) AS first_received
FROM later ANTI JOIN earlier USING (search_id, employer) WHERE employer IS NOT NULL GROUP BY ALL"""


def employer_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest contact record for each employer and email address."""
    return contact_directory(appended(spark, data_dir))


EMPLOYER_CONTACT_DIRECTORY_SQL = f"""
SELECT employer, email, count(DISTINCT case_number) OVER (PARTITION BY employer, email) AS case_count,
    received_date, employer_poc_last_name, employer_poc_first_name, employer_poc_job_title
FROM (
    SELECT *, {sql.code("employer_name")} AS employer, lower({sql.trim("employer_poc_email")}) AS email
    FROM ({sql.BOTH_RELEASES}))
WHERE employer IS NOT NULL AND contains(email, '@')
QUALIFY row_number() OVER (PARTITION BY employer, email ORDER BY received_date DESC NULLS LAST,
    employer_poc_last_name NULLS LAST, employer_poc_first_name NULLS LAST, employer_poc_job_title NULLS LAST) = 1"""


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest contact list keywords from job-title bigrams that are typical of the target occupations."""
    return suggest_keywords(appended(spark, data_dir))


KEYWORD_SUGGESTIONS_SQL = rf"""
WITH titles AS (
    SELECT regexp_extract_all(job_title, '\pL+') AS words, {sql.IS_TARGET_OCCUPATION} AS target, {sql.IS_DATA_JOB} AS found
    FROM ({sql.BOTH_RELEASES})),
phrases AS (
    SELECT unnest(list_distinct([lower(words[i] || ' ' || words[i + 1]) FOR i IN range(1, len(words))])) AS phrase,
        target, found
    FROM titles)
SELECT phrase, count(*) AS row_count, count(*) FILTER (target) AS target_rows,
    target_rows / row_count AS target_share, count(*) FILTER (NOT found) AS missed_rows
FROM phrases GROUP BY phrase HAVING target_rows >= 5 AND target_share >= 0.5"""


def transfer_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data-job transfer worker counts per employer, to distinguish single hires from bulk filings."""
    return export_transfer_workers(
        appended(spark, data_dir), create_scratch_folder(spark, "outreach")
    )


TRANSFER_WORKERS_SQL = f"""{sql.CLEANING_CTES}
SELECT employer, per_case AS change_employer, count(DISTINCT case_number) AS case_count,
    try_cast(per_case::HUGEINT * count(DISTINCT case_number) AS BIGINT) AS workers
FROM (
    SELECT {sql.label("employer_name")} AS employer, {sql.integer("change_employer")} AS per_case, case_number
    FROM cohort_rows WHERE cohort = 'data_transfer')
WHERE employer IS NOT NULL AND case_number IS NOT NULL GROUP BY employer, per_case"""
