"""Employer contacts for outreach."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import (
    count_cases,
    is_in_states,
    is_transfer,
    is_target_job,
)
from wagelens.functions.text import email_address, label
from wagelens.layout import STATE_COLUMNS
from wagelens.operators.columns import (
    normalize_column_name,
    require_columns,
    select_columns,
)
from wagelens.operators.filters import (
    filter_change_employer,
    filter_positions,
    filter_states,
)
from wagelens.operators.joins import (
    fill_missing_keys,
    select_non_null_keys,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.settings import CONTACT_COLUMNS, DEFAULTS, ContactRules, Settings

_PERSON_COLUMNS = (
    "employer_poc_last_name",
    "employer_poc_first_name",
    "employer_poc_job_title",
)
_POSTAL_COLUMNS = tuple(
    f"employer_poc_{part}"
    for part in ("address1", "address2", "city", "state", "postal_code")
)


def _require_contact_columns(df: DataFrame, rules: ContactRules) -> None:
    filter_columns = [
        "job_title",
        "soc_title",
        *STATE_COLUMNS,
        *(["change_employer"] if rules.transfers_only else []),
    ]
    require_columns(df, [*filter_columns, *rules.columns])


def outreach_candidates(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the filings that ``filter_matching_filings`` keeps.

    With ``transfers_only``, also include target jobs whose transfer count is not an integer.
    """
    rules = settings.contacts
    _require_contact_columns(df, rules)
    is_candidate = is_in_states(rules.states)
    if rules.transfers_only:
        is_candidate = F.when(is_transfer(), is_candidate).otherwise(
            is_transfer().isNull()
        )
    return filter_positions(df, settings.titles).filter(is_candidate)


def filter_matching_filings(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the title filter, the transfer filter (if enabled) and the state filter."""
    rules = settings.contacts
    _require_contact_columns(df, rules)
    if rules.transfers_only:
        target_jobs_df = filter_change_employer(
            df, settings.titles, settings.strict, as_integer=True
        )
    else:
        target_jobs_df = filter_positions(df, settings.titles)
    return filter_states(target_jobs_df, rules.states)


def deduplicate_contacts(
    df: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS
) -> DataFrame:
    """Select the contact columns and drop exact duplicates, treating nulls as equal."""
    return select_columns(df, columns).distinct()


def worksite_states(
    df: DataFrame, keys: Sequence[str] = ("employer_name",)
) -> DataFrame:
    """Aggregate each employer's distinct worksite state codes into a sorted, comma-separated string."""
    state_codes = F.sort_array(F.collect_set(label("worksite_state", "upper")))
    return df.groupBy(*keys).agg(
        F.array_join(state_codes, ",").alias("worksite_states")
    )


def build_contact_list(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the outreach list. Wages and case status are not checked, and an employer can have multiple rows."""
    matched_df = filter_matching_filings(df, settings)
    columns = [normalize_column_name(name) for name in settings.contacts.columns]
    if settings.contacts.worksite_states:
        matched_df = join_lookup(
            matched_df,
            hint_shuffle_join(worksite_states(matched_df)),
            ["employer_name"],
        )
        columns.append("worksite_states")
    return deduplicate_contacts(matched_df, columns)


def build_contact_funnel(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the filings and distinct employer names remaining after each successive outreach filter."""
    rules = settings.contacts
    filters = {
        "title": is_target_job(settings.titles),
        "transfer": is_transfer(),
        "state": is_in_states(rules.states),
    }
    if not rules.transfers_only:
        del filters["transfer"]
    failed_indices = (
        F.when(~condition.eqNullSafe(True), index)
        for index, condition in enumerate(filters.values())
    )
    passed_count = F.coalesce(*failed_indices, F.lit(len(filters)))
    funnel_df = (
        df.groupBy(
            label("employer_name").alias("employer"), passed_count.alias("passed")
        )
        .count()
        .withColumn("step", F.explode(F.sequence(F.lit(0), "passed")))
        .groupBy("step")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("employer").alias("employer_count"),
        )
    )
    filter_name = F.get(F.lit(["none", *filters]), "step").alias("test")
    return (
        fill_missing_keys(funnel_df, step=range(len(filters) + 1))
        .fillna(0)
        .select("step", filter_name, "row_count", "employer_count")
    )


def _latest_filing_agg(*columns: str, preferring: Sequence[str] = ()) -> Column:
    """Build an aggregate that returns ``received_date`` and ``columns`` from the latest filing.

    Filings with non-null ``preferring`` columns take priority. Ties are broken by ``columns``, nulls last.
    Unlike a sort, an aggregate reduces a high-volume employer's rows map-side, before the shuffle.
    """
    age = F.expr("TIMESTAMP_NTZ '1970-01-01' - received_date")
    sort_keys = [
        key for column in (age, *columns) for key in (F.isnull(column), column)
    ]
    return F.min(F.struct(*map(F.isnull, preferring), *sort_keys, "received_date"))


def contact_directory(df: DataFrame) -> DataFrame:
    """Return the case count and the latest filing's contact person for each employer and email address."""
    return (
        select_non_null_keys(
            df,
            "*",
            employer=label("employer_name", "upper"),
            email=email_address("employer_poc_email"),
        )
        .groupBy("employer", "email")
        .agg(
            count_cases().alias("case_count"),
            _latest_filing_agg(*_PERSON_COLUMNS).alias("latest"),
        )
        .select(
            "employer",
            "email",
            "case_count",
            *(f"latest.{name}" for name in ("received_date", *_PERSON_COLUMNS)),
        )
    )


def build_outreach_shortlist(matched_df: DataFrame) -> DataFrame:
    """Return one row per employer with its total case count and contact details.

    The contact comes from the latest filing with an email address, falling back to the latest filing overall.
    """
    contact_columns = ("email", *_PERSON_COLUMNS, *_POSTAL_COLUMNS)
    return (
        select_non_null_keys(
            matched_df,
            "*",
            email_address("employer_poc_email").alias("email"),
            employer=label("employer_name"),
        )
        .groupBy("employer")
        .agg(
            count_cases().alias("case_count"),
            _latest_filing_agg(*contact_columns, preferring=["email"]).alias("latest"),
        )
        .select(
            "employer",
            "case_count",
            *(f"latest.{name}" for name in ("received_date", *contact_columns)),
        )
    )
