"""Row filters for filings. By default, matching rows are returned unchanged."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wagelens.functions.filings import (
    has_keyword,
    has_occupation,
    is_in_states,
    is_transfer,
    is_target_job,
    is_yes,
)
from wagelens.functions.numbers import lenient_int
from wagelens.functions.text import normalize_text
from wagelens.operators.columns import named
from wagelens.settings import DEFAULTS, TitleRules


def filter_title_exact(
    df: DataFrame, occupations: Iterable[str] = DEFAULTS.titles.occupations
) -> DataFrame:
    """Keep filings that match one of the given occupations."""
    return df.filter(has_occupation(occupations))


def filter_title_keywords(
    df: DataFrame, keywords: Iterable[str] = DEFAULTS.titles.keywords
) -> DataFrame:
    """Keep filings whose job title contains one of the keywords, or all filings if ``keywords`` is empty."""
    return df.filter(has_keyword(keywords))


def filter_positions(df: DataFrame, titles: TitleRules = DEFAULTS.titles) -> DataFrame:
    """Keep filings for target jobs, matched by occupation or job title."""
    return df.filter(is_target_job(titles))


def filter_change_employer(
    df: DataFrame,
    titles: TitleRules | None = None,
    strict: bool = False,
    as_integer: bool = False,
) -> DataFrame:
    """Keep filings with a change of employer, restricted to target jobs if ``titles`` is given.

    With ``as_integer``, ``change_employer`` is replaced by its parsed value, so ``1``, ``01`` and ``+1`` are equal.
    Spark may reorder separate filters, so the transfer predicate is nested inside the title check: with
    ``strict``, an invalid count fails the Spark job only if the row is a target job.
    """
    transfer_condition = is_transfer(strict)
    filtered_df = df.filter(
        transfer_condition
        if titles is None
        else F.when(is_target_job(titles), transfer_condition)
    )
    return (
        filtered_df.withColumn("change_employer", lenient_int("change_employer"))
        if as_integer
        else filtered_df
    )


def filter_states(
    df: DataFrame, states: Iterable[str] = DEFAULTS.contacts.states
) -> DataFrame:
    """Keep filings whose worksite or employer is in one of the given states."""
    return df.filter(is_in_states(states))


def filter_flag(df: DataFrame, flag_column: str) -> DataFrame:
    """Keep filings where the employer-reported ``flag_column`` is exactly ``Yes``."""
    return df.filter(is_yes(flag_column))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null, NaN or a blank string."""
    filtered_df = df.dropna(subset=list(columns))
    for field in df.select(*columns).schema:
        if isinstance(field.dataType, StringType):
            filtered_df = filtered_df.filter(normalize_text(named(field.name)) != "")
    return filtered_df


def unreadable_transfers(
    df: DataFrame, titles: TitleRules = DEFAULTS.titles
) -> DataFrame:
    """Return target jobs whose transfer status is unknown because ``change_employer`` is not a valid integer."""
    return filter_positions(df, titles).filter(lenient_int("change_employer").isNull())
