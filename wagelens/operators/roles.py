"""Roles such as data analyst, derived from a filing's job and SOC titles. A filing can match several, or none."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import has_role
from wagelens.functions.text import matching_names
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.columns import as_number, column_or_null
from wagelens.operators.joins import fill_missing_keys
from wagelens.operators.quantiles import percentile_steps, build_quantile_table
from wagelens.settings import ANALYTICS_ROLES, Role


def _role_predicates(df: DataFrame, roles: Sequence[Role]) -> list[tuple[Role, Column]]:
    job_title = column_or_null(df, "job_title")
    occupation = column_or_null(df, "soc_title")
    return [(role, has_role(role, job_title, occupation)) for role in roles]


def add_role_flags(df: DataFrame, roles: Sequence[Role] = ANALYTICS_ROLES) -> DataFrame:
    """Add one boolean column per role. A null title or missing title column matches nothing."""
    return df.withColumns(
        {role.column: predicate for role, predicate in _role_predicates(df, roles)}
    )


def role_names_array(df: DataFrame, roles: Sequence[Role] = ANALYTICS_ROLES) -> Column:
    """Return an array column with the names of the roles that each filing matches."""
    return matching_names(
        (role.name, predicate) for role, predicate in _role_predicates(df, roles)
    )


def explode_roles(df: DataFrame, roles: Sequence[Role] = ANALYTICS_ROLES) -> DataFrame:
    """Return one row per filing and matching ``role``."""
    return df.withColumn("role", F.explode(role_names_array(df, roles)))


def explode_role_wages(
    df: DataFrame,
    roles: Sequence[Role] = ANALYTICS_ROLES,
    wage_column: str = WAGE_COLUMN,
) -> DataFrame:
    """Add a numeric ``wage`` and apply ``explode_roles`` to the filings where it is positive."""
    return explode_roles(
        df.withColumn("wage", as_number(df, wage_column)).filter("wage > 0"), roles
    )


def pivot_role_quantiles(
    wages_df: DataFrame,
    roles: Sequence[Role] = ANALYTICS_ROLES,
    step: float = 0.1,
    weight: str | None = None,
    **group_values: Sequence[str],
) -> DataFrame:
    """Pivot the quantiles of ``explode_role_wages`` output to one row per percentile and one column per role.

    ``group_values`` maps additional grouping columns to the values to report, such as ``cohort=["all"]``.
    A role without wages keeps its column, filled with nulls.
    """
    by = list(group_values)
    role_cols = (
        F.max(F.when(F.col("role") == role.name, F.col("value"))).alias(role.column)
        for role in roles
    )
    pivoted_df = (
        build_quantile_table(wages_df, "wage", step, [*by, "role"], weight)
        .groupBy(*by, "percentile")
        .agg(*role_cols)
    )
    return fill_missing_keys(
        pivoted_df, **group_values, percentile=percentile_steps(step)
    )
