"""Wage annualization and outlier removal. The cleaning transforms are stateless, so they also work on streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.pay import annualize, exceeds_cap, normalize_unit, parse_amount
from wagelens.layout import AMOUNT_COLUMN, UNIT_COLUMN, WAGE_COLUMN
from wagelens.operators.columns import column_or_null, standardize_columns
from wagelens.settings import DEFAULTS, CleaningRules

PAY_AMOUNT, PAY_UNIT = "pay_amount", "pay_unit"

# Default threshold above which ``add_annual_wage`` treats pay as annual. Reports use the one in ``CleaningRules``.
STANDALONE_ANNUAL_THRESHOLD = 60_000.0


def with_pay(
    df: DataFrame, amount_column: str = AMOUNT_COLUMN, unit_column: str = UNIT_COLUMN
) -> DataFrame:
    """Add the parsed ``pay_amount`` and ``pay_unit`` columns. A missing source column is treated as null.

    Uses a single-row generator instead of a projection: Catalyst inlines a projected expression into
    every downstream filter on it, which would evaluate the regexes several times per row.
    """
    parsed_pay = F.struct(
        parse_amount(column_or_null(df, amount_column).cast("string")).alias(
            PAY_AMOUNT
        ),
        normalize_unit(column_or_null(df, unit_column).cast("string")).alias(PAY_UNIT),
    )
    return df.select("*", F.inline(F.array(parsed_pay)))


def add_annual_wage(
    df: DataFrame,
    annual_threshold: float | None = STANDALONE_ANNUAL_THRESHOLD,
    *,
    amount_column: str = AMOUNT_COLUMN,
    unit_column: str = UNIT_COLUMN,
    wage_column: str = WAGE_COLUMN,
) -> DataFrame:
    """Add the annual wage. Amounts above the threshold are treated as annual; the unit column is unchanged."""
    annual_wage = annualize(F.col(PAY_AMOUNT), F.col(PAY_UNIT), annual_threshold)
    return (
        with_pay(df, amount_column, unit_column)
        .withColumn(wage_column, annual_wage)
        .drop(PAY_AMOUNT, PAY_UNIT)
    )


def filter_wage_outliers(
    df: DataFrame,
    caps: Mapping[str, float] | None = None,
    *,
    amount_column: str = AMOUNT_COLUMN,
    unit_column: str = UNIT_COLUMN,
    standard_names: bool = False,
) -> DataFrame:
    """Drop rows whose amount exceeds the cap for their stated unit. Rows with unparseable pay are kept."""
    is_outlier = exceeds_cap(F.col(PAY_AMOUNT), F.col(PAY_UNIT), caps)
    filtered_df = (
        with_pay(df, amount_column, unit_column)
        .filter(~is_outlier)
        .drop(PAY_AMOUNT, PAY_UNIT)
    )
    return standardize_columns(filtered_df) if standard_names else filtered_df


def mark_outliers(df: DataFrame, rules: CleaningRules = DEFAULTS.cleaning) -> DataFrame:
    """Add the annual wage and ``is_outlier``, parsing the pay only once.

    The cap applies to the stated unit, so an annual salary entered as hourly is an outlier even though
    the threshold would correct it.
    """
    amount, unit = F.col(PAY_AMOUNT), F.col(PAY_UNIT)
    derived_columns = {
        WAGE_COLUMN: annualize(amount, unit, rules.annual_threshold),
        "is_outlier": exceeds_cap(amount, unit, rules.caps),
    }
    return with_pay(df).withColumns(derived_columns).drop(PAY_AMOUNT, PAY_UNIT)


def clean(df: DataFrame, rules: CleaningRules = DEFAULTS.cleaning) -> DataFrame:
    """Prepare filings for reporting by adding the annual wage and dropping outliers."""
    return mark_outliers(df, rules).filter("NOT is_outlier").drop("is_outlier")


def audit_cleaning(
    df: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return the row count and the minimum and maximum amount per pay unit and cleaning outcome."""
    amount, unit = F.col(PAY_AMOUNT), F.col(PAY_UNIT)
    outcome = (
        F.when(amount.isNull(), "no_amount")
        .when(exceeds_cap(amount, unit, rules.caps), "dropped")
        .when(
            (amount > F.lit(rules.annual_threshold)) & ~unit.eqNullSafe("YEAR"),
            "corrected",
        )
        .when(unit.isNull(), "no_unit")
        .otherwise("annualized")
    )
    return (
        with_pay(df)
        .groupBy(
            F.coalesce(unit, F.lit("UNKNOWN")).alias("unit"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        )
    )
