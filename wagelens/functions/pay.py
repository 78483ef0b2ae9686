"""Parse free-text pay into amounts, units and annual wages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.numbers import lenient_number
from wagelens.functions.text import normalize_text

# Pay periods in a year of full-time work.
PERIODS_PER_YEAR = {"HOUR": 2080, "WEEK": 52, "BI-WEEKLY": 26, "MONTH": 12, "YEAR": 1}

# Maximum plausible amount per pay period, in dollars. Annual pay has no cap.
DEFAULT_CAPS = {"HOUR": 1_000, "WEEK": 10_000, "BI-WEEKLY": 50_000, "MONTH": 250_000}

_UNIT_ALIASES = {unit: unit for unit in PERIODS_PER_YEAR} | {
    "BI_WEEKLY": "BI-WEEKLY",
    "BIWEEKLY": "BI-WEEKLY",
}


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a dollar amount such as ``$120,000.00``. Ranges yield their lower bound; negative amounts yield null."""
    return lenient_number(F.regexp_replace(text, r"(?Us)[$,\s]|-.*", ""))


def normalize_unit(text: Column | str) -> Column:
    """Normalize a pay unit to a key of ``PERIODS_PER_YEAR``, or null if it is unknown."""
    # Fast path: most filings have exactly this value and need no trimming or case conversion.
    is_year = F.equal_null(text, F.lit("Year"))
    return F.when(is_year, "YEAR").otherwise(
        _map_lookup(_UNIT_ALIASES, normalize_text(text, "upper"))
    )


def annualize(
    amount: Column, unit: Column, annual_threshold: float | None = None
) -> Column:
    """Convert an amount to annual pay. Amounts above the threshold are treated as annual regardless of unit."""
    annualized = amount * _map_lookup(PERIODS_PER_YEAR, unit)
    return (
        annualized
        if annual_threshold is None
        else F.when(amount > annual_threshold, amount).otherwise(annualized)
    )


def exceeds_cap(
    amount: Column, unit: Column, caps: Mapping[str, float] | None = None
) -> Column:
    """Check whether the amount exceeds the cap for its unit; false if either is unknown.

    ``caps`` overrides entries in ``DEFAULT_CAPS``. Its keys are case-insensitive but must otherwise match exactly.
    """
    merged_caps = {
        name.upper(): float(cap)
        for name, cap in (*DEFAULT_CAPS.items(), *(caps or {}).items())
    }
    return F.coalesce(amount > _map_lookup(merged_caps, unit), F.lit(False))
