"""Numeric parsing and report formatting.

Spark's casts accept strings that a spreadsheet user would not consider numeric (``45d``, ``0x1p3``, ``nan``),
so input is validated against a regex before each cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_INTEGER_PATTERN = r"(?U)^\s*+([+-]?[0-9]++)\s*+\z"


def lenient_number(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding; return null otherwise."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def lenient_int(text: Column | str) -> Column:
    """Parse a 64-bit integer with optional sign and padding; return null for anything else, such as ``1.0``."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")


def strict_int(column: str) -> Column:
    """Parse like ``lenient_int``, but fail the job on a null or non-integer value."""
    message = F.concat(
        F.lit(f"{column} is no integer: "), F.coalesce(F.quote(column), F.lit("null"))
    )
    return F.coalesce(lenient_int(column), F.raise_error(message))


def percent(
    part: Column | str, total: Column | str, decimals: int | None = None
) -> Column:
    """Return ``100 * part / total``, or null if the total is 0. Rounds half to even if ``decimals`` is given."""
    percentage = F.try_divide(F.try_multiply(F.lit(100.0), part), total)
    return percentage if decimals is None else F.bround(percentage, decimals)


def format_thousands(number: Column | str) -> Column:
    """Round half to even to an integer and format with commas as thousands separators."""
    return F.format_number(number, 0)
