"""Date parsing and calendar keys, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches years 1678 to 2261. Dates outside this range are placeholders or typos, and overflow pandas timestamps.
_YEAR_PATTERN = (
    "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_ISO_DATE_PATTERN = (
    rf"(?U)^\s*+({_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9](?: {_TIME_PATTERN})?)\s*+\z"
)
_US_DATE_PATTERN = rf"(?U)^\s*+([0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN})\s*+\z"

FISCAL_YEAR_FIRST_MONTH = 10


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]`` or ``M/d/yyyy`` as ``timestamp_ntz``; return null otherwise."""
    iso = F.regexp_extract(text, _ISO_DATE_PATTERN, 1)
    us = F.regexp_replace(
        F.regexp_extract(text, _US_DATE_PATTERN, 1), "(.+)/(.+)/(.+)", "$3-$1-$2"
    )
    return F.coalesce(iso.try_cast("timestamp_ntz"), us.try_cast("timestamp_ntz"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def month_start(moment: Column | str) -> Column:
    """Truncate to the first day of the month. Group by this and format afterwards; it is cheaper than a string key."""
    return F.trunc(moment, "month")


def month_key(moment: Column | str) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.date_format(F.to_date(moment), "yyyy-MM")


def month_range(start_month: Column | str, end_month: Column | str) -> Column:
    """Return the month start dates in ``[start_month, end_month)``, or only ``start_month`` if the end is null."""
    return F.sequence(
        start_month,
        F.coalesce(F.add_months(end_month, -1), start_month),
        F.expr("INTERVAL 1 MONTH"),
    )


def fiscal_year(moment: Column | str) -> Column:
    """Return the fiscal year, which starts on October 1 of the previous calendar year."""
    return F.year(moment) + (F.month(moment) >= FISCAL_YEAR_FIRST_MONTH).cast("int")


def to_the_second(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which shifts times in a DST gap."""
    return F.substring_index(moment.cast("string"), ".", 1)
