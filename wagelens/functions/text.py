"""Text normalization, tokenization and predicate helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

type Case = Literal["upper", "lower"] | None


def normalize_text(text: Column | str, case: Case = None) -> Column:
    """Trim Unicode whitespace and optionally convert to uppercase or lowercase."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return {"upper": F.upper, "lower": F.lower}[case](trimmed) if case else trimmed


def label(text: Column | str, case: Case = None) -> Column:
    """Normalize text for use as a grouping key, converting blank strings to null."""
    return F.nullif(normalize_text(text, case), F.lit(""))


def email_address(text: Column | str) -> Column:
    """Trim and lowercase an email address; return null for placeholders without an ``@``, such as ``none``."""
    return F.when(F.contains(text, F.lit("@")), normalize_text(text, "lower"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is never null, so it is safe to negate."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, splitting on non-letter characters."""
    normalized = F.lower(F.regexp_replace(text, r"\P{L}+", " "))
    return F.array_remove(F.split(normalized, " "), "")


def word_bigrams(tokens: Column | str) -> Column:
    """Return the space-separated bigrams of a token array."""
    next_tokens = F.slice(tokens, 2, F.array_size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    return F.array_compact(bigrams)


def matching_names(named_conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Avoid array_compact: it lacks codegen support and would force interpreted evaluation of all the conditions.
    names = F.array(
        *(F.when(condition, name).otherwise("") for name, condition in named_conditions)
    )
    return F.array_remove(names.cast("array<string>"), "")
