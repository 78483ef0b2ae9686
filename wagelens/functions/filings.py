"""Predicates and aggregate expressions over the standard filing columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.numbers import lenient_int, strict_int
from wagelens.functions.text import any_of, normalize_text
from wagelens.layout import STATE_COLUMNS
from wagelens.settings import Role, TitleRules


def has_occupation(occupations: Iterable[str]) -> Column:
    """Check whether the trimmed occupation name is in ``occupations``, ignoring case."""
    return any_of(
        [
            normalize_text("soc_title", "lower").isin(
                [name.lower() for name in occupations]
            )
        ]
    )


def has_keyword(keywords: Iterable[str]) -> Column:
    """Check whether the job title contains any literal keyword, ignoring case. Always true if there are no keywords."""
    title = F.lower("job_title")
    conditions = [title.contains(keyword.lower()) for keyword in keywords]
    return any_of(conditions) if conditions else F.lit(True)


def is_target_job(title_rules: TitleRules) -> Column:
    """Check whether the filing matches a target occupation or job title keyword."""
    return has_keyword(title_rules.keywords) | has_occupation(title_rules.occupations)


def is_transfer(strict: bool = False) -> Column:
    """Check whether any worker changes employer. A non-integer count yields null, or raises in strict mode."""
    return (strict_int if strict else lenient_int)("change_employer") > 0


def is_in_states(states: Iterable[str]) -> Column:
    """Check whether the worksite or employer state is in ``states``, which must be uppercase codes."""
    codes = list(states)
    return any_of(
        normalize_text(column, "upper").isin(codes) for column in STATE_COLUMNS
    )


def is_yes(column: str) -> Column:
    """Check whether an employer attestation column is exactly ``Yes``."""
    return F.col(column).eqNullSafe("Yes")


def has_role(role: Role, job_title: Column, occupation: Column) -> Column:
    """Check whether the job title or occupation matches the role, ignoring case but without trimming."""
    job_title, occupation = F.lower(job_title), F.lower(occupation)
    return any_of(
        [job_title.contains(phrase.lower()) for phrase in role.title_contains]
        + [occupation.startswith(phrase.lower()) for phrase in role.occupation_starts]
    )


def count_cases(case_column: Column | str = "case_number") -> Column:
    """Count distinct cases. Spark shuffles by grouping key and case, which spreads skewed keys across partitions."""
    return F.count_distinct(case_column)


def sum_positions(strict: bool = False) -> Column:
    """Sum the requested worker positions. Non-integer counts are ignored, or raise in strict mode."""
    return F.coalesce(
        F.sum((strict_int if strict else lenient_int)("total_worker_positions")),
        F.lit(0),
    )
