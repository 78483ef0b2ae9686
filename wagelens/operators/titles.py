"""Normalization of free-text job titles into a standard title and seniority level, and wages per level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.filings import count_cases
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.joins import select_non_null_keys, hint_shuffle_join
from wagelens.operators.quantiles import compute_quantiles
from wagelens.sources.scratch import materialize

# Seniority levels in ascending order, each with its title prefixes and grade suffixes.
SENIORITY_LEVELS = {
    "entry": (("JUNIOR", "JR", "ENTRY LEVEL"), ("I", "1")),
    "mid": (("INTERMEDIATE", "MID LEVEL"), ("II", "2")),
    "senior": (("SENIOR", "SR"), ("III", "3")),
    "lead": (("LEAD", "STAFF"), ("IV", "4")),
    "principal": (("PRINCIPAL", "DISTINGUISHED"), ("V", "5")),
}
UNSTATED_LEVEL = "unstated"

# Text after a bracket, a quote, or a space-delimited dash or slash names a team, a location or a requisition.
_TRAILING_REMARK_PATTERN = r'(?sU)(?<=\w)\W*?([(\[<"]|\s[\p{Pd}/\\|]\s).*'

_LEVEL_PREFIX_PATTERN = "^({}) ".format(
    "|".join(prefix for prefixes, _ in SENIORITY_LEVELS.values() for prefix in prefixes)
)
_GRADE_SUFFIX_PATTERN = " ({})(?=,|$)".format(
    "|".join(grade for _, grades in SENIORITY_LEVELS.values() for grade in grades)
)


def with_standard_title(df: DataFrame, column: str = "job_title") -> DataFrame:
    """Add the uppercase ``title``, ``level`` and ``level_rank`` (0 if unstated). Rows with blank titles are dropped.

    ``Sr. Engineer, Software (Req 12)`` becomes a senior ``SOFTWARE ENGINEER``: a comma after a single word introduces
    the specialty, which is moved to the front. After several words it introduces a team, which is dropped. If a title
    has both a level prefix and a grade suffix, the higher level is used.
    """
    without_remark = F.regexp_replace(F.upper(column), _TRAILING_REMARK_PATTERN, "")
    without_punctuation = F.regexp_replace(without_remark, r"[^\p{L}\p{N}&+#',]+", " ")
    normalized = F.nullif(
        F.btrim(F.regexp_replace(without_punctuation, " ?,[ ,]*", ","), F.lit(" ,")),
        F.lit(""),
    )
    parts = F.split(
        F.regexp_replace(
            "tidy_title", f"{_LEVEL_PREFIX_PATTERN}|{_GRADE_SUFFIX_PATTERN}", ""
        ),
        ",",
    )
    title = F.concat_ws(" ", F.when(~parts[0].contains(" "), F.get(parts, 1)), parts[0])
    rank = F.greatest(
        _extract_level_rank(_LEVEL_PREFIX_PATTERN, 0),
        _extract_level_rank(_GRADE_SUFFIX_PATTERN, 1),
        F.lit(0),
    )
    title_cols = {
        "title": title,
        "level": F.get(F.lit([UNSTATED_LEVEL, *SENIORITY_LEVELS]), rank),
        "level_rank": rank,
    }
    return (
        select_non_null_keys(df, "*", tidy_title=normalized)
        .withColumns(title_cols)
        .drop("tidy_title")
    )


def _extract_level_rank(pattern: str, affix_index: int) -> Column:
    ranks = {
        affix: rank
        for rank, affixes in enumerate(SENIORITY_LEVELS.values(), start=1)
        for affix in affixes[affix_index]
    }
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    return F.try_element_at(rank_map, F.regexp_extract("tidy_title", pattern, 1))


def build_pay_ladders(cleaned_df: DataFrame) -> DataFrame:
    """Return per standard title and level the case count, the number ``n`` of positive wages and their exact median.

    ``step_ratio`` divides that median by the median of the title's next lower stated level.
    """
    group_keys = ["title", "level", "level_rank"]
    wage = F.when(F.col(WAGE_COLUMN) > 0, F.col(WAGE_COLUMN)).alias("wage")
    titles_df = materialize(
        with_standard_title(cleaned_df).select(*group_keys, "case_number", wage),
        "standard-titles",
    )
    medians_df = compute_quantiles(
        hint_shuffle_join(titles_df), "wage", {"median_wage": 50}, group_keys
    )
    stated_level_median = F.when(F.col("level_rank") > 0, F.col("median_wage"))
    lower_levels_window = (
        Window.partitionBy("title")
        .orderBy("level_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        titles_df.groupBy(*group_keys)
        .agg(count_cases().alias("case_count"))
        .join(hint_shuffle_join(medians_df), group_keys, "left")
        .fillna(0, "n")
        .withColumn(
            "step_ratio",
            stated_level_median
            / F.last(stated_level_median, ignorenulls=True).over(lower_levels_window),
        )
    )
