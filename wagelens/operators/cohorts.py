"""The report's three nested cohorts: all filings, the wanted (data) jobs, and transfers among those."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import is_transfer, is_target_job
from wagelens.settings import DEFAULTS, TitleRules

ALL, DATA, DATA_TRANSFER = COHORTS = ("all", "data", "data_transfer")

# The cohorts are nested, so one number says which a filing is in: the first 1, 2 or 3 of them.
COHORT_DEPTH = "cohort_depth"


def tag_cohorts(
    df: DataFrame, titles: TitleRules = DEFAULTS.titles, strict: bool = False
) -> DataFrame:
    """Add ``cohort_depth``. With ``strict``, a data job whose transfer count is no integer stops the job."""
    depth = F.when(~is_target_job(titles), 1).when(is_transfer(strict), 3).otherwise(2)
    return df.withColumn(COHORT_DEPTH, depth)


def in_cohort(cohort: str) -> Column:
    """Whether a tagged filing is in this cohort."""
    return F.col(COHORT_DEPTH) > COHORTS.index(cohort)


def explode_cohorts(tagged: DataFrame, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """One row per tagged row and ``cohort`` that it is in, so that one scan and one shuffle serve all cohorts."""
    at_depth = [
        [name for name in COHORTS[:depth] if name in cohorts] for depth in (1, 2, 3)
    ]
    names = F.element_at(F.lit(at_depth), F.col(COHORT_DEPTH))
    return tagged.withColumn("cohort", F.explode(names)).drop(COHORT_DEPTH)
