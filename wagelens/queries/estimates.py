"""Approximate aggregations with known error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.text import label
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.cohorts import COHORT_DEPTH, explode_cohorts
from wagelens.operators.employers import with_employer_key
from wagelens.operators.joins import select_non_null_keys
from wagelens.operators.sketches import approx_frequent_items, approx_quantile_table
from wagelens.plans.running_figures import CaseSketches
from wagelens.queries.tables import FISCAL_YEAR_RELEASES, load_prepared_filings, table
from wagelens.sources.scratch import create_scratch_folder


def approx_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and employers by month and state, within 5%, from sketches stored per release."""
    sketches = CaseSketches(spark, create_scratch_folder(spark, "case-sketches"))
    for name in FISCAL_YEAR_RELEASES:
        sketches.add(table(spark, data_dir, name), name)
    return sketches.estimates()


def approx_wage_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wage deciles by cohort and occupation, with a rank error of at most one percentile."""
    wages_df = select_non_null_keys(
        load_prepared_filings(spark, data_dir),
        COHORT_DEPTH,
        WAGE_COLUMN,
        occupation=label("soc_title"),
    )
    return approx_quantile_table(
        explode_cohorts(wages_df), WAGE_COLUMN, by=["cohort", "occupation"]
    )


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter employers (about 0.4% or more of a cohort) without keeping a counter for every name."""
    return approx_frequent_items(
        explode_cohorts(with_employer_key(load_prepared_filings(spark, data_dir))),
        "employer",
        by=["cohort"],
    )
