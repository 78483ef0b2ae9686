"""Report queries: the full report, and stored metrics that are updated incrementally with each release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.plans.report import export_report, write_report
from wagelens.plans.running_figures import MonthlyMetrics
from wagelens.queries import sql, volumes, wages
from wagelens.queries.tables import FISCAL_YEAR_RELEASES, MAIN, NEXT, table
from wagelens.sources.scratch import create_scratch_folder


def combined_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for a fiscal year that spans two releases with different schemas."""
    return write_report(
        {name: table(spark, data_dir, name) for name in FISCAL_YEAR_RELEASES},
        create_scratch_folder(spark, "report"),
    )


# SQL query and key columns for each section. Sections sort by key unless overridden in _SECTION_SORT_ORDERS.
_SECTION_QUERIES = {
    "cohort_totals": (volumes.COHORT_TOTALS_SQL, ["cohort"]),
    "monthly_cases": (volumes.MONTHLY_CASES_SQL, ["cohort", "decision_month"]),
    "category_shares": (volumes.CATEGORY_SHARES_SQL, ["cohort", "variable", "value"]),
    "top_occupations": (volumes.TOP_OCCUPATIONS_SQL, ["top_n", "rank"]),
    "top_employers": (volumes.TOP_EMPLOYERS_SQL, ["cohort", "rank"]),
    "top_states": (volumes.TOP_STATES_SQL, ["cohort", "variable", "rank"]),
    "petition_flag_shares": (volumes.PETITION_FLAG_SHARES_SQL, ["cohort", "variable"]),
    "flagged_employer_summary": (
        volumes.FLAGGED_EMPLOYER_SUMMARY_SQL,
        ["flag", "rank"],
    ),
    "wage_deciles": (wages.WAGE_DECILES_SQL, ["percentile"]),
    "wage_summary": (wages.WAGE_SUMMARY_SQL, []),
    "wage_box_stats": (wages.WAGE_BOX_STATS_SQL, []),
    "best_worst_paid_occupations": (
        wages.BEST_WORST_PAID_OCCUPATIONS_SQL,
        ["min_count", "side", "rank"],
    ),
    "role_wage_deciles": (wages.ROLE_WAGE_DECILES_SQL, ["cohort", "percentile"]),
    "role_wage_box_stats": (wages.ROLE_WAGE_BOX_STATS_SQL, ["cohort", "role"]),
}
_SECTION_SORT_ORDERS = {
    "category_shares": "cohort, variable, rank",
    "petition_flag_shares": "cohort, rank",
    "best_worst_paid_occupations": "min_count, side = 'bottom', rank",
    "role_wage_box_stats": "cohort, role = 'Business Analyst', role",
}


def _item_sql(key_columns: list[str]) -> str:
    return (
        " || '|' || ".join(f"coalesce({name}::VARCHAR, 'null')" for name in key_columns)
        or "''"
    )


def _unpivot_section_sql(section: str, query: str, key_columns: list[str]) -> str:
    is_text = (
        "measure IN ('label', 'is_other', 'employer_name', 'value_fmt', 'soc_title')"
    )
    return f"""
SELECT '{section}' AS section, item, measure,
    if({is_text}, NULL, cell)::DOUBLE AS number_value, if({is_text}, cell, NULL) AS text_value
FROM (SELECT {_item_sql(key_columns)} AS item, COLUMNS(lambda name: name NOT IN {key_columns})::VARCHAR FROM ({query}))
UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS(* EXCLUDE (item))))"""


COMBINED_REPORT_SQL = " UNION ALL ".join(
    _unpivot_section_sql(name, *section) for name, section in _SECTION_QUERIES.items()
)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fiscal year's report as sorted CSV tables, and return the line number of each row."""
    return export_report(
        {name: table(spark, data_dir, name) for name in FISCAL_YEAR_RELEASES},
        create_scratch_folder(spark, "report"),
    )


REPORT_EXPORT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS section, row_number() OVER (ORDER BY {_SECTION_SORT_ORDERS.get(name, ", ".join(key_columns) or "n")}) AS line,
    {_item_sql(key_columns)} AS item
FROM ({query})""" for name, (query, key_columns) in _SECTION_QUERIES.items())


def release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for a single release: volumes, shares, top employers and wages for each cohort."""
    return write_report(
        {MAIN: table(spark, data_dir, MAIN)}, create_scratch_folder(spark, "report")
    )


RELEASE_REPORT_SQL = COMBINED_REPORT_SQL.replace(
    sql.BOTH_RELEASES, "SELECT * FROM filings"
)


def incremental_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly metrics for the main release, then add the next, recomputing only the affected months."""
    monthly_metrics = MonthlyMetrics(
        spark, create_scratch_folder(spark, "monthly-figures")
    )
    for name in FISCAL_YEAR_RELEASES:
        monthly_metrics.add(table(spark, data_dir, name), name)
    return (
        monthly_metrics.figures()
        .withColumn("updated", F.array_contains("releases", NEXT))
        .drop("releases")
    )


INCREMENTAL_REPORT_UPDATE_SQL = f"""
{sql.build_cleaning_ctes("SELECT *, false AS later FROM filings UNION ALL BY NAME SELECT *, true AS later FROM filings_next")}
SELECT cohort, strftime(decision_date, '%Y-%m') AS decision_month, count(*) AS row_count,
    count(DISTINCT case_number) AS case_count, median(wage) AS median_wage, bool_or(later) AS updated
FROM cohort_rows WHERE decision_date IS NOT NULL GROUP BY ALL"""
