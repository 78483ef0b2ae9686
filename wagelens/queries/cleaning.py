"""Row-level transformations that feed the analyses: wage annualization, outlier filtering, cohorts and roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.pay import annualize
from wagelens.layout import AMOUNT_COLUMN, UNIT_COLUMN, WAGE_COLUMN
from wagelens.operators import cleaning, roles
from wagelens.operators.cleaning import (
    PAY_AMOUNT,
    PAY_UNIT,
    STANDALONE_ANNUAL_THRESHOLD,
)
from wagelens.plans.releases import build_cohorts
from wagelens.queries import sql
from wagelens.queries.tables import MAIN, appended, table
from wagelens.sources.scratch import create_scratch_folder


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fiscal year's releases, add the annual wage, and drop rows whose pay is an outlier for its unit."""
    return cleaning.clean(appended(spark, data_dir))


CLEAN_FILINGS_SQL = f"{sql.CLEANING_CTES} SELECT * EXCLUDE (wage), wage AS offered_wage_annual_usd FROM clean"


def annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and annualize each filing's free-text pay, with and without correcting mislabeled pay units."""
    amount, unit = F.col(PAY_AMOUNT), F.col(PAY_UNIT)
    return cleaning.with_pay(table(spark, data_dir, MAIN)).select(
        "case_number",
        AMOUNT_COLUMN,
        UNIT_COLUMN,
        amount.alias("amount"),
        unit.alias("unit"),
        annualize(amount, unit).alias("annual_uncorrected"),
        annualize(amount, unit, STANDALONE_ANNUAL_THRESHOLD).alias("annual_corrected"),
    )


ANNUAL_WAGES_SQL = f"""
SELECT *, amount * {sql.ANNUALIZATION_FACTOR} AS annual_uncorrected,
    if(amount > 60000, amount, amount * {sql.ANNUALIZATION_FACTOR}) AS annual_corrected
FROM (
    SELECT case_number, wage_rate_of_pay_from, wage_unit_of_pay, {sql.WAGE_AMOUNT} AS amount, {sql.UNIT} AS unit
    FROM filings)"""


def add_annual_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the annual wage column to the main release without dropping any rows."""
    return cleaning.add_annual_wage(table(spark, data_dir, MAIN))


ADD_ANNUAL_WAGE_SQL = f"""{sql.build_cleaning_ctes("SELECT * FROM filings")}
SELECT * EXCLUDE (amount, unit), if(amount > 60000, amount, amount * {sql.ANNUALIZATION_FACTOR}) AS offered_wage_annual_usd
FROM parsed"""


def wage_cap_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter wage outliers using custom caps. The third cap demonstrates that a misspelled unit is ignored."""
    cap_overrides = {"hour": 500, "Year": 2_000_000, "biweekly": 100}
    return cleaning.filter_wage_outliers(table(spark, data_dir, MAIN), cap_overrides)


WAGE_CAP_OVERRIDES_SQL = f"""
SELECT * FROM filings WHERE NOT coalesce({sql.WAGE_AMOUNT} > CASE {sql.UNIT}
    WHEN 'HOUR' THEN 500 WHEN 'WEEK' THEN 10000 WHEN 'BI-WEEKLY' THEN 50000
    WHEN 'MONTH' THEN 250000 WHEN 'YEAR' THEN 2000000 END, false)"""


def wage_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by pay unit and cleaning outcome, such as dropped, corrected or left with a null wage."""
    return cleaning.audit_cleaning(appended(spark, data_dir))


WAGE_CLEANING_AUDIT_SQL = f"""{sql.CLEANING_CTES}
SELECT coalesce(unit, 'UNKNOWN') AS unit, outcome, count(*) AS row_count,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT unit, amount, CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN amount > {sql.WAGE_CAP} THEN 'dropped'
        WHEN amount > 50000 AND unit IS DISTINCT FROM 'YEAR' THEN 'corrected'
        WHEN unit IS NULL THEN 'no_unit'
        ELSE 'annualized' END AS outcome
    FROM parsed)
GROUP BY ALL"""


def cohort_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned filings in each cohort, and report data jobs with an unparseable transfer count."""
    cohorts_df = build_cohorts(
        [appended(spark, data_dir)], create_scratch_folder(spark, "cohorts")
    )
    return cohorts_df.select(
        "cohort",
        "case_number",
        "job_title",
        "soc_title",
        "change_employer",
        "employer_name",
        WAGE_COLUMN,
    )


COHORT_FILINGS_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, case_number, job_title, soc_title, change_employer, employer_name, wage AS offered_wage_annual_usd
FROM cohort_rows"""


def role_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add data analyst, data scientist and business analyst flags based on each filing's job and SOC titles."""
    return roles.add_role_flags(
        table(spark, data_dir, MAIN).select("case_number", "job_title", "soc_title")
    )


ROLE_FLAGS_SQL = (
    f"SELECT case_number, job_title, soc_title, {sql.ROLE_FLAGS} FROM filings"
)


def role_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive annual wages offered for each analytics role."""
    return roles.explode_role_wages(clean_filings(spark, data_dir)).select(
        "role", "case_number", "wage"
    )


ROLE_WAGES_SQL = f"{sql.CLEANING_CTES} SELECT role, case_number, wage FROM role_rows WHERE cohort = 'all' AND wage > 0"
