"""Employer queries: track records, trends, entity resolution and similarity."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.text import label
from wagelens.operators import employers, identities
from wagelens.operators.joins import select_non_null_keys
from wagelens.operators.neighbors import find_nearest_neighbors
from wagelens.plans import sections
from wagelens.queries import sql
from wagelens.queries.tables import (
    ALL_RELEASES,
    appended,
    load_employer_identities,
    load_prepared_filings,
)


def year_over_year_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's case count with the previous fiscal year, across all releases."""
    return employers.compute_year_over_year(appended(spark, data_dir, ALL_RELEASES))


YEAR_OVER_YEAR_EMPLOYERS_SQL = f"""
WITH years AS (
    SELECT {sql.label("employer_name")} AS employer, year(decision_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
        count(DISTINCT case_number) AS case_count
    FROM ({sql.EVERY_RELEASE})
    WHERE employer IS NOT NULL AND case_number IS NOT NULL AND decision_date IS NOT NULL GROUP BY ALL)
SELECT this.*, coalesce(earlier.case_count, 0) AS previous_cases, this.case_count / earlier.case_count AS growth_ratio
FROM years AS this LEFT JOIN years AS earlier
    ON this.employer = earlier.employer AND this.fiscal_year = earlier.fiscal_year + 1"""


def employer_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, data jobs, transfers, denials, withdrawals and the median data-job wage per employer."""
    return employers.compute_track_record(load_prepared_filings(spark, data_dir))


EMPLOYER_TRACK_RECORD_SQL = f"""{sql.CLEANING_CTES}
SELECT {sql.label("employer_name")} AS employer, count(DISTINCT case_number) AS all_cases,
    count(DISTINCT case_number) FILTER (cohort = 'data') AS data_cases,
    count(DISTINCT case_number) FILTER (cohort = 'data_transfer') AS data_transfer_cases,
    count(DISTINCT case_number) FILTER ({sql.code("case_status")} = 'DENIED') AS denied_cases,
    count(DISTINCT case_number) FILTER (case_status ILIKE '%withdrawn%') AS withdrawn_cases,
    median(wage) FILTER (cohort = 'data' AND wage > 0) AS median_data_wage,
    max(decision_date) AS last_decision, coalesce(bool_or(h_1b_dependent = 'Yes'), false) AS dependent
FROM cohort_rows WHERE employer IS NOT NULL GROUP BY employer"""


def top_sponsors_by_state_and_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 employers by case count for each analytics role and state, with their median wage."""
    return employers.rank_top_sponsors(load_prepared_filings(spark, data_dir))


TOP_SPONSORS_BY_STATE_AND_ROLE_SQL = f"""{sql.CLEANING_CTES}
SELECT role, state, row_number() OVER (PARTITION BY role, state ORDER BY case_count DESC, employer)::INT AS rank,
    employer, case_count, median_wage
FROM (
    SELECT role, {sql.code("worksite_state")} AS state, {sql.label("employer_name")} AS employer,
        count(DISTINCT case_number) AS case_count, median(wage) FILTER (wage > 0) AS median_wage
    FROM role_rows WHERE cohort = 'all' AND state IS NOT NULL AND employer IS NOT NULL AND case_number IS NOT NULL
    GROUP BY ALL)
QUALIFY rank <= 10"""


def employer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly case counts per employer, with a three-month rolling sum and a running total."""
    return employers.compute_monthly_trend(load_prepared_filings(spark, data_dir))


EMPLOYER_MONTHLY_TREND_SQL = f"""{sql.CLEANING_CTES},
named AS (
    SELECT *, count(decision_date) OVER (PARTITION BY employer) > 0 AS decided
    FROM (SELECT *, {sql.label("employer_name")} AS employer FROM clean) WHERE employer IS NOT NULL),
counted AS (
    SELECT employer, decided, date_trunc('month', if(decided, decision_date, received_date)) AS first_day,
        count(DISTINCT case_number) AS n
    FROM named GROUP BY ALL),
calendar AS (
    SELECT employer, decided, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counted GROUP BY employer, decided)
SELECT employer, strftime(first_day, '%Y-%m') AS month, if(decided, 'decision_date', 'received_date') AS date_column,
    coalesce(n, 0) AS case_count,
    sum(case_count) OVER (PARTITION BY employer ORDER BY first_day ROWS 2 PRECEDING)::BIGINT AS last_three_months,
    sum(case_count) OVER (PARTITION BY employer ORDER BY first_day)::BIGINT AS running_total
FROM calendar LEFT JOIN counted USING (employer, decided, first_day)"""


def employer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employer name pairs at Damerau-Levenshtein distance 1, since such typos split an employer's counts."""
    return identities.find_name_variants(appended(spark, data_dir))


EMPLOYER_NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT {sql.code("employer_name")} AS name, count(*) AS n FROM ({sql.BOTH_RELEASES})
    WHERE name IS NOT NULL GROUP BY name),
cuts AS (
    SELECT name, left(name, i - 1) AS head, name[i] AS letter, name[i + 1:] AS tail
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM names)),
edits AS (
    SELECT name, head || tail AS edited FROM cuts
    UNION ALL SELECT name, head || left(tail, 1) || letter || tail[2:] FROM cuts
    UNION ALL SELECT one.name, another.name FROM cuts AS one JOIN cuts AS another USING (head, tail))
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
FROM edits
JOIN names AS a ON a.name = least(edits.name, edited) JOIN names AS b ON b.name = greatest(edits.name, edited)
WHERE edits.name != edited"""


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants and related employers into connected components linked by shared email addresses."""
    return identities.group_by_shared_email(appended(spark, data_dir))


EMPLOYER_GROUPS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT {sql.code("employer_name")} AS employer, lower({sql.trim("employer_poc_email")}) AS email, count(*) AS n
    FROM ({sql.BOTH_RELEASES}) WHERE employer IS NOT NULL GROUP BY ALL),
links AS (
    SELECT DISTINCT one.employer, another.employer AS other
    FROM contacts AS one JOIN contacts AS another USING (email) WHERE contains(email, '@')),
reached AS (
    SELECT employer, employer AS origin FROM contacts
    UNION SELECT other, origin FROM reached JOIN links USING (employer) WHERE origin < other)
SELECT employer, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
    sum(n) OVER (PARTITION BY group_name)::BIGINT AS group_rows
FROM (SELECT employer, min(origin) AS group_name FROM reached GROUP BY employer)
JOIN (SELECT employer, sum(n) AS n FROM contacts GROUP BY employer) USING (employer)"""


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employer's name variants to one entity by matching on names, addresses and contacts."""
    return load_employer_identities(spark, data_dir)


def top_resolved_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top 40 employers by filing count after entity resolution."""
    identities_df = load_employer_identities(spark, data_dir)
    name_counts_df = sections.count_cohort_values(
        load_prepared_filings(spark, data_dir), ["employer_name"]
    )
    return sections.top_employers(
        identities.with_canonical_names(name_counts_df, identities_df, "value")
    )


def similar_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbors by occupation mix for each employer with 20+ filings, to expand outreach lists."""
    employer_occupations_df = select_non_null_keys(
        appended(spark, data_dir),
        employer=label("employer_name", "upper"),
        occupation=label("soc_title", "upper"),
    )
    return find_nearest_neighbors(
        employer_occupations_df, "employer", "occupation", k=5, min_rows=20
    )
