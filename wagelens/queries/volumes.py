"""Filing volume queries: counts by category, employer and location."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.layout import PETITION_COLUMNS, STATE_COLUMNS
from wagelens.operators import counts, geography
from wagelens.operators.cohorts import ALL, explode_cohorts
from wagelens.operators.columns import present_columns
from wagelens.plans import sections
from wagelens.plans.report import sort_section
from wagelens.queries import sql
from wagelens.queries.tables import appended, load_prepared_filings

_COHORT_NAMES_SQL = "(VALUES ('all'), ('data'), ('data_transfer')) AS names (cohort)"


def _load_value_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return sections.count_cohort_values(load_prepared_filings(spark, data_dir), columns)


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's case count, worker positions and share of all cases."""
    return sections.cohort_totals(load_prepared_filings(spark, data_dir))


COHORT_TOTALS_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, count(present) AS row_count, count(DISTINCT case_number) AS case_count,
    coalesce(sum(workers), 0)::BIGINT AS positions, count(present) - count(workers) AS bad_position_rows,
    100 * case_count / nullif((SELECT count(DISTINCT case_number) FROM clean), 0) AS pct_of_cases
FROM {_COHORT_NAMES_SQL} LEFT JOIN (
    SELECT cohort, case_number, true AS present, {sql.integer("total_worker_positions")} AS workers FROM cohort_rows
) USING (cohort)
GROUP BY cohort"""


def monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's distinct cases per calendar month."""
    return sort_section(
        "monthly_cases", sections.monthly_cases(load_prepared_filings(spark, data_dir))
    )


MONTHLY_CASES_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, strftime(dated, '%Y-%m') AS decision_month, count(DISTINCT case_number) AS case_count
FROM (
    SELECT cohort, case_number,
        if(count(decision_date) OVER (PARTITION BY cohort) > 0, decision_date, received_date) AS dated
    FROM cohort_rows)
WHERE dated IS NOT NULL GROUP BY ALL"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares by status, visa class, full-time flag, positions per case and employer flags."""
    return sections.category_shares(
        _load_value_counts(spark, data_dir, *sections.CATEGORIES[ALL])
    )


CATEGORY_SHARES_SQL = f"""{sql.CLEANING_CTES},
answers AS (
    SELECT 'all' AS cohort, 'visa_class' AS variable, {sql.upper("visa_class")} AS value FROM clean
    UNION ALL SELECT 'all', variable, value FROM clean UNPIVOT (value FOR variable IN (
        case_status, full_time_position, total_worker_positions, h_1b_dependent, support_h1b))
    UNION ALL SELECT cohort, variable, value FROM cohort_rows UNPIVOT (value FOR variable IN (case_status, visa_class))
        WHERE cohort = 'data')
SELECT *, {sql.percent("row_count", "sum(row_count) OVER (PARTITION BY cohort, variable)", 2)} AS pct,
    row_number() OVER (PARTITION BY cohort, variable ORDER BY row_count DESC, value NULLS LAST)::INT AS rank
FROM (SELECT *, count(*) AS row_count FROM answers GROUP BY ALL)"""


def _top_labels_sql(source_sql: str, group_by: str, top_n: str = "40") -> str:
    return f"""{sql.CLEANING_CTES},
ranked AS (
    SELECT {group_by}, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY {group_by}) AS total,
        row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, label) AS place
    FROM (SELECT {group_by}, {sql.label("text")} AS label FROM ({source_sql})) WHERE label IS NOT NULL GROUP BY {group_by}, label)
SELECT {group_by}, least(place, {top_n} + 1)::INT AS rank, if(place > {top_n}, 'Other', label) AS label,
    place > {top_n} AS is_other, sum(n)::BIGINT AS row_count, {sql.percent("sum(n)", "max(total)", 1)} AS pct
FROM ranked GROUP BY ALL"""


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 30 and top 40 occupations by filing count, grouping the rest as Other."""
    return sections.top_occupations(
        counts.count_column_values(
            load_prepared_filings(spark, data_dir), ["soc_title"]
        )
    )


TOP_OCCUPATIONS_SQL = _top_labels_sql(
    "SELECT unnest([30, 40]) AS top_n, soc_title AS text FROM clean", "top_n", "top_n"
)


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's top 40 employers by filing count, grouping the rest as Other."""
    return sections.top_employers(_load_value_counts(spark, data_dir, "employer_name"))


TOP_EMPLOYERS_SQL = _top_labels_sql(
    "SELECT cohort, employer_name AS text FROM cohort_rows", "cohort"
)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's top 40 employer states and worksite states by filing count, grouping the rest as Other."""
    return sections.top_states(_load_value_counts(spark, data_dir, *STATE_COLUMNS))


TOP_STATES_SQL = _top_labels_sql(
    "SELECT * FROM cohort_rows UNPIVOT (text FOR variable IN (employer_state, worksite_state))",
    "cohort, variable",
)


def petition_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of filings with each petition type, overall and among data jobs."""
    filings = load_prepared_filings(spark, data_dir)
    columns = present_columns(filings, PETITION_COLUMNS)
    return sections.petition_flag_shares(
        sections.count_cohort_values(filings, columns), columns
    )


_PETITIONS_SQL = """'new_employment', 'continued_employment', 'change_previous_employment',
    'new_concurrent_employment', 'change_employer', 'amended_petition'"""

PETITION_FLAG_SHARES_SQL = f"""{sql.CLEANING_CTES},
answers AS (SELECT *, true AS present FROM cohort_rows UNPIVOT INCLUDE NULLS (text FOR name IN ({_PETITIONS_SQL}))),
shares AS (
    SELECT cohort, upper(name) AS variable, count(*) FILTER ({sql.number("text")} > 0) AS nonzero_count,
        count(present) AS total_rows, {sql.percent("nonzero_count", "total_rows", 1)} AS pct_nonzero
    FROM (SELECT cohort, unnest([{_PETITIONS_SQL}]) AS name FROM (VALUES ('all'), ('data')) AS names (cohort))
    LEFT JOIN answers USING (cohort, name) GROUP BY cohort, name)
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY pct_nonzero DESC, variable)::INT AS rank FROM shares"""


def flagged_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct employers with the ``h_1b_dependent`` or ``support_h1b`` flag set."""
    return counts.find_flagged_employers(load_prepared_filings(spark, data_dir))


FLAGGED_EMPLOYERS_SQL = f"""{sql.CLEANING_CTES}
SELECT DISTINCT flag, employer_name
FROM clean UNPIVOT (answer FOR flag IN (h_1b_dependent, support_h1b)) WHERE answer = 'Yes'"""


def flagged_employer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employers with each H-1B flag and preview the first 20 per flag."""
    return sections.flagged_employer_summary(load_prepared_filings(spark, data_dir))


FLAGGED_EMPLOYER_SUMMARY_SQL = f"""
SELECT flag, row_number() OVER (PARTITION BY flag ORDER BY employer_name NULLS LAST)::INT AS rank, employer_name,
    count(*) OVER (PARTITION BY flag) AS employer_count
FROM ({FLAGGED_EMPLOYERS_SQL}) QUALIFY rank <= 20"""


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort's filings that comes from its top 40 employers."""
    return sections.employer_concentration(
        _load_value_counts(spark, data_dir, "employer_name")
    )


EMPLOYER_CONCENTRATION_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, count(n) AS employer_count, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (place <= 40), 0)::BIGINT AS top_rows, 100 * top_rows / nullif(total_rows, 0) AS top_pct
FROM {_COHORT_NAMES_SQL} LEFT JOIN (
    SELECT cohort, count(*) AS n, row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC) AS place
    FROM (SELECT cohort, {sql.label("employer_name")} AS employer FROM cohort_rows)
    WHERE employer IS NOT NULL GROUP BY cohort, employer
) USING (cohort)
GROUP BY cohort"""


def compare_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employer and state ranks among data jobs and data transfers with the broader baseline cohorts."""
    return sections.compare_cohorts(
        _load_value_counts(spark, data_dir, "employer_name", *STATE_COLUMNS)
    )


COMPARE_COHORTS_SQL = f"""{sql.CLEANING_CTES},
ranked AS (
    SELECT cohort, variable, label, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY cohort, variable) AS pct,
        row_number() OVER (PARTITION BY cohort, variable ORDER BY n DESC, label) AS place
    FROM (
        SELECT cohort, variable, {sql.label("text")} AS label
        FROM cohort_rows UNPIVOT (text FOR variable IN (employer_name, employer_state, worksite_state)))
    WHERE label IS NOT NULL GROUP BY cohort, variable, label)
SELECT own.cohort, wider.cohort AS baseline, variable, label,
    own.n AS cohort_rows, own.pct AS cohort_pct, own.place AS cohort_rank,
    wider.n AS baseline_rows, wider.pct AS baseline_pct, wider.place AS baseline_rank
FROM ranked AS own JOIN ranked AS wider USING (variable, label)
WHERE own.place <= 40 AND wider.cohort < own.cohort"""


def state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing flows from employer state to worksite state for each cohort."""
    return geography.state_flows(
        explode_cohorts(load_prepared_filings(spark, data_dir)), ["cohort"]
    )


STATE_FLOWS_SQL = f"""{sql.CLEANING_CTES},
flows AS (
    SELECT cohort, {sql.code("employer_state")} AS from_state, {sql.code("worksite_state")} AS to_state,
        count(*) AS row_count
    FROM cohort_rows WHERE from_state IS NOT NULL AND to_state IS NOT NULL GROUP BY ALL)
SELECT there.*,
    100 * there.row_count / sum(there.row_count) OVER (PARTITION BY there.cohort, there.from_state) AS pct_of_origin,
    there.row_count - coalesce(back.row_count, 0) AS net_rows
FROM flows AS there LEFT JOIN flows AS back
    ON there.cohort = back.cohort AND there.from_state = back.to_state AND there.to_state = back.from_state"""


def active_positions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and expiring certified worker positions per state and month."""
    return geography.active_positions(appended(spark, data_dir))


ACTIVE_POSITIONS_BY_MONTH_SQL = f"""
WITH periods AS (
    SELECT DISTINCT case_number, {sql.code("worksite_state")} AS state, begin_date, end_date,
        {sql.integer("total_worker_positions")} AS positions
    FROM ({sql.BOTH_RELEASES})
    WHERE {sql.code("case_status")} = 'CERTIFIED' AND case_number IS NOT NULL AND state IS NOT NULL
        AND positions > 0 AND begin_date <= end_date),
active AS (
    SELECT *, unnest(generate_series(date_trunc('month', begin_date), end_date, INTERVAL 1 MONTH)) AS first_day
    FROM periods)
SELECT state, strftime(first_day, '%Y-%m') AS month, count(*) AS active_periods,
    sum(positions)::BIGINT AS active_positions,
    sum(if(first_day = date_trunc('month', end_date), positions, 0))::BIGINT AS expiring_positions
FROM active GROUP BY ALL"""
