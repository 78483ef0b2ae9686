"""Wage queries: the distribution of offered annual wages, overall and by occupation, role, state and employer."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.text import label
from wagelens.layout import WAGE_COLUMN
from wagelens.operators import wages
from wagelens.operators.cohorts import explode_cohorts
from wagelens.operators.joins import select_non_null_keys
from wagelens.operators.titles import build_pay_ladders
from wagelens.operators.trimming import trim_outliers
from wagelens.plans import sections
from wagelens.queries import sql
from wagelens.queries.tables import ALL_RELEASES, load_prepared_filings

_QUARTILES_SQL = "quantile_cont(wage, 0.25) AS q1, quantile_cont(wage, 0.5) AS median, quantile_cont(wage, 0.75) AS q3"
_DECILES_SQL = (
    "quantile_cont(wage, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])"
)
_LOW_FENCE_SQL = "q1 - 1.5 * (q3 - q1)"
_HIGH_FENCE_SQL = "q3 + 1.5 * (q3 - q1)"
_BOX_SQL = f"""count(*) AS n, q1, median, q3,
    least(q1, min(wage) FILTER (wage >= {_LOW_FENCE_SQL})) AS whisker_low,
    greatest(q3, max(wage) FILTER (wage <= {_HIGH_FENCE_SQL})) AS whisker_high,
    count(*) FILTER (wage NOT BETWEEN {_LOW_FENCE_SQL} AND {_HIGH_FENCE_SQL}) AS outlier_count"""


def _load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sections.select_offers(load_prepared_filings(spark, data_dir))


def wage_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact annual wage deciles, as both numbers and formatted strings."""
    return sections.wage_deciles(_load_offers(spark, data_dir))


WAGE_DECILES_SQL = f"""{sql.CLEANING_CTES}
SELECT *, format('{{:,}}', round_even(value, 0)::HUGEINT) AS value_fmt
FROM (SELECT unnest(range(0, 101, 10))::INT AS percentile, unnest({_DECILES_SQL}) AS value FROM clean)
WHERE value IS NOT NULL"""


def wage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the annual wage: count, mean, standard deviation, min, max and quartiles."""
    return sections.wage_summary(_load_offers(spark, data_dir))


WAGE_SUMMARY_SQL = f"""{sql.CLEANING_CTES}
SELECT count(wage) AS n, avg(wage) AS mean, stddev_samp(wage) AS stddev,
    min(wage) AS min_wage, {_QUARTILES_SQL}, max(wage) AS max_wage
FROM clean"""


def wage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's wage histogram in $10,000 bins, with cumulative percentages."""
    return wages.wage_histogram(
        explode_cohorts(load_prepared_filings(spark, data_dir)), ["cohort"]
    )


WAGE_HISTOGRAM_SQL = f"""{sql.CLEANING_CTES},
bands AS (
    SELECT range AS wage_from, lead(range) OVER (ORDER BY range) AS wage_below FROM range(0, 300001, 10000))
SELECT cohort, wage_from, wage_below, count(*) AS row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY cohort) AS pct,
    100 * sum(row_count) OVER (PARTITION BY cohort ORDER BY wage_from) / sum(row_count) OVER (PARTITION BY cohort)
        AS cumulative_pct
FROM cohort_rows JOIN bands ON wage >= wage_from AND (wage < wage_below OR wage_below IS NULL)
GROUP BY cohort, wage_from, wage_below"""


def wage_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics over all annual wages."""
    return sections.wage_box_stats(_load_offers(spark, data_dir))


WAGE_BOX_STATS_SQL = f"""{sql.CLEANING_CTES}
SELECT {_BOX_SQL} FROM clean, (SELECT {_QUARTILES_SQL} FROM clean) WHERE wage IS NOT NULL GROUP BY q1, median, q3"""


def wage_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the filings whose annual wage falls outside the box plot whiskers."""
    return sections.wage_box_outliers(load_prepared_filings(spark, data_dir))


WAGE_BOX_OUTLIERS_SQL = f"""{sql.CLEANING_CTES}
SELECT case_number, employer_name, soc_title, wage, if(wage < q1, 'low', 'high') AS side
FROM clean, (SELECT {_QUARTILES_SQL} FROM clean) WHERE wage NOT BETWEEN {_LOW_FENCE_SQL} AND {_HIGH_FENCE_SQL}"""


def occupation_median_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median annual wage of each occupation with at least 50 non-null wages."""
    return wages.compute_group_medians(load_prepared_filings(spark, data_dir))


OCCUPATION_MEDIAN_WAGES_SQL = f"""{sql.CLEANING_CTES}
SELECT title AS soc_title, count(wage) AS n, median(wage) AS median_annual
FROM (SELECT {sql.label("soc_title")} AS title, wage FROM clean)
WHERE title IS NOT NULL GROUP BY title HAVING n >= 50"""


def best_worst_paid_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top and bottom ten occupations by median wage, at minimum sample sizes of 50 and 500."""
    return sections.best_worst_paid_occupations(_load_offers(spark, data_dir))


BEST_WORST_PAID_OCCUPATIONS_SQL = f"""
SELECT min_count, side,
    row_number() OVER (PARTITION BY min_count, side ORDER BY direction * median_annual, soc_title)::INT AS rank,
    soc_title, n, median_annual
FROM ({OCCUPATION_MEDIAN_WAGES_SQL}) JOIN (VALUES (50), (500)) AS sizes (min_count) ON n >= min_count,
    (VALUES ('top', -1), ('bottom', 1)) AS sides (side, direction)
QUALIFY rank <= 10"""


def role_wage_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage deciles with one column per analytics role, overall and among transfers."""
    return sections.role_wage_deciles(_load_offers(spark, data_dir))


ROLE_WAGE_DECILES_SQL = f"""{sql.CLEANING_CTES}
SELECT cohort, unnest(range(0, 101, 10))::INT AS percentile,
    unnest({_DECILES_SQL} FILTER (wage > 0 AND data_analyst)) AS data_analyst,
    unnest({_DECILES_SQL} FILTER (wage > 0 AND data_scientist)) AS data_scientist,
    unnest({_DECILES_SQL} FILTER (wage > 0 AND business_analyst)) AS business_analyst
FROM (VALUES ('all'), ('data_transfer')) AS names (cohort) LEFT JOIN flagged_rows USING (cohort) GROUP BY cohort"""


def role_wage_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage box plot statistics per analytics role, overall and among transfers."""
    return sections.role_wage_box_stats(_load_offers(spark, data_dir))


ROLE_WAGE_BOX_STATS_SQL = f"""{sql.CLEANING_CTES},
offers AS (SELECT cohort, role, wage FROM role_rows WHERE wage > 0 AND cohort != 'data')
SELECT cohort, role, {_BOX_SQL}
FROM offers JOIN (SELECT cohort, role, {_QUARTILES_SQL} FROM offers GROUP BY ALL) USING (cohort, role)
GROUP BY cohort, role, q1, median, q3"""


def transfer_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median wage of employer transfers with the overall median for each analytics role."""
    return sections.compute_transfer_wage_premium(_load_offers(spark, data_dir))


TRANSFER_WAGE_PREMIUM_SQL = f"""{sql.CLEANING_CTES}
SELECT role, count(wage) FILTER (cohort = 'all') AS n_all, median(wage) FILTER (cohort = 'all') AS median_all,
    count(wage) FILTER (cohort = 'data_transfer') AS n_transfer,
    median(wage) FILTER (cohort = 'data_transfer') AS median_transfer, median_transfer / median_all AS median_ratio
FROM (VALUES ('Data Analyst'), ('Data Scientist'), ('Business Analyst')) AS names (role)
LEFT JOIN (SELECT * FROM role_rows WHERE wage > 0) USING (role) GROUP BY role"""


def wage_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage quartiles by occupation and worksite state, with subtotals for each and a grand total."""
    return wages.wage_benchmarks(load_prepared_filings(spark, data_dir))


WAGE_BENCHMARKS_SQL = f"""{sql.CLEANING_CTES}
SELECT ['occupation_state', 'occupation', 'state', 'total'][grouping(occupation, state) + 1] AS level,
    occupation, state, count(wage) AS n, {_QUARTILES_SQL}
FROM (SELECT {sql.label("soc_title")} AS occupation, {sql.code("worksite_state")} AS state, wage FROM clean)
WHERE occupation IS NOT NULL AND state IS NOT NULL GROUP BY CUBE (occupation, state) HAVING n >= 50"""


def wage_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's wage percentile rank, within its occupation and overall."""
    return wages.wage_percentile_ranks(load_prepared_filings(spark, data_dir))


WAGE_PERCENTILE_RANKS_SQL = f"""{sql.CLEANING_CTES}
SELECT *, 100 * cume_dist() OVER (PARTITION BY occupation ORDER BY wage) AS occupation_pct,
    100 * cume_dist() OVER (ORDER BY wage) AS overall_pct
FROM (SELECT case_number, {sql.label("soc_title")} AS occupation, wage FROM clean)
WHERE occupation IS NOT NULL AND wage > 0"""


def employer_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's pay relative to the market median for the same occupation and state."""
    return wages.compute_employer_pay_index(load_prepared_filings(spark, data_dir))


EMPLOYER_PAY_INDEX_SQL = f"""{sql.CLEANING_CTES},
offers AS (
    SELECT {sql.label("employer_name")} AS employer, {sql.label("soc_title")} AS occupation,
        {sql.code("worksite_state")} AS state, wage
    FROM clean WHERE wage > 0 AND employer IS NOT NULL AND occupation IS NOT NULL AND state IS NOT NULL)
SELECT employer, count(*) AS n, count(DISTINCT (occupation, state)) AS market_count, median(ratio) AS pay_index
FROM (SELECT *, wage / median(wage) OVER (PARTITION BY occupation, state) AS ratio FROM offers) GROUP BY employer"""


def iterative_wage_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each occupation's typical wage range by iteratively removing IQR outliers until none remain."""
    offers = select_non_null_keys(
        load_prepared_filings(spark, data_dir),
        WAGE_COLUMN,
        occupation=label("soc_title"),
    )
    trimmed_stats = trim_outliers(offers, WAGE_COLUMN, "occupation")
    return trimmed_stats.withColumnsRenamed(
        {"minimum": "min_wage", "median": "median_wage", "maximum": "max_wage"}
    )


ITERATIVE_WAGE_TRIMMING_SQL = f"""{sql.CLEANING_CTES},
trimmed AS (
    SELECT {sql.label("soc_title")} AS occupation, 0 AS rounds, count(*) AS n_start, list(wage) AS wages
    FROM clean WHERE occupation IS NOT NULL AND wage IS NOT NULL GROUP BY occupation
    UNION ALL
    SELECT occupation, rounds + 1, n_start, kept FROM (
        SELECT *, list_filter(wages, lambda wage: wage BETWEEN {_LOW_FENCE_SQL} AND {_HIGH_FENCE_SQL}) AS kept
        FROM (
            SELECT *, list_aggregate(wages, 'quantile_cont', 0.25) AS q1,
                list_aggregate(wages, 'quantile_cont', 0.75) AS q3
            FROM trimmed))
    WHERE len(kept) < len(wages))
SELECT occupation, rounds, n_start, len(wages) AS n_kept,
    list_min(wages) AS min_wage, list_median(wages) AS median_wage, list_max(wages) AS max_wage
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY occupation)"""


def like_for_like_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year wage growth per occupation, overall and for matched employer-state pairs."""
    return wages.compute_wage_growth(
        load_prepared_filings(spark, data_dir, ALL_RELEASES)
    )


LIKE_FOR_LIKE_WAGE_GROWTH_SQL = f"""{sql.build_cleaning_ctes(sql.EVERY_RELEASE)},
offers AS (
    SELECT {sql.code("soc_title")} AS occupation, year(decision_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
        {sql.code("employer_name")} AS employer, {sql.code("worksite_state")} AS state, wage
    FROM clean WHERE wage > 0 AND occupation || employer || state || fiscal_year IS NOT NULL),
years AS (SELECT occupation, fiscal_year, count(*) AS n, median(wage) AS median_wage FROM offers GROUP BY ALL),
pairs AS (SELECT * EXCLUDE (wage), count(*) AS n, median(wage) AS middle FROM offers GROUP BY ALL),
matched AS (
    SELECT occupation, fiscal_year, count(*) AS matched_pairs,
        exp(sum(earlier.n * ln(pairs.middle / earlier.middle)) / sum(earlier.n)) AS matched_ratio
    FROM pairs JOIN (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM pairs) AS earlier
        USING (occupation, fiscal_year, employer, state)
    GROUP BY ALL)
SELECT occupation, fiscal_year, n, median_wage, median_wage / earlier_wage AS raw_ratio,
    coalesce(matched_pairs, 0) AS matched_pairs, matched_ratio
FROM years LEFT JOIN matched USING (occupation, fiscal_year)
LEFT JOIN (SELECT occupation, fiscal_year + 1 AS fiscal_year, median_wage AS earlier_wage FROM years)
    USING (occupation, fiscal_year)"""


def job_title_pay_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case count and median wage per normalized job title and seniority level."""
    return build_pay_ladders(load_prepared_filings(spark, data_dir))
