"""Shared DuckDB SQL fragments for the queries' reference implementations.

The rules are deliberately reimplemented rather than imported from the library, so a bug in either causes a mismatch.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def upper(text: str) -> str:
    """Return SQL that uppercases text using full Unicode case mapping, where a sharp s becomes ``SS``."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def label(text: str) -> str:
    """Return SQL that trims text and converts blanks to null."""
    return f"nullif({trim(text)}, '')"


def code(text: str) -> str:
    """Return SQL that trims and uppercases text and converts blanks to null."""
    return upper(label(text))


def integer(text: str) -> str:
    """Return SQL that parses text as an integer, or null if invalid."""
    return f"try_cast(regexp_extract({trim(text)}, '^[+-]?[0-9]+$') AS BIGINT)"


def number(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if invalid."""
    value = f"try_cast(regexp_extract({trim(text)}, '^{DECIMAL_PATTERN}$') AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def timestamp(text: str) -> str:
    """Return SQL that parses text as a timestamp, or null if invalid or out of range."""
    value = rf"""CASE
        WHEN regexp_full_match({trim(text)}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?)?')
            THEN try_cast({trim(text)} AS TIMESTAMP)
        WHEN regexp_full_match({trim(text)}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trim(text)}, '%m/%d/%Y')
    END"""
    return f"if(year({value}) BETWEEN 1678 AND 2261, {value}, NULL)"


def percent(part: str, total: str, decimals: int) -> str:
    """Return SQL that computes a percentage with half-even rounding."""
    return f"round_even({100 * 10**decimals}::DOUBLE * {part} / nullif({total}, 0), 0) / {10**decimals}"


WAGE_AMOUNT = number(
    f"split_part(regexp_replace(wage_rate_of_pay_from, '[$,]|{WHITESPACE_PATTERN}', '', 'g'), '-', 1)"
)

UNIT = f"""nullif(regexp_extract(
    replace(replace({code("wage_unit_of_pay")}, '_', '-'), 'BIWEEKLY', 'BI-WEEKLY'),
    '^(HOUR|WEEK|BI-WEEKLY|MONTH|YEAR)$'), '')"""

ANNUALIZATION_FACTOR = """CASE unit
    WHEN 'HOUR' THEN 2080 WHEN 'WEEK' THEN 52 WHEN 'BI-WEEKLY' THEN 26 WHEN 'MONTH' THEN 12 WHEN 'YEAR' THEN 1 END"""

WAGE_CAP = """CASE unit
    WHEN 'HOUR' THEN 1000 WHEN 'WEEK' THEN 10000 WHEN 'BI-WEEKLY' THEN 50000 WHEN 'MONTH' THEN 250000 END"""

IS_TARGET_OCCUPATION = f"""coalesce(
    lower({trim("soc_title")}) IN ('data scientists', 'business intelligence analysts'), false)"""

HAS_TARGET_KEYWORD = """coalesce(regexp_matches(lower(job_title),
    'data analyst|data scientist|data science|business analyst|data analytics|advanced analytics'), false)"""

IS_DATA_JOB = f"({IS_TARGET_OCCUPATION} OR {HAS_TARGET_KEYWORD})"

IS_TARGET_STATE = f"({code('worksite_state')} IN ('NJ', 'NY', 'CT') OR {code('employer_state')} IN ('NJ', 'NY', 'CT'))"

IS_TRANSFER = f"coalesce({integer('change_employer')} > 0, false)"

ROLE_FLAGS = """
    coalesce(regexp_matches(lower(job_title), 'data analyst|data analytics|advanced analytics'), false)
        AS data_analyst,
    coalesce(regexp_matches(lower(job_title), 'data science|data scientist')
        OR lower(soc_title) LIKE 'data scientist%', false) AS data_scientist,
    coalesce(lower(job_title) LIKE '%business analyst%'
        OR lower(soc_title) LIKE 'business intelligence analyst%', false) AS business_analyst"""

BOTH_RELEASES = "SELECT * FROM filings UNION ALL BY NAME SELECT * FROM filings_next"

TYPED_PRIOR_RELEASE = f"""SELECT * REPLACE (
    {timestamp("received_date")} AS received_date, {timestamp("decision_date")} AS decision_date,
    {timestamp("begin_date")} AS begin_date, {timestamp("end_date")} AS end_date
) FROM filings_prior"""

EVERY_RELEASE = f"{BOTH_RELEASES} UNION ALL BY NAME {TYPED_PRIOR_RELEASE}"


def build_cleaning_ctes(source: str = BOTH_RELEASES) -> str:
    """Return a WITH clause defining ``appended``, ``parsed``, ``clean``, ``cohort_rows`` and ``role_rows``."""
    return f"""WITH RECURSIVE
appended AS ({source}),
parsed AS (SELECT *, {WAGE_AMOUNT} AS amount, {UNIT} AS unit FROM appended),
clean AS (
    SELECT * EXCLUDE (amount, unit), if(amount > 50000, amount, amount * {ANNUALIZATION_FACTOR}) AS wage
    FROM parsed WHERE NOT coalesce(amount > {WAGE_CAP}, false)),
cohort_rows AS (
    SELECT 'all' AS cohort, * FROM clean
    UNION ALL SELECT 'data', * FROM clean WHERE {IS_DATA_JOB}
    UNION ALL SELECT 'data_transfer', * FROM clean WHERE {IS_DATA_JOB} AND {IS_TRANSFER}),
flagged_rows AS (SELECT *, {ROLE_FLAGS} FROM cohort_rows),
role_rows AS (
    SELECT 'Data Analyst' AS role, * FROM flagged_rows WHERE data_analyst
    UNION ALL SELECT 'Data Scientist', * FROM flagged_rows WHERE data_scientist
    UNION ALL SELECT 'Business Analyst', * FROM flagged_rows WHERE business_analyst)
"""


CLEANING_CTES = build_cleaning_ctes()
