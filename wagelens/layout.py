"""Column definitions for a disclosure release. Names are lowercase in DataFrames and uppercase in stored files."""

STANDARD_COLUMNS = (
    "case_number",
    "case_status",
    "received_date",
    "decision_date",
    "original_cert_date",
    "visa_class",
    "job_title",
    "soc_title",
    "full_time_position",
    "begin_date",
    "end_date",
    "total_worker_positions",
    "new_employment",
    "continued_employment",
    "change_previous_employment",
    "new_concurrent_employment",
    "change_employer",
    "amended_petition",
    "employer_name",
    "employer_address1",
    "employer_state",
    "employer_poc_last_name",
    "employer_poc_first_name",
    "employer_poc_job_title",
    "employer_poc_email",
    "employer_poc_address1",
    "employer_poc_address2",
    "employer_poc_city",
    "employer_poc_state",
    "employer_poc_postal_code",
    "worksite_state",
    "wage_rate_of_pay_from",
    "wage_unit_of_pay",
    "h_1b_dependent",
    "support_h1b",
)

# The only columns cast during ingestion; all other source columns remain strings.
DATE_COLUMNS = (
    "received_date",
    "decision_date",
    "original_cert_date",
    "begin_date",
    "end_date",
)

# Requested worker counts by petition type.
PETITION_COLUMNS = (
    "new_employment",
    "continued_employment",
    "change_previous_employment",
    "new_concurrent_employment",
    "change_employer",
    "amended_petition",
)

# Yes/No employer attestations for H-1B dependency and H-1B support.
STATEMENT_COLUMNS = ("h_1b_dependent", "support_h1b")

STATE_COLUMNS = ("employer_state", "worksite_state")

AMOUNT_COLUMN = "wage_rate_of_pay_from"
UNIT_COLUMN = "wage_unit_of_pay"

# Annual wage in dollars, derived during cleaning.
WAGE_COLUMN = "offered_wage_annual_usd"
