"""Build the full report for one or more releases."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wagelens.functions.numbers import lenient_int
from wagelens.functions.text import any_of, matching_names
from wagelens.layout import PETITION_COLUMNS, STATE_COLUMNS, WAGE_COLUMN
from wagelens.operators.cohorts import ALL, COHORT_DEPTH, DATA, in_cohort
from wagelens.operators.columns import (
    present_columns,
    quote_identifier,
    require_columns,
    union_all,
    union_releases,
)
from wagelens.operators.counts import sum_row_counts, count_column_values
from wagelens.operators.quality import profile_releases
from wagelens.operators.ranking import order_results, rank_rows
from wagelens.operators.roles import role_names_array
from wagelens.plans import sections
from wagelens.session import run_concurrently
from wagelens.settings import DEFAULTS, Settings
from wagelens.sources.exports import export_csv
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize, scratch_scope

# Key columns that uniquely identify a row in each report section.
SECTION_KEYS = {
    "cohort_totals": ("cohort",),
    "monthly_cases": ("cohort", "decision_month"),
    "category_shares": ("cohort", "variable", "value"),
    "top_occupations": ("top_n", "rank"),
    "top_employers": ("cohort", "rank"),
    "top_states": ("cohort", "variable", "rank"),
    "petition_flag_shares": ("cohort", "variable"),
    "flagged_employer_summary": ("flag", "rank"),
    "wage_deciles": ("percentile",),
    "wage_summary": (),
    "wage_box_stats": (),
    "best_worst_paid_occupations": ("min_count", "side", "rank"),
    "role_wage_deciles": ("cohort", "percentile"),
    "role_wage_box_stats": ("cohort", "role"),
}

# Sections sorted by rank instead of their last key column.
_RANK_ORDERED_SECTIONS = ("category_shares", "petition_flag_shares")

# High-cardinality columns, and columns whose cardinality stays low even in combination.
_NAMES = ("soc_title", "employer_name", *STATE_COLUMNS)
_CODES = sections.CATEGORIES[ALL]
_REQUIRED_COLUMNS = ("case_number", "job_title", "change_employer", *_NAMES, *_CODES)


def sort_section(
    section: str, df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort a section: months and percentiles ascending, counts and shares descending, best paid before worst paid."""
    keys = SECTION_KEYS[section]
    custom_order = {
        "side": ("top", "bottom"),
        "role": [role.name for role in settings.roles],
    }
    return order_results(
        df,
        [*keys[:-1], "rank"] if section in _RANK_ORDERED_SECTIONS else keys,
        custom_order,
    )


def bad_count_rows(filings: DataFrame) -> DataFrame:
    """Return the prepared filings with a non-integer value in a count column that the report needs."""
    checks = {
        "change_employer": in_cohort(DATA) & lenient_int("change_employer").isNull(),
        "total_worker_positions": lenient_int("total_worker_positions").isNull(),
    }
    candidates = filings.filter(any_of(lenient_int(name).isNull() for name in checks))
    flagged = candidates.select(
        "case_number",
        "employer_name",
        *checks,
        matching_names(checks.items()).alias("bad_columns"),
    )
    return flagged.filter("array_size(bad_columns) > 0")


def write_report(
    releases: Mapping[str, DataFrame], output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the report for the named releases, overwriting ``output``, and return its cells in long format.

    Each section is written as a sorted Parquet table. The column profile, wage outliers and rows with invalid
    counts are written unsorted. In ``strict`` mode, an invalid count raises before any output is written.
    """
    written = _write_sections(releases, output, settings, write_parquet)
    return union_all(
        _cells(name, keys, written[name]) for name, keys in SECTION_KEYS.items()
    )


def export_report(
    releases: Mapping[str, DataFrame], output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like ``write_report``, but write the sections as CSV and return each ``item``'s ``line`` number as read back."""
    written = _write_sections(releases, output, settings, export_csv)
    # Multiline CSV files are not splittable, so one task reads each file and assigns IDs in row order.
    position_exprs = (
        "input_file_name() AS file",
        "monotonically_increasing_id() AS place",
    )
    rows = union_all(
        written[name].selectExpr(*_section_and_item_exprs(name, keys), *position_exprs)
        for name, keys in SECTION_KEYS.items()
    )
    numbered = rank_rows(
        materialize(rows, "exported-lines"), ["file", "place"], ["section"]
    )
    return numbered.select("section", F.col("rank").alias("line"), "item")


def _write_sections(
    releases: Mapping[str, DataFrame],
    output: str,
    settings: Settings,
    writer: Callable[[DataFrame, str], DataFrame],
) -> Mapping[str, DataFrame]:
    """Write all report tables in two scans: one for the column profile, one for a cleaned projection the rest share."""
    combined = union_releases(releases.values())
    spark = combined.sparkSession
    petition_columns = present_columns(combined, PETITION_COLUMNS)
    require_columns(
        combined,
        [
            *_REQUIRED_COLUMNS,
            "decision_date" if "decision_date" in combined.columns else "received_date",
        ],
    )
    cleaned = sections.prepare_filings([combined], replace(settings, strict=False))
    columns = [
        "case_number",
        *present_columns(cleaned, ["decision_date", "received_date"]),
        *_NAMES,
        *_CODES,
        *petition_columns,
    ]
    projected = cleaned.select(
        *columns,
        WAGE_COLUMN,
        COHORT_DEPTH,
        role_names_array(cleaned, settings.roles).alias("roles"),
    )

    def write_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name in SECTION_KEYS:
            return writer(sort_section(name, build(), settings), f"{output}/{name}")
        return write_parquet(build(), f"{output}/{name}")

    def write_tables(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                builders,
                run_concurrently(
                    spark, (partial(write_table, *job) for job in builders.items())
                ),
                strict=True,
            )
        )

    @scratch_scope()
    def write_wage_tables() -> dict[str, DataFrame]:
        wage_counts = materialize(
            sum_row_counts(offers.select("wage", "row_count")), "report-wages"
        )
        written = write_tables(
            wage_box_stats=lambda: sections.wage_box_stats(wage_counts),
            wage_deciles=lambda: sections.wage_deciles(wage_counts, settings),
            wage_summary=lambda: sections.wage_summary(wage_counts),
        )
        return written | write_tables(
            wage_box_outliers=lambda: sections.wage_box_outliers(
                filings, written["wage_box_stats"]
            )
        )

    @scratch_scope()
    def write_value_count_tables() -> dict[str, DataFrame]:
        combination_counts = sum_row_counts(
            filings.select(
                COHORT_DEPTH, *_CODES, *petition_columns, F.lit(1).alias("row_count")
            )
        )
        code_counts = count_column_values(
            combination_counts,
            [*_CODES, *petition_columns],
            [COHORT_DEPTH],
            "row_count",
        )
        value_counts = materialize(
            sections.count_cohort_values(filings, _NAMES).union(code_counts),
            "report-tallies",
        )
        return write_tables(
            category_shares=lambda: sections.category_shares(value_counts),
            top_occupations=lambda: sections.top_occupations(value_counts, settings),
            top_employers=lambda: sections.top_employers(value_counts, settings),
            top_states=lambda: sections.top_states(value_counts, settings),
            petition_flag_shares=lambda: sections.petition_flag_shares(
                value_counts, petition_columns
            ),
        )

    def write_filing_tables() -> dict[str, DataFrame]:
        return write_tables(
            column_profile=lambda: profile_releases(releases, settings.cleaning),
            cohort_totals=lambda: sections.cohort_totals(filings),
            monthly_cases=lambda: sections.monthly_cases(filings),
            flagged_employer_summary=lambda: sections.flagged_employer_summary(
                filings, settings
            ),
            best_worst_paid_occupations=lambda: sections.best_worst_paid_occupations(
                offers, settings
            ),
            role_wage_deciles=lambda: sections.role_wage_deciles(offers, settings),
            role_wage_box_stats=lambda: sections.role_wage_box_stats(offers),
            bad_count_rows=lambda: bad_count_rows(filings),
        )

    with scratch_scope():
        filings = materialize(projected, "report-filings")
        offers = filings.selectExpr(
            f"{WAGE_COLUMN} AS wage",
            "soc_title",
            "roles",
            COHORT_DEPTH,
            "1 AS row_count",
        )
        if settings.strict and (example := bad_count_rows(filings).first()):
            raise ValueError(f"a count is no integer: {example.asDict()}")
        return ChainMap(
            *run_concurrently(
                spark,
                [write_wage_tables, write_value_count_tables, write_filing_tables],
            )
        )


def _section_and_item_exprs(section: str, keys: Sequence[str]) -> list[str]:
    """Return SQL expressions for ``section`` and ``item``, where ``item`` is the row's pipe-delimited key."""
    key_exprs = ", ".join(f"coalesce(string({name}), 'null')" for name in keys)
    return [f"'{section}' AS section", f"array_join(array({key_exprs}), '|') AS item"]


def _cells(section: str, keys: Sequence[str], df: DataFrame) -> DataFrame:
    """Unpivot a section to long format, with one row per non-key cell."""
    cell_exprs = [
        (
            f"'{field.name}', double({quote_identifier(field.name)}), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', double(NULL), string({quote_identifier(field.name)})"
        )
        for field in df.schema
        if field.name not in keys
    ]
    stack_expr = f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (measure, number_value, text_value)"
    return df.selectExpr(*_section_and_item_exprs(section, keys), stack_expr)
