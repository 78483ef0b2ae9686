"""The tables of the report. All are lazy, and each is made from one of three views of the data:

- *filings*, from ``prepare``: the cleaned rows, for the tables that count distinct cases or employers;
- *tallies*, from ``tally_cohorts``: how often each value of some columns occurs;
- *offers*, from ``offers_of``: the wages, with the little that they are compared by.

The full report cleans the filings once, and shares one tally and one table of counted wages among its tables.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import count_cases, sum_positions
from wagelens.functions.numbers import lenient_int, percent
from wagelens.layout import (
    PETITION_COLUMNS,
    STATE_COLUMNS,
    STATEMENT_COLUMNS,
    WAGE_COLUMN,
)
from wagelens.operators import counts
from wagelens.operators.cleaning import clean
from wagelens.operators.cohorts import (
    ALL,
    COHORT_DEPTH,
    COHORTS,
    DATA,
    DATA_TRANSFER,
    explode_cohorts,
    tag_cohorts,
)
from wagelens.operators.columns import union_all, union_releases
from wagelens.operators.joins import fill_missing_keys, cross_join_values, join_lookup
from wagelens.operators.quantiles import (
    find_box_outliers,
    compute_box_stats,
    describe,
    build_quantile_table,
    compute_quantiles,
)
from wagelens.operators.ranking import top_k
from wagelens.operators.roles import role_names_array, pivot_role_quantiles
from wagelens.operators.wages import compute_group_medians, top_bottom_medians
from wagelens.settings import DEFAULTS, Settings

# The columns whose values are counted, per cohort.
CATEGORIES = {
    ALL: (
        "case_status",
        "visa_class",
        "full_time_position",
        "total_worker_positions",
        *STATEMENT_COLUMNS,
    ),
    DATA: ("case_status", "visa_class"),
}

_PETITION_COHORTS = (ALL, DATA)
_ROLE_COHORTS = (ALL, DATA_TRANSFER)

# Each cohort with every wider one.
_COMPARED_COHORTS = ((DATA, ALL), (DATA_TRANSFER, ALL), (DATA_TRANSFER, DATA))


def prepare_filings(
    releases: Iterable[DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Append releases, clean their pay and tag each filing with its cohorts. None of this shuffles."""
    return tag_cohorts(
        clean(union_releases(releases), settings.cleaning),
        settings.titles,
        settings.strict,
    )


def count_cohort_values(filings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``row_count`` of each ``value`` of each of these columns (``variable``), per depth of cohort."""
    return counts.count_column_values(filings, columns, [COHORT_DEPTH])


def select_offers(filings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each filing's ``wage``, occupation, ``roles`` and cohorts. A row stands for ``row_count`` filings."""
    return filings.select(
        F.col(WAGE_COLUMN).alias("wage"),
        "soc_title",
        role_names_array(filings, settings.roles).alias("roles"),
        COHORT_DEPTH,
        F.lit(1).alias("row_count"),
    )


def cohort_totals(filings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each cohort's rows, cases and worker positions, and its share of all cases."""
    figures = {
        "row_count": F.count("*"),
        "case_count": count_cases(),
        "positions": sum_positions(settings.strict),
        "bad_position_rows": F.count_if(lenient_int("total_worker_positions").isNull()),
    }
    totals = (
        explode_cohorts(filings)
        .groupBy("cohort")
        .agg(*(figure.alias(name) for name, figure in figures.items()))
    )
    # The three rows become one map, from which each cohort, even an empty one, takes its own and the total.
    of_cohort = F.map_from_entries(
        F.collect_list(F.struct("cohort", F.struct(*figures)))
    )
    own = F.try_element_at("totals", "cohort")
    whole = F.try_element_at("totals", F.lit(ALL))
    return (
        cross_join_values(totals.agg(of_cohort.alias("totals")), "cohort", COHORTS)
        .select(
            "cohort",
            *(F.coalesce(own[name], F.lit(0)).alias(name) for name in figures),
            "totals",
        )
        .withColumn("pct_of_cases", percent("case_count", whole["case_count"]))
        .drop("totals")
    )


def monthly_cases(filings: DataFrame) -> DataFrame:
    """Each cohort's distinct cases per month."""
    return counts.monthly_cases(explode_cohorts(filings), ["cohort"]).select(
        "cohort", "decision_month", "case_count"
    )


def flagged_employer_summary(
    filings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """How many employers answer Yes to each statement, and the first few of them by name."""
    names = counts.find_flagged_employers(filings)
    first = top_k(
        names,
        settings.report.preview_size,
        [F.asc_nulls_last("employer_name")],
        ["flag"],
    )
    sizes = names.groupBy("flag").agg(F.count("*").alias("employer_count"))
    return join_lookup(first, sizes, ["flag"]).select(
        "flag", "rank", "employer_name", "employer_count"
    )


def wage_box_outliers(filings: DataFrame, box: DataFrame | None = None) -> DataFrame:
    """The filings beyond the whiskers of ``wage_box_stats``, which can be passed as ``box`` if it is at hand."""
    wages = filings.select(
        "case_number", "employer_name", "soc_title", F.col(WAGE_COLUMN).alias("wage")
    )
    return find_box_outliers(wages, "wage", box=box)


def _value_counts_by_cohort(
    tallies: DataFrame, columns: Sequence[str], cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    return explode_cohorts(tallies.filter(F.col("variable").isin(*columns)), cohorts)


def category_shares(tallies: DataFrame) -> DataFrame:
    """The values of the ``CATEGORIES`` as exact text. Only all filings' visa class ignores case and counts nulls."""
    by = ["cohort", "variable"]
    cohort = F.col("cohort")
    variable = F.col("variable")
    value = F.col("value")
    lenient = (cohort == ALL) & (variable == "visa_class")
    values = (
        _value_counts_by_cohort(tallies, CATEGORIES[ALL], list(CATEGORIES))
        .filter(
            ((cohort == ALL) | variable.isin(*CATEGORIES[DATA]))
            & (lenient | value.isNotNull())
        )
        .withColumn("value", F.when(lenient, F.upper(value)).otherwise(value))
    )
    shares = counts.add_share_and_rank(
        counts.value_counts(values, "value", by, keep_null=True, weight="row_count"), by
    )
    return shares.withColumn("rank", F.col("rank").cast("int"))


def top_occupations(tallies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The most frequent occupations and the rest, once for each list size. The lists share one count."""
    occupations = tallies.filter("variable = 'soc_title'")
    lists = (
        counts.top_n_with_other(
            occupations, "value", size, ["variable"], "row_count"
        ).selectExpr(f"{size} AS top_n", "*")
        for size in dict.fromkeys(settings.report.top_occupations)
    )
    return union_all(lists).drop("variable")


def top_employers(tallies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each cohort's employers with the most filings, and the rest."""
    names = _value_counts_by_cohort(tallies, ["employer_name"])
    return counts.top_n_with_other(
        names, "value", settings.report.top_employers, ["cohort"], "row_count"
    )


def top_states(tallies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each cohort's most frequent employer states and worksite states, and the rest."""
    states = _value_counts_by_cohort(tallies, STATE_COLUMNS)
    return counts.top_n_with_other(
        states, "value", settings.report.top_states, ["cohort", "variable"], "row_count"
    )


def employer_concentration(
    tallies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The share of each cohort's filings that its largest employers hold."""
    names = _value_counts_by_cohort(tallies, ["employer_name"])
    held = counts.top_n_concentration(
        names, "value", settings.report.top_employers, ["cohort"], "row_count"
    )
    return (
        fill_missing_keys(held, cohort=COHORTS)
        .fillna(0, ["label_count", "total_rows", "top_rows"])
        .withColumnRenamed("label_count", "employer_count")
    )


def compare_cohorts(tallies: DataFrame, top_n: int = 40) -> DataFrame:
    """The leading labels of each narrower cohort, with their rows, share and rank there and in each wider one."""
    labels = counts.label_counts(
        explode_cohorts(tallies), "value", ["cohort", "variable"], "row_count"
    )
    return counts.compare_cohorts(labels, _COMPARED_COHORTS, top_n)


def petition_flag_shares(
    tallies: DataFrame, columns: Sequence[str] = PETITION_COLUMNS
) -> DataFrame:
    """The share of filings with each kind of petition, among all and among data jobs."""
    petitions = explode_cohorts(tallies, _PETITION_COHORTS)
    return counts.nonzero_share_from_counts(
        petitions, columns, cohort=_PETITION_COHORTS
    )


def wage_deciles(offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The quantiles of the annual wage, as numbers and as text."""
    return build_quantile_table(
        offers,
        "wage",
        settings.report.quantile_step,
        formatted=True,
        weight="row_count",
    )


def wage_summary(offers: DataFrame) -> DataFrame:
    """The count, mean, spread, extremes and quartiles of the annual wage: one row, even without wages."""
    summary = describe(offers, "wage", weight="row_count")
    one_row = summary.agg(
        *(F.max(name).alias(name) for name in summary.columns)
    ).fillna(0, "n")
    return one_row.withColumnsRenamed({"minimum": "min_wage", "maximum": "max_wage"})


def wage_box_stats(offers: DataFrame) -> DataFrame:
    """The box plot of the annual wage."""
    return compute_box_stats(offers, "wage", weight="row_count")


def best_worst_paid_occupations(
    offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The ten best and ten worst paid occupations by median wage, once for each least number of filings."""
    min_counts = settings.report.occupation_min_counts
    medians = compute_group_medians(
        offers, min(min_counts), wage_column="wage", weight="row_count"
    )
    return top_bottom_medians(
        cross_join_values(medians, "min_count", min_counts).filter("n >= min_count"),
        by=["min_count"],
    )


def _role_offers(offers: DataFrame) -> DataFrame:
    """The offers above 0 under each of their roles, among all filings and among data transfers."""
    # A plain explode would get a filter on the array's size, which matches every title a second time.
    by_role = (
        offers.filter("wage > 0")
        .withColumn("role", F.explode_outer("roles"))
        .dropna(subset="role")
    )
    return explode_cohorts(by_role, _ROLE_COHORTS)


def role_wage_deciles(offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The roles' wage quantiles side by side."""
    step = settings.report.quantile_step
    return pivot_role_quantiles(
        _role_offers(offers), settings.roles, step, "row_count", cohort=_ROLE_COHORTS
    )


def role_wage_box_stats(offers: DataFrame) -> DataFrame:
    """The box plots of the roles' wages."""
    return compute_box_stats(
        _role_offers(offers), "wage", ["cohort", "role"], "row_count"
    )


def compute_transfer_wage_premium(
    offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per role, the median wage on a change of employer against the median of all its filings."""
    medians = compute_quantiles(
        _role_offers(offers), "wage", {"median": 50}, ["cohort", "role"], "row_count"
    )
    side_by_side = medians.groupBy("role").agg(
        *(
            F.max(F.when(F.col("cohort") == cohort, F.col(figure))).alias(
                f"{figure}_{suffix}"
            )
            for cohort, suffix in ((ALL, "all"), (DATA_TRANSFER, "transfer"))
            for figure in ("n", "median")
        )
    )
    return (
        fill_missing_keys(side_by_side, role=[role.name for role in settings.roles])
        .fillna(0, ["n_all", "n_transfer"])
        .withColumn("median_ratio", F.try_divide("median_transfer", "median_all"))
    )
