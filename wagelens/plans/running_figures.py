"""Persisted metrics that are updated incrementally with each release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.dates import month_key
from wagelens.functions.filings import count_cases
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.cohorts import COHORT_DEPTH, explode_cohorts
from wagelens.operators.quantiles import compute_quantiles
from wagelens.operators.sketches import estimate_cases, sketch_cases
from wagelens.plans.sections import prepare_filings
from wagelens.settings import DEFAULTS, Settings
from wagelens.sources.store import VersionedTable


class MonthlyMetrics:
    """Exact row counts, case counts and median wages per cohort and decision month, stored under ``path``.

    Distinct counts and medians are not additive, so their input columns are also stored in a fact table
    partitioned by month. Adding a release reads and recomputes only the months in which it has rows.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._facts = VersionedTable(
            spark, f"{path}/facts", partition_by=["decision_month"]
        )
        self._figures = VersionedTable(spark, f"{path}/figures", key=["decision_month"])
        self._settings = settings

    def add(self, release: DataFrame, name: str) -> list[str]:
        """Add a release and return the recomputed months. Idempotent per ``name``, even across restarts."""
        if self._figures.has_label(name):
            return []
        decided = prepare_filings([release], self._settings).dropna(
            subset="decision_date"
        )
        month = month_key("decision_date").alias("decision_month")
        self._facts.commit(
            decided.select(
                COHORT_DEPTH,
                "case_number",
                WAGE_COLUMN,
                F.lit(name).alias("release"),
                month,
            ),
            name,
        )
        facts = self._facts.read()
        months = (
            facts.filter(F.col("release") == name)
            .agg(F.sort_array(F.collect_set("decision_month")))
            .first()[0]
        )
        self._figures.commit(
            self._summarize(facts.filter(F.col("decision_month").isin(months))), name
        )
        return months

    def figures(self) -> DataFrame:
        """Return the current metrics. ``releases`` lists the releases that contributed rows to each group."""
        return self._figures.read()

    @staticmethod
    def _summarize(facts: DataFrame) -> DataFrame:
        rows = explode_cohorts(facts)
        group_keys = ["cohort", "decision_month"]
        counts = rows.groupBy(*group_keys).agg(
            F.count("*").alias("row_count"), count_cases().alias("case_count")
        )
        medians = compute_quantiles(
            rows, WAGE_COLUMN, {"median_wage": 50}, group_keys
        ).drop("n")
        sources = rows.select(*group_keys, "release").distinct()
        releases = sources.groupBy(*group_keys).agg(
            F.sort_array(F.collect_list("release")).alias("releases")
        )
        return counts.join(medians, group_keys, "left").join(releases, group_keys)


class CaseSketches:
    """Sketches per release, month and state for approximate distinct case and employer counts, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._sketches = VersionedTable(spark, path)
        self._settings = settings

    def add(self, release: DataFrame, name: str) -> None:
        """Build and store the sketches for a release. Idempotent per ``name``."""
        self._sketches.commit(
            sketch_cases(prepare_filings([release], self._settings)).withColumn(
                "release", F.lit(name)
            ),
            name,
        )

    def estimates(self) -> DataFrame:
        """Return approximate distinct counts at every aggregation level, using only the stored sketches."""
        return estimate_cases(self._sketches.read())
