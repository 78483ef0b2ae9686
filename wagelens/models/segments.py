"""Cluster employers into segments by hiring pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import is_yes
from wagelens.functions.text import label
from wagelens.layout import WAGE_COLUMN
from wagelens.operators.cohorts import DATA, in_cohort
from wagelens.operators.employers import with_employer_key
from wagelens.operators.joins import join_lookup
from wagelens.operators.ranking import top_k
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize

HIGH_WAGE_THRESHOLD = 120_000

SHARE_COLUMNS = ("data_share", "dependent_share", "away_share", "high_wage_share")


def hiring_shares(tagged_df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute data-job, H-1B-dependent, out-of-state and high-wage shares per employer with at least ``min_rows`` filings."""
    conditions = (
        in_cohort(DATA),
        is_yes("h_1b_dependent"),
        label("worksite_state", "upper") != label("employer_state", "upper"),
        F.col(WAGE_COLUMN) > HIGH_WAGE_THRESHOLD,
    )
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
    )
    employers = (
        with_employer_key(tagged_df)
        .groupBy("employer")
        .agg(*shares, F.count("*").alias("rows"))
    )
    return employers.filter(F.col("rows") >= min_rows).drop("rows")


def segment_employers(
    tagged_df: DataFrame, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Add a k-means ``segment`` to ``hiring_shares``, and write each segment's centroid and size to ``centers``."""
    employers = materialize(hiring_shares(tagged_df), "hiring-shares")
    points = materialize(employers.groupBy(*SHARE_COLUMNS).count(), "hiring-points")
    if points.count() <= num_segments:
        segment_lookup = top_k(points, num_segments, SHARE_COLUMNS).select(
            *SHARE_COLUMNS, (F.col("rank") - 1).alias("segment")
        )
        segmented_df = join_lookup(employers, segment_lookup, SHARE_COLUMNS)
    else:
        features = array_to_vector(F.array(*SHARE_COLUMNS))
        # Employers with identical shares are deduplicated into one weighted point to avoid duplicate initial centroids.
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            initSteps=5,
            maxIter=300,
            seed=0,
        )
        model = estimator.fit(points.withColumn("features", features))
        segmented_df = model.transform(employers.withColumn("features", features)).drop(
            "features"
        )
    centroid_aggregates = (F.avg(name).alias(name) for name in SHARE_COLUMNS)
    write_parquet(
        segmented_df.groupBy("segment").agg(
            *centroid_aggregates, F.count("*").alias("size")
        ),
        f"{output_path}/centers",
    )
    return segmented_df
