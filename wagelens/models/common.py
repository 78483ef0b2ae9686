"""Shared model utilities: median wages by occupation, model persistence and evaluation metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.columns import union_all
from wagelens.operators.joins import join_lookup, hint_shuffle_join, join_group_summary
from wagelens.operators.quantiles import place_values, compute_quantiles
from wagelens.sources.files import Folder

# Fallback annual wage, in dollars, used when there is no training data.
PRIOR_WAGE = 100_000.0


def compute_median_wages(df: DataFrame) -> DataFrame:
    """Compute the median ``wage`` per ``occupation`` as ``usual_wage``. The null occupation holds the overall median."""
    group_key = F.explode(F.array_distinct(F.array("occupation", F.lit(None))))
    return compute_quantiles(
        df.select(group_key.alias("occupation"), "wage"),
        "wage",
        {"usual_wage": 50},
        ["occupation"],
    )


def with_median_wage(df: DataFrame, median_wages: DataFrame) -> DataFrame:
    """Add ``usual_wage`` from ``compute_median_wages``, falling back to the overall median, then ``PRIOR_WAGE``."""
    overall_median = median_wages.filter("occupation IS NULL").agg(
        F.max("usual_wage").alias("overall")
    )
    joined_df = join_group_summary(
        join_lookup(df, median_wages.drop("n"), ["occupation"]), overall_median, []
    )
    return joined_df.withColumn(
        "usual_wage", F.coalesce("usual_wage", "overall", F.lit(PRIOR_WAGE))
    ).drop("overall")


def with_prior_examples(
    examples: DataFrame, prior_examples: Sequence[dict]
) -> DataFrame:
    """Append synthetic prior examples so that fitting succeeds even on empty or single-class training data."""
    return union_all(
        [
            examples,
            examples.sparkSession.createDataFrame(
                pa.Table.from_pylist(prior_examples)
            ).coalesce(1),
        ]
    )


def save_fitted_model(spark: SparkSession, model: Model, model_path: str) -> None:
    """Save a fitted Spark ML model. Overwrites a previous model, but refuses to overwrite unrelated files."""
    path = f"{model_path}/fitted"
    if not set(Folder(spark, path).names()) <= {"data", "metadata"}:
        raise FileExistsError(
            f"{path} holds files that are no earlier model; choose another path"
        )
    model.write().overwrite().save(path)


def load_fitted_model[M: Model](
    spark: SparkSession, model_class: type[M], model_path: str
) -> M:
    """Load a model saved by ``save_fitted_model``."""
    return model_class.read().session(spark).load(f"{model_path}/fitted")


def ordered_pair_share(
    scored_df: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Return the count of ``positives`` and the ROC AUC: the share of positive-negative pairs ranked correctly.

    Ties count as half. Uses a cumulative sum over the distinct scores to avoid materializing the pairs.
    """
    score_counts = scored_df.groupBy(F.col(score_column).alias("value")).agg(
        F.count_if(~F.col(label_column)).alias("weight"),
        F.count_if(label_column).alias("positives"),
    )
    return place_values(hint_shuffle_join(score_counts)).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "try_divide(sum(positives * try_divide(before + weight / 2, total)), sum(positives)) AS ordered_pair_share",
    )
