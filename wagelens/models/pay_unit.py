"""Predict the pay unit of an amount, to repair wages whose unit is missing or wrong.

A decision tree uses the amount and its ratio to the occupation's median annual wage. Both features are
binned and rows are aggregated by feature combination, which bounds the size of the training set.
"""

import math

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.pay import PERIODS_PER_YEAR, annualize
from wagelens.functions.text import label
from wagelens.models.common import (
    PRIOR_WAGE,
    load_fitted_model,
    save_fitted_model,
    compute_median_wages,
    with_prior_examples,
    with_median_wage,
)
from wagelens.operators.cleaning import PAY_AMOUNT, PAY_UNIT, with_pay
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize

_UNITS = list(PERIODS_PER_YEAR)

# Amounts are binned on a log scale, with bins about 2% wide.
_STEPS_PER_LOG_UNIT = 50


def _prepare_amounts(release: DataFrame) -> DataFrame:
    return (
        with_pay(release)
        .select(
            "case_number",
            F.col(PAY_AMOUNT).alias("amount"),
            F.col(PAY_UNIT).alias("stated_unit"),
            label("soc_title", "upper").alias("occupation"),
        )
        .filter("amount > 0")
    )


def _with_scale_features(amounts: DataFrame, median_wages: DataFrame) -> DataFrame:
    log_features = {
        "size": F.ln("amount"),
        "share": F.ln("amount") - F.ln("usual_wage"),
    }
    binned_features = {
        name: F.rint(value * _STEPS_PER_LOG_UNIT) / _STEPS_PER_LOG_UNIT
        for name, value in log_features.items()
    }
    return with_median_wage(amounts, median_wages).withColumns(binned_features)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array("size", "share")))


def train(release: DataFrame, model_path: str) -> None:
    """Train on the filings that have a positive amount and a known unit, and save the model."""
    amounts = _prepare_amounts(release).dropna(subset="stated_unit")
    wages = amounts.withColumn(
        "wage", annualize(F.col("amount"), F.col("stated_unit"), PRIOR_WAGE)
    )
    median_wages = write_parquet(
        compute_median_wages(wages), f"{model_path}/occupations"
    )
    unit_index = (F.array_position(F.lit(_UNITS), F.col("stated_unit")) - 1.0).alias(
        "label"
    )
    counts = (
        _with_scale_features(amounts, median_wages)
        .groupBy("size", "share", unit_index)
        .agg(F.sum(F.lit(1.0)).alias("weight"))
    )
    prior_examples = [
        {
            "size": math.log(PRIOR_WAGE / periods),
            "share": -math.log(periods),
            "label": float(index),
            "weight": 0.1,
        }
        for index, periods in enumerate(PERIODS_PER_YEAR.values())
    ]
    examples = materialize(with_prior_examples(counts, prior_examples), "pay-units")
    estimator = DecisionTreeClassifier(
        weightCol="weight", maxDepth=5, maxBins=256, seed=0
    )
    save_fitted_model(
        release.sparkSession, estimator.fit(_with_features(examples)), model_path
    )


def score(release: DataFrame, model_path: str) -> DataFrame:
    """Return the ``predicted_unit`` and annualized ``repaired_wage`` for each filing with a positive amount."""
    spark = release.sparkSession
    amounts = _with_scale_features(
        _prepare_amounts(release), spark.read.parquet(f"{model_path}/occupations")
    )
    scored_df = load_fitted_model(
        spark, DecisionTreeClassificationModel, model_path
    ).transform(_with_features(amounts))
    unit = F.get(F.lit(_UNITS), F.col("prediction").cast("int"))
    return scored_df.select(
        "case_number", "amount", "stated_unit", unit.alias("predicted_unit")
    ).withColumn("repaired_wage", annualize(F.col("amount"), F.col("predicted_unit")))


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return the confusion matrix: filing counts by stated and predicted unit."""
    return scored_df.groupBy("stated_unit", "predicted_unit").agg(
        F.count("*").alias("filings")
    )
