"""Predict the probability that a filing is denied, using only data available at filing time.

A logistic regression uses the filing's lead time, the employment duration and the stated wage. The features
are binned, so rows are aggregated by feature combination before fitting and the cost of an optimizer
iteration is independent of the input size. The odds are then adjusted by the employer's denial history.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.pay import annualize
from wagelens.functions.text import label
from wagelens.models.common import (
    load_fitted_model,
    ordered_pair_share,
    save_fitted_model,
    with_prior_examples,
)
from wagelens.operators.cleaning import PAY_AMOUNT, PAY_UNIT, with_pay
from wagelens.operators.columns import coerce_dates
from wagelens.operators.joins import broadcast_by_row_count, join_lookup
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize

# Each numeric column is encoded as one binary feature per threshold, plus a missing-value indicator.
_STEPS = {
    "days_ahead": (0, 30, 90, 150, 185, 210, 270),
    "days_of_work": (0, 366, 731, 1100, 1300, 2000),
    "stated_wage": (
        1_000,
        15_000,
        30_000,
        60_000,
        120_000,
        250_000,
        500_000,
        1_000_000,
    ),
}
_TRAITS = [
    f"{column} > {threshold}"
    for column, thresholds in _STEPS.items()
    for threshold in thresholds
] + [f"{column} IS NULL" for column in _STEPS]

# Pseudo-count added to an employer's observed and expected denials to shrink its odds factor towards 1.
_EMPLOYER_PRIOR_DENIALS = 3.0


def _filings(release: DataFrame) -> DataFrame:
    enriched_df = with_pay(coerce_dates(release)).withColumns(
        {
            "days_ahead": F.datediff("begin_date", "received_date"),
            "days_of_work": F.datediff("end_date", "begin_date"),
            "stated_wage": annualize(F.col(PAY_AMOUNT), F.col(PAY_UNIT)),
        }
    )
    return enriched_df.select(
        "case_number",
        (label("case_status", "upper") == "DENIED").alias("denied"),
        label("employer_name", "upper").alias("employer"),
        F.expr(
            " + ".join(
                f"if({condition}, {1 << bit}L, 0)"
                for bit, condition in enumerate(_TRAITS)
            )
        ).alias("traits"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    bits_sql = ", ".join(
        f"double(bit_get(traits, {bit}))" for bit in range(len(_TRAITS))
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({bits_sql})")))


def _with_base_risk(df: DataFrame, model_path: str) -> DataFrame:
    model = load_fitted_model(df.sparkSession, LogisticRegressionModel, model_path)
    return model.transform(_with_features(df)).withColumn(
        "base_risk", vector_to_array(F.col("probability"))[1]
    )


def train(release: DataFrame, model_path: str) -> None:
    """Train on the filings that have a case status and save the model."""
    labeled_df = (
        _filings(release)
        .dropna(subset="denied")
        .withColumn("label", F.col("denied").cast("double"))
    )
    counts = materialize(
        labeled_df.groupBy("employer", "traits", "label").count(), "denials"
    )
    examples = with_prior_examples(
        counts.groupBy("traits", "label").agg(
            F.sum("count").cast("double").alias("weight")
        ),
        [{"traits": 0, "label": outcome, "weight": 0.1} for outcome in (0.0, 1.0)],
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    save_fitted_model(
        release.sparkSession, estimator.fit(_with_features(examples)), model_path
    )
    observed = F.expr("sum(count * label)")
    expected = F.expr("sum(count * base_risk)")
    employer_factors = (
        _with_base_risk(counts.dropna(subset="employer"), model_path)
        .groupBy("employer")
        .agg(
            (
                (observed + _EMPLOYER_PRIOR_DENIALS)
                / (expected + _EMPLOYER_PRIOR_DENIALS)
            ).alias("odds_factor")
        )
    )
    write_parquet(employer_factors, f"{model_path}/employers")


def score(release: DataFrame, model_path: str) -> DataFrame:
    """Return each filing's actual ``denied`` label and predicted denial probability, ``risk``."""
    employer_factors = broadcast_by_row_count(
        release.sparkSession.read.parquet(f"{model_path}/employers")
    )
    filings = join_lookup(_filings(release), employer_factors, ["employer"])
    scored_df = _with_base_risk(filings, model_path)
    scaled_risk = F.expr("base_risk * coalesce(odds_factor, 1)")
    return scored_df.select(
        "case_number",
        "denied",
        (scaled_risk / (scaled_risk + (1 - F.col("base_risk")))).alias("risk"),
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return the number of denials and the ROC AUC of the predicted risk."""
    return ordered_pair_share(scored_df, "denied", "risk").withColumnRenamed(
        "positives", "denials"
    )
