"""Predict the market wage for a job.

The log wage is modelled in three stages: the occupation's median wage; a ridge regression on the job title
tokens, states and petition type; and an employer premium estimated from the remaining residuals.
Occupation and employer effects are joined as lookup tables, so they do not need to fit on one machine.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import label, matching_names, words
from wagelens.layout import PETITION_COLUMNS, STATE_COLUMNS, WAGE_COLUMN
from wagelens.models.common import (
    load_fitted_model,
    save_fitted_model,
    compute_median_wages,
    with_prior_examples,
    with_median_wage,
)
from wagelens.operators.cleaning import clean
from wagelens.operators.joins import broadcast_by_row_count, join_lookup
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize

# Few enough features for the normal equation solver, which needs only one pass over the data.
_HASHED_TERMS = 1024

# Log residuals are clipped to this magnitude, since larger ones usually indicate a wrong pay unit.
_LARGEST_GAP = 0.7

# Pseudo-count of zero-residual offers that shrinks each employer's premium towards 0.
_EMPLOYER_PRIOR_ROWS = 3


def _prepare_offers(release: DataFrame) -> DataFrame:
    state_terms = F.array(
        *(F.concat_ws("=", F.lit(name), label(name, "upper")) for name in STATE_COLUMNS)
    )
    petition_terms = matching_names(
        (name, F.col(name).try_cast("double") > 0) for name in PETITION_COLUMNS
    )
    return (
        clean(release)
        .filter(F.col(WAGE_COLUMN) > 0)
        .select(
            "case_number",
            "job_title",
            "soc_title",
            F.col(WAGE_COLUMN).alias("wage"),
            label("soc_title").alias("occupation"),
            label("employer_name", "upper").alias("employer"),
            F.concat(
                F.coalesce(words("job_title"), F.array()), state_terms, petition_terms
            ).alias("terms"),
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_TERMS, binary=True
    ).transform(df)


def _clipped_log_residual(expected_log_wage: Column) -> Column:
    return F.greatest(
        F.lit(-_LARGEST_GAP),
        F.least(F.lit(_LARGEST_GAP), F.ln("wage") - expected_log_wage),
    )


def train(release: DataFrame, model_path: str) -> None:
    """Train on a release's cleaned offers and save the model."""
    offers = materialize(
        _prepare_offers(release).select("wage", "occupation", "employer", "terms"),
        "offers",
    )
    offers = with_median_wage(
        offers, write_parquet(compute_median_wages(offers), f"{model_path}/occupations")
    )
    labeled_df = offers.select(
        "terms", _clipped_log_residual(F.ln("usual_wage")).alias("label")
    )
    examples = with_prior_examples(labeled_df, [{"terms": [""], "label": 0.0}])
    model = LinearRegression(solver="normal", regParam=1e-4, standardization=False).fit(
        _with_features(examples)
    )
    save_fitted_model(release.sparkSession, model, model_path)
    residual = _clipped_log_residual(F.ln("usual_wage") + F.col("prediction"))
    premiums = (
        model.transform(_with_features(offers.dropna(subset="employer")))
        .groupBy("employer")
        .agg((F.sum(residual) / (F.count("*") + _EMPLOYER_PRIOR_ROWS)).alias("premium"))
    )
    write_parquet(premiums, f"{model_path}/employers")


def score(release: DataFrame, model_path: str) -> DataFrame:
    """Return each cleaned offer with its ``predicted_wage`` and the occupation median, ``usual_wage``, as a baseline."""
    spark = release.sparkSession
    offers = with_median_wage(
        _prepare_offers(release), spark.read.parquet(f"{model_path}/occupations")
    )
    offers = join_lookup(
        offers,
        broadcast_by_row_count(spark.read.parquet(f"{model_path}/employers")),
        ["employer"],
    )
    scored_df = load_fitted_model(spark, LinearRegressionModel, model_path).transform(
        _with_features(offers)
    )
    predicted_wage = F.expr(
        "usual_wage * exp(prediction + coalesce(premium, 0))"
    ).alias("predicted_wage")
    return scored_df.select(
        "case_number", "job_title", "soc_title", "wage", predicted_wage, "usual_wage"
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and the baseline."""
    return scored_df.selectExpr(
        "count(*) AS offers",
        "avg(abs(ln(predicted_wage / wage))) AS model_error",
        "avg(abs(ln(usual_wage / wage))) AS baseline_error",
    )
