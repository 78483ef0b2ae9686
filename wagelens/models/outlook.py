"""Predict which employers will sponsor a data-job transfer next, to prioritize outreach.

Training splits the history by time: the features are each employer's case counts before the last quarter, and
the label is whether a new transfer followed in that quarter. Employers with the same counts and label are
aggregated into one weighted example, which keeps the logistic regression's iterations cheap.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import is_transfer, is_target_job
from wagelens.functions.text import label
from wagelens.models.common import (
    load_fitted_model,
    ordered_pair_share,
    save_fitted_model,
    with_prior_examples,
)
from wagelens.operators.columns import as_timestamp, union_all
from wagelens.operators.joins import select_non_null_keys, hint_shuffle_join
from wagelens.operators.quantiles import compute_quantiles
from wagelens.settings import DEFAULTS, TitleRules
from wagelens.sources.parquet import write_parquet
from wagelens.sources.scratch import materialize

_HORIZON_DAYS = 91

# Use this percentile of the decision dates as the end of the history, since the latest dates are erroneous.
_END_PERCENTILE = 99.5

# Per-employer count features, each mapped to the SQL predicate that selects its cases.
_COUNT_CONDITIONS = {
    "past_cases": "data_transfer",
    "data_jobs": "data_job",
    "transfers": "transfer",
    "all_cases": "true",
}


def sponsor_outlook(
    history: DataFrame,
    holdout_df: DataFrame,
    output_path: str,
    title_rules: TitleRules = DEFAULTS.titles,
) -> DataFrame:
    """Return each employer in the history with ``past_cases``, the ``sponsored`` holdout label and its predicted ``chance``.

    The model is trained on the history only. Writes ``model``, ``scores`` and ``evaluation`` under ``output_path``.
    """
    cases = materialize(_cases(history, title_rules), "past-cases")
    _train(cases, f"{output_path}/model")
    new_transfers = (
        _cases(holdout_df, title_rules)
        .filter("data_transfer")
        .join(hint_shuffle_join(cases), "case_number", "left_anti")
    )
    sponsors = hint_shuffle_join(
        new_transfers.selectExpr("employer", "true AS sponsored").distinct()
    )
    predictions = (
        _score(cases, f"{output_path}/model")
        .join(sponsors, "employer", "left")
        .fillna(False)
    )
    scores = write_parquet(
        predictions.select("employer", "past_cases", "sponsored", "chance"),
        f"{output_path}/scores",
    )
    auc_metrics = (
        ordered_pair_share(scores, "sponsored", score_column).select(
            F.lit(score_column).alias("ordered_by"), "*"
        )
        for score_column in ("chance", "past_cases")
    )
    write_parquet(union_all(auc_metrics), f"{output_path}/evaluation")
    return scores


def _cases(filings: DataFrame, title_rules: TitleRules) -> DataFrame:
    """Aggregate filings to one row per employer and case, with case type flags and the earliest decision ``day``."""
    event_time = F.coalesce(
        as_timestamp(filings, "decision_date"), as_timestamp(filings, "received_date")
    )
    flagged_df = select_non_null_keys(
        filings.dropna(subset="case_number"),
        "case_number",
        F.unix_date(event_time.cast("date")).alias("day"),
        is_target_job(title_rules).alias("data_job"),
        is_transfer().eqNullSafe(True).alias("transfer"),
        employer=label("employer_name", "upper"),
    )
    flag_conditions = {
        "data_job": "data_job",
        "transfer": "transfer",
        "data_transfer": "data_job AND transfer",
    }
    flag_aggregates = (
        F.bool_or(F.expr(condition)).alias(name)
        for name, condition in flag_conditions.items()
    )
    return flagged_df.groupBy("employer", "case_number").agg(
        F.min("day").alias("day"), *flag_aggregates
    )


def _count_aggregates(row_filter: Column) -> list[Column]:
    return [
        F.count_if(row_filter & F.expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    ]


def _with_features(employers: DataFrame, scale: float = 1.0) -> DataFrame:
    log_counts = F.array(*(F.log1p(F.col(name) * scale) for name in _COUNT_CONDITIONS))
    return employers.withColumn("features", array_to_vector(log_counts))


def _train(cases: DataFrame, model_path: str) -> None:
    end_row = compute_quantiles(cases, "day", {"day": _END_PERCENTILE}).first()
    in_label_window = (
        F.col("day") > (end_row.day if end_row else 0) - _HORIZON_DAYS
    ).eqNullSafe(True)
    target = (
        F.bool_or(in_label_window & F.col("data_transfer"))
        .cast("double")
        .alias("label")
    )
    labeled_df = (
        cases.groupBy("employer")
        .agg(*_count_aggregates(~in_label_window), target)
        .filter("all_cases > 0")
    )
    examples = materialize(
        labeled_df.groupBy(*_COUNT_CONDITIONS, "label").agg(
            F.count("*").cast("double").alias("weight")
        ),
        "sponsors",
    )
    # Training counts exclude the last quarter, so scale them up to match the full-history counts used for scoring.
    scale = cases.count() / (
        examples.agg(F.expr("sum(all_cases * weight)")).first()[0] or 1
    )
    prior_examples = [
        dict.fromkeys(_COUNT_CONDITIONS, 0) | {"label": outcome, "weight": 0.1}
        for outcome in (0.0, 1.0)
    ]
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    save_fitted_model(
        cases.sparkSession,
        estimator.fit(
            _with_features(with_prior_examples(examples, prior_examples), scale)
        ),
        model_path,
    )


def _score(cases: DataFrame, model_path: str) -> DataFrame:
    model = load_fitted_model(cases.sparkSession, LogisticRegressionModel, model_path)
    scored_df = model.transform(
        _with_features(cases.groupBy("employer").agg(*_count_aggregates(F.lit(True))))
    )
    return scored_df.select(
        "employer",
        "past_cases",
        vector_to_array(F.col("probability"))[1].alias("chance"),
    )
