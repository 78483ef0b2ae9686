"""Predict the standard occupation from the free-text job title.

A title's features (the ``clue`` column) are its unigrams, its bigrams and its full token set. Training stores
each feature's most frequent occupation and a confidence weight. New titles are classified by a weighted vote of
their features. The model is a lookup table, so neither features nor occupations need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import label, word_bigrams, words
from wagelens.operators.joins import join_lookup, hint_shuffle_join
from wagelens.sources.parquet import write_parquet

# Feature added to every training title. It gives the majority class, the fallback for titles with no known features.
_ANY_TITLE = "*"


def _prepare_titles(release: DataFrame) -> DataFrame:
    return release.select(
        "case_number",
        "job_title",
        label("soc_title", "upper").alias("occupation"),
        F.upper("job_title").alias("title"),
    )


def _explode_title_features(titles: DataFrame, *extra_features: str) -> DataFrame:
    token_set = F.concat(
        F.lit("="), F.array_join(F.sort_array(F.array_distinct("words")), " ")
    )
    features = F.array_distinct(
        F.concat(
            "words",
            word_bigrams("words"),
            F.array(token_set, *map(F.lit, extra_features)),
        )
    )
    return titles.withColumn("words", F.coalesce(words("title"), F.array())).withColumn(
        "clue", F.explode(features)
    )


def _argmax_occupation(score_column: str) -> Column:
    """Return an aggregate that selects the highest-scoring occupation, breaking ties alphabetically."""
    return F.min(F.struct(-F.col(score_column), "occupation")).occupation


def train(release: DataFrame, model_path: str) -> None:
    """Train on the filings that have an occupation and save the model."""
    titles = (
        _prepare_titles(release)
        .dropna(subset="occupation")
        .groupBy("title", "occupation")
        .count()
    )
    cooccurrences = (
        _explode_title_features(titles, _ANY_TITLE)
        .groupBy("clue", "occupation")
        .agg(F.sum("count").alias("rows"))
    )
    # Odds of a correct prediction. Add-one smoothing keeps a feature seen only once from being treated as certain.
    odds = F.max("rows") / (F.sum("rows") - F.max("rows") + 1)
    feature_weights = cooccurrences.groupBy("clue").agg(
        _argmax_occupation("rows").alias("occupation"), odds.alias("vote")
    )
    write_parquet(feature_weights, f"{model_path}/clues")


def score(release: DataFrame, model_path: str) -> DataFrame:
    """Return each filing's actual ``occupation`` and ``predicted_occupation``. Each distinct title is scored once."""
    filings = _prepare_titles(release)
    feature_weights = release.sparkSession.read.parquet(f"{model_path}/clues")
    predictions = (
        join_lookup(
            _explode_title_features(filings.select("title").distinct()),
            hint_shuffle_join(feature_weights),
            ["clue"],
            "inner",
        )
        .groupBy("title", "occupation")
        .agg(F.sum(F.col("vote").cast("decimal(28, 9)")).alias("votes"))
        .groupBy("title")
        .agg(_argmax_occupation("votes").alias("predicted_occupation"))
    )
    majority_class = (
        feature_weights.filter(F.col("clue") == _ANY_TITLE)
        .select("occupation")
        .scalar()
    )
    scored_df = join_lookup(filings, hint_shuffle_join(predictions), ["title"]).drop(
        "title"
    )
    return scored_df.withColumn(
        "predicted_occupation", F.coalesce("predicted_occupation", majority_class)
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy over the filings that have an occupation."""
    return scored_df.selectExpr(
        "count(occupation) AS filings",
        "avg(int(occupation = predicted_occupation)) AS accuracy",
    )
