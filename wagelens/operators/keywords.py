"""Keyword suggestions based on job title bigrams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.filings import has_keyword, has_occupation
from wagelens.functions.text import word_bigrams, words
from wagelens.settings import DEFAULTS, TitleRules


def suggest_keywords(
    df: DataFrame,
    titles: TitleRules = DEFAULTS.titles,
    min_target_rows: int = 5,
    min_target_share: float = 0.5,
) -> DataFrame:
    """Return job title bigrams typical of the target occupations, and how many additional filings each would match.

    Titles are highly repetitive, so rows are aggregated by title first and each title is tokenized only once.
    """
    title_counts_df = (
        df.dropna(subset="job_title")
        .groupBy("job_title")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_occupation(titles.occupations)).alias("target_rows"),
        )
    )
    unmatched_count = F.when(has_keyword(titles.keywords), 0).otherwise(
        F.expr("row_count - target_rows")
    )
    return (
        title_counts_df.withColumns(
            {"missed_rows": unmatched_count, "words": words("job_title")}
        )
        .withColumn("phrase", F.explode(F.array_distinct(word_bigrams("words"))))
        .groupBy("phrase")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "target_rows", "missed_rows")
            )
        )
        .selectExpr(
            "phrase",
            "row_count",
            "target_rows",
            "target_rows / row_count AS target_share",
            "missed_rows",
        )
        .filter(
            (F.col("target_rows") >= min_target_rows)
            & (F.col("target_share") >= min_target_share)
        )
    )
