"""Corpus pipeline: filter low-quality, toxic, near-duplicate and benchmark-contaminated documents, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains the
labels and benchmark tables. Both classifiers are trained on the directory's labelled documents, including any that
an earlier stage filtered out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.bpe import Vocabulary, encode_texts
from wagelens.llm.decontamination import drop_contaminated_documents, find_overlaps
from wagelens.llm.frames import text_or_empty
from wagelens.llm.jaccard_join import JaccardJoin
from wagelens.llm.quality_classifier import fit_rule_ensemble, score_quality
from wagelens.llm.toxicity import CATEGORY_SEEDS, fit_toxicity_chain, score_toxicity
from wagelens.queries.tables import table
from wagelens.sources.scratch import WorkingTable


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that columns added by a scorer cannot overwrite the input columns."""
    return docs.select(F.struct("*").alias("document"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows the rule ensemble classifies as high quality, unchanged. Null text is scored as empty."""
    ensemble = fit_rule_ensemble(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    scored_df = score_quality(
        _pack_rows_as_struct(docs), ensemble, text_column="document.text"
    )
    return scored_df.filter("predicted = 1").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows the classifier chain does not flag as toxic, unchanged. Null text is scored as empty."""
    chain = fit_toxicity_chain(
        table(spark, sf_dir, "documents"),
        table(spark, sf_dir, "labels"),
        seeded=CATEGORY_SEEDS,
    )
    return (
        score_toxicity(_pack_rows_as_struct(docs), chain, text_column="document.text")
        .filter("NOT toxic")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with no words are always kept."""
    return JaccardJoin(docs).one_per_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged. Rows with no words are always kept."""
    return drop_contaminated_documents(
        docs, find_overlaps(docs, table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, token IDs, token count and decode round-trip flag. Null text is treated as empty."""
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), Vocabulary.load(), with_decoded=True
    )
    round_trip = (F.col("decoded") == text_or_empty("text")).alias("round_trip")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        round_trip,
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is written to Parquet in the shared checkpoint directory and released once the next stage's
    output has been written.
    """
    docs = table(spark, sf_dir, "documents")
    working_table = WorkingTable("corpus")
    for _, stage in STAGES:
        docs = working_table.replace(stage(spark, docs, sf_dir))
    return docs
