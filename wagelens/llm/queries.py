"""Queries that run the operators, with their default settings, on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.bpe import Vocabulary, encode_texts
from wagelens.llm.decontamination import find_overlaps
from wagelens.llm.frames import filter_by_keys
from wagelens.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from wagelens.llm.jaccard_join import JaccardJoin
from wagelens.llm.language_id import fit_language_model, identify_languages
from wagelens.llm.quality_classifier import fit_rule_ensemble, score_quality
from wagelens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wagelens.llm.toxicity import CATEGORY_SEEDS, fit_toxicity_chain, score_toxicity
from wagelens.queries.tables import table


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for insults, contempt and overall toxicity, and flag the toxic ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    chain = fit_toxicity_chain(
        docs, table(spark, data_dir, "labels"), seeded=CATEGORY_SEEDS
    )
    return score_toxicity(docs, chain).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, and count the documents at least 80% similar to it."""
    return JaccardJoin(table(spark, data_dir, "documents")).classes()


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT 'item', NULL, CAST(item_id AS VARCHAR), text FROM benchmark),
worded AS (
    SELECT kind, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT item, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE kind = 'document'),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed),
phrases AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (size, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id) WHERE kind = 'document'
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item, with a count and digest of the matched items."""
    overlaps = find_overlaps(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition and similarity to the documents labelled as good."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        table(spark, data_dir, "labels")
        .filter("quality = 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    log_ratios = fit_log_ratios(
        docs, filter_by_keys(docs, F.col("doc_id"), trusted_ids, "left_semi")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the main content."""
    pages = table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing the token ids and the decoded text."""
    return encode_texts(
        table(spark, data_dir, "documents"), Vocabulary.load(), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A fifth of the documents are held out of training for evaluation."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    return identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        F.col("nearest_language").alias("lang_pred"),
        "score",
        F.col("language").alias("lang_accepted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A quarter of the labels are held out of training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    ensemble = fit_rule_ensemble(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
