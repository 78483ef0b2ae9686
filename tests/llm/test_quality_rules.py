"""Test the base quality rules against a Python reference and the likelihood ratio against labels."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, shouted
from tests.support import assert_rows_equal
from wagelens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wagelens.llm.queries import quality_verdicts
from wagelens.queries.tables import table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a ", "a ", "b ", "1 ", "\n", "\r\n", "é#", "\x01", "\xa0"]
            )
        ),
        min_size=40,
    )
)
def test_base_metrics_match_reference_implementation(spark, fragment_lists):
    rows = [
        (doc_id, "".join(fragments * (1 + doc_id % 3)))
        for doc_id, fragments in enumerate(fragment_lists)
    ]
    scored_df = apply_quality_rules(create_df(spark, rows, DOCS_SCHEMA), [0])
    assert_rows_equal(
        scored_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    words_by_hash_df = words_df.groupBy(F.hash("word", F.lit("b"), F.lit("c"))).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash_df.filter("size(words) = 2").first().words
    docs = create_df(
        spark,
        [
            (1, f"{word_a} b c {word_b} b c"),
            (2, f"{word_a} b c {word_b} b c {word_a} b c"),
        ],
        DOCS_SCHEMA,
    )
    assert_rows_equal(
        apply_quality_rules(docs, [0]).select("doc_id", "n_repeat_words"),
        [(1, 0), (2, 6)],
    )


def test_handles_edge_case_rows_with_empty_trusted_corpus(odd_docs):
    scored_df = apply_quality_rules(
        odd_docs, fit_log_ratios(odd_docs, odd_docs.limit(0))
    )
    expected = [
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = scored_df.select(*BASE_COLUMNS, "log_ratio", "kept", "words")
    assert_rows_equal(result_df, [(*row, 0.0, not row[-1], "mine") for row in expected])


def test_log_ratio_rejects_out_of_distribution_text_regardless_of_length(spark):
    texts = [generate_text(seed, 60 * (1 + seed % 9)) for seed in range(200)]
    docs = create_df(
        spark,
        [(n, shouted(text) if n % 4 == 0 else text) for n, text in enumerate(texts)],
        DOCS_SCHEMA,
    )
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id % 4 = 1"), buckets=512)
    assert_rows_equal(
        apply_quality_rules(docs, log_ratios).select("doc_id", "kept"),
        [(n, n % 4 > 0) for n in range(200)],
    )
    assert apply_quality_rules(docs, [-250] * 8).first().log_ratio == pytest.approx(
        -0.25
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, [], DOCS_SCHEMA)
    assert apply_quality_rules(docs, fit_log_ratios(docs, docs)).collect() == []


def test_sample_verdicts_match_labels_without_python_udfs(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    labelled_pdf = (
        verdicts_df.filter("NOT base_failed")
        .join(table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (labelled_pdf.quality == 0).sum() > 10 and (
        labelled_pdf.kept == labelled_pdf.quality
    ).mean() > 0.99
