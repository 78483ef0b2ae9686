"""Tests for each pipeline stage, using a synthetic corpus with injected bad documents."""

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.llm.texts import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    shouted,
)
from tests.support import assert_rows_equal

LEAKED_TEXT = generate_text(500, 15, "bb")

# Documents each stage must filter out. The insult is synthetic test data.
BAD_DOCS_BY_STAGE = {
    "quality_classifier": [(101, shouted(generate_text(101)))],
    "toxicity": [(102, replace_words(generate_text(102), 5, 50, word="idiot"))],
    "ngram_jaccard_join": [
        (104, generate_text(103)),
        (105, replace_words(generate_text(103), 79)),
    ],
    "benchmark_decontamination": [(106, f"{generate_text(106)} {LEAKED_TEXT}")],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(200, 350)
    corruptions = {0: shouted, 1: lambda text: replace_words(text, 3, 40, word="idiot")}
    tables = {
        "documents": (
            [(n, corruptions.get(n % 5, str)(generate_text(n))) for n in doc_ids],
            DOCS_SCHEMA,
        ),
        "labels": (
            [(n, int(n % 5 > 0), int(n % 5 == 1)) for n in doc_ids],
            LABELS_SCHEMA,
        ),
        "benchmark": (
            [(1, LEAKED_TEXT), (2, generate_text(202))],
            "item_id long, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_removes_targeted_docs_and_does_not_modify_edge_case_rows(
    spark, corpus_dir, odd_docs, name, stage
):
    injected_rows = [
        (103, generate_text(103)),
        *(row for rows in BAD_DOCS_BY_STAGE.values() for row in rows),
    ]
    docs = odd_docs.unionByName(
        create_df(spark, injected_rows, DOCS_SCHEMA), allowMissingColumns=True
    )
    filtered_df = stage(spark, docs, corpus_dir)
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert_rows_equal(
        [row[:2] for row in rows if row.score is None],
        set(injected_rows) - set(BAD_DOCS_BY_STAGE[name]),
    )
    retained_edge_cases = [row for row in rows if row.score is not None]
    assert {row[2:] for row in retained_edge_cases} == {("mine",) * 10}
    if name == "quality_classifier":
        assert (
            set(EDGE_CASE_ROWS[6:-1])
            <= {row[:2] for row in retained_edge_cases}
            <= set(EDGE_CASE_ROWS)
        )
    else:
        assert_rows_equal(
            [row[:2] for row in retained_edge_cases],
            set(EDGE_CASE_ROWS) if name == "ngram_jaccard_join" else EDGE_CASE_ROWS,
        )


def test_tokenizes_edge_case_rows(spark, corpus_dir, odd_docs):
    tokenized_df = corpus_pipeline.tokenize(spark, odd_docs, corpus_dir).selectExpr(
        "doc_id", "n_tokens > 0", "round_trip"
    )
    assert_rows_equal(
        tokenized_df, [(doc_id, bool(text), True) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_pipeline_outputs_only_clean_documents(spark, corpus_dir, vocabulary):
    clean_ids = [n for n in range(200, 350) if n % 5 > 1 and n != 202]
    expected = [(n, vocabulary.encode(generate_text(n)).tolist()) for n in clean_ids]
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids"), expected
    )


def test_empty_tables_pass_through_all_stages(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
