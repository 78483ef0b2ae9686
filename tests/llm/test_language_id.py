"""Tests for language identification on synthetic languages and held-out sample documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.llm.texts import DOCS_SCHEMA, LONG_TEXT, generate_text
from tests.support import assert_rows_equal
from wagelens.llm.language_id import fit_language_model, identify_languages
from wagelens.llm.queries import language_predictions
from wagelens.queries.tables import table

LABELLED_SCHEMA = "lang string, text string"

# The second language is written in two scripts.
LANGUAGE_LABELS = {"aa": "first", "bb": "second", "cc": "second"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(n, 20 + n, script))
        for script, language in LANGUAGE_LABELS.items()
        for n in range(60)
    ]
    noise_rows = [
        (None, generate_text(1, language="bb")),
        ("first", None),
        ("digits", "123"),
        *[rows[0]] * 100,
    ]
    return fit_language_model(
        create_df(spark, rows + noise_rows, LABELLED_SCHEMA), max_rows_per_language=50
    )


def test_fits_separate_centroids_per_script(spark, model):
    docs = create_df(
        spark,
        [
            (language, generate_text(99, 200, script))
            for script, language in LANGUAGE_LABELS.items()
        ],
        LABELLED_SCHEMA,
    )
    assert all(
        row.language == row.lang and 0.9 < row.score <= 1
        for row in identify_languages(docs, model).collect()
    )
    assert model.languages == ["first"] * 4 + ["second"] * 4
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_text_far_from_all_centroids_is_undetermined(spark, model):
    row = identify_languages(
        create_df(spark, [(1, "γλώσσα που δεν υπάρχει στο μοντέλο")], DOCS_SCHEMA),
        model,
    ).first()
    assert (
        row.language == "und"
        and row.nearest_language in model.languages
        and row.score < 0.2
    )


def test_long_text_is_scored_without_truncation(spark, model):
    docs = create_df(
        spark,
        [(1, LONG_TEXT), (2, f"{LONG_TEXT} {generate_text(1, 5000, 'cc')}")],
        DOCS_SCHEMA,
    )
    scores = dict(identify_languages(docs, model).select("doc_id", "score").collect())
    assert scores[2] < scores[1] - 0.1


def test_handles_edge_case_rows(odd_docs, model):
    result_df = identify_languages(odd_docs, model).selectExpr(
        "doc_id", "language", "nearest_language = 'und'", "size"
    )
    rows_without_letters = [
        (doc_id, "und", True, "mine") for doc_id in (1, 2, 3, 4, None)
    ]
    identified_rows = [
        (doc_id, "first", False, "mine") for doc_id in (6, 7, 7, 8, 8, None)
    ]
    assert_rows_equal(
        result_df, [*rows_without_letters, (5, "und", False, "mine"), *identified_rows]
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert_rows_equal(
        identify_languages(create_df(spark, [(1, "word")], DOCS_SCHEMA), empty_model),
        [(1, "word", "und", "und", 0.0)],
    )
    assert identify_languages(empty_df, empty_model).collect() == []


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = table(spark, sample_dir, "documents")
    predictions = language_predictions(spark, sample_dir)
    held_out_pdf = (
        predictions.filter("held_out")
        .join(docs.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 150
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    )
    relabelled_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(language_predictions(spark, str(tmp_path)), predictions)
