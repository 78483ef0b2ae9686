"""Tests for the toxicity classifier chain. The abusive texts are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
)
from tests.support import assert_rows_equal
from wagelens.llm import toxicity
from wagelens.llm.linear import SparseMatrix, fit_logistic
from wagelens.llm.toxicity import CATEGORY_SEEDS, fit_toxicity_chain, score_toxicity
from wagelens.queries.tables import table

CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_examples(spark, doc_ids):
    """Return documents and labels with one insult and one threat per five documents. Some labels are null."""
    toxic_words = {0: "idiot", 1: "zzhurt"}
    docs = [
        (
            n,
            (
                replace_words(generate_text(n), 3, 40, word=toxic_words[n % 5])
                if n % 5 in toxic_words
                else generate_text(n)
            ),
        )
        for n in doc_ids
    ]
    labels = [
        (n, None if n % 11 == 0 else int(n % 5 == 0), int(n % 5 == 1), int(n % 5 < 2))
        for n in doc_ids
    ]
    return create_df(spark, docs, DOCS_SCHEMA), create_df(
        spark, labels, "doc_id long, insult int, threat int, toxic int"
    )


@pytest.fixture(scope="module")
def chain(spark):
    return fit_toxicity_chain(*make_labelled_examples(spark, range(200)), CATEGORIES)


def test_predicts_every_category_on_unseen_texts(spark, chain):
    docs, _ = make_labelled_examples(spark, range(300, 350))
    predictions_df = score_toxicity(docs, chain).selectExpr(
        "doc_id", "insult_score > 0.5", "threat_score > 0.5", "toxic"
    )
    assert_rows_equal(
        predictions_df,
        [(n, n % 5 == 0, n % 5 == 1, n % 5 < 2) for n in range(300, 350)],
    )
    assert (chain.links["toxic"].weights[-2:] > 0).all()


def test_downstream_classifier_trains_on_out_of_fold_predictions(spark):
    with patch.object(toxicity, "fit_logistic", wraps=fit_logistic) as fit_spy:
        fit_toxicity_chain(
            *make_labelled_examples(spark, range(200)),
            ["threat", "toxic"],
            folds=3,
            max_rows=120
        )
    _, *fold_calls, final_call = fit_spy.call_args_list
    features = final_call.args[0]
    upstream_scores = features.values[features.columns == features.shape[1] - 1]
    held_out_masks = [call.args[2] == 0 for call in fold_calls]
    assert len(upstream_scores) == 120 and (sum(held_out_masks) == 1).all()
    for call, mask in zip(fold_calls, held_out_masks, strict=True):
        assert upstream_scores[mask] == pytest.approx(
            fit_logistic(*call.args, **call.kwargs).probabilities(call.args[0])[mask]
        )


def test_held_out_sample_predictions_match_labels(spark, data_root):
    docs, labels = (
        table(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    fitted_chain = fit_toxicity_chain(
        docs, labels.filter("doc_id % 4 > 0"), seeded=CATEGORY_SEEDS
    )
    held_out_df = docs.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    result_pdf = (
        score_toxicity(held_out_df, fitted_chain).select("truth", "toxic").toPandas()
    )
    assert list(fitted_chain.links) == ["insult", "contempt", "toxic"]
    assert (
        result_pdf.toxic[result_pdf.truth].mean() > 0.9
        and result_pdf.toxic[~result_pdf.truth].mean() < 0.01
    )


def test_scores_edge_case_rows_and_preserves_input_columns(odd_docs, chain):
    scored_df = score_toxicity(odd_docs, chain)
    assert_rows_equal(
        scored_df.select("doc_id", "toxic", "score", "`a.b`"),
        [(n, False, "mine", "mine") for n, _ in EDGE_CASE_ROWS],
    )


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    assert (
        score_toxicity(
            create_df(spark, [(1, LONG_TEXT + " Idiot!" * 5000)], DOCS_SCHEMA), chain
        )
        .first()
        .toxic
    )


def test_chain_fitted_on_empty_input_predicts_non_toxic(spark, odd_docs):
    docs, labels = make_labelled_examples(spark, [])
    untrained_chain = fit_toxicity_chain(docs, labels, CATEGORIES)
    assert score_toxicity(odd_docs, untrained_chain).filter("toxic").isEmpty()
    assert score_toxicity(docs, untrained_chain).collect() == []


def test_logistic_regression_converges_to_elastic_net_optimum():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 6)) * (rng.random((300, 6)) < 0.4)
    labels = (rng.random(300) < 0.2 + 0.7 * dense[:, 0]).astype(float)
    x = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    model = fit_logistic(x, labels, np.ones(300), l1=3.0, l2=0.5, default_label=0)
    gradient = dense.T @ (model.probabilities(x) - labels) + 0.5 * model.weights
    nonzero_mask = model.weights != 0
    assert (
        nonzero_mask[0]
        and not nonzero_mask.all()
        and (np.abs(gradient[~nonzero_mask]) <= 3.0).all()
    )
    assert gradient[nonzero_mask] == pytest.approx(
        -3.0 * np.sign(model.weights[nonzero_mask]), abs=0.1
    )
