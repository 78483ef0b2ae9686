"""Predict toxicity categories sequentially with a classifier chain (Read et al., 2011).

Each model is a logistic regression on a text's terms and the probabilities predicted by the earlier models. Training
uses out-of-fold predictions for those probabilities, so each model learns how reliable they are on unseen texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.chunks import map_texts, dictionary_encode_words, iter_text_chunks
from wagelens.llm.frames import expand_struct, sample_labelled_docs
from wagelens.llm.linear import LinearModel, SparseMatrix, fit_logistic
from wagelens.sources.scratch import materialize

# English seed words that assign abuse categories to texts already labelled as toxic by a human annotator.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Each word also yields prefix stems of these lengths, so the model generalizes across forms of the same slur.
_STEM_LENGTHS = (4, 6)

# Feature selection thresholds: a term's minimum odds ratio for a category, and its minimum G statistic (p = 0.0001).
# Common words fail the odds ratio test, which keeps the features sparse.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 5, 15.1

# The training matrix is collected to the driver, so top-ranked terms are added only up to this many nonzero entries.
_MAX_CELLS = 2_000_000

_L1, _L2 = 0.02, 0.001


@dataclass(frozen=True)
class ToxicityChain:
    """The selected vocabulary and one model per category, in prediction order."""

    terms: pa.Array
    links: dict[str, LinearModel]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each category's probabilities, keyed by ``CATEGORY_score``."""
        features = _build_features(self.terms, texts)
        scores = {}
        for category, model in self.links.items():
            scores[f"{category}_score"] = probabilities = model.probabilities(features)
            features = features.with_column(probabilities)
        return scores


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeded: Mapping[str, Sequence[str]] | None = None,
    folds: int = 4,
    max_rows: int = 40_000,
    max_terms: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Train a classifier chain on the full text of at most ``max_rows`` labelled documents.

    ``categories`` are the 0/1 columns of ``labels`` in chain order; the last is the overall label. If only that
    label is available, ``seeded`` prepends weakly labelled subcategories: a toxic training text belongs to a
    subcategory if it contains one of its seed words. Seed words are not used at prediction time.

    A null label excludes the row from that category's model, and a null id excludes it from all models. Texts are
    deduplicated. A category with no positive examples (e.g. with empty tables) is never predicted.
    """
    sample = sample_labelled_docs(
        docs, labels.select(id_column, *categories), max_rows, id_column, text_column
    )
    gold_labels = {name: F.col(name).cast("int") > 0 for name in categories}
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    weak_labels = {
        name: gold_labels[categories[-1]] & F.arrays_overlap(words, F.lit(list(seeds)))
        for name, seeds in (seeded or {}).items()
    }
    targets = weak_labels | gold_labels
    sample = materialize(
        sample.select(
            "text", F.array(*targets.values()).cast("array<double>").alias("labels")
        ),
        "toxic",
    )
    terms = _select_discriminative_terms(sample, len(targets), max_terms)
    features, label_matrix, text_hashes = _collect_training_data(
        sample, terms, len(targets)
    )

    models, fold_ids = {}, text_hashes % folds
    for category, y in zip(targets, label_matrix.T, strict=True):
        fit = partial(
            fit_logistic, features, np.nan_to_num(y), l1=_L1, l2=_L2, default_label=0
        )
        sample_weights = np.isfinite(y).astype(float)
        models[category] = fit(sample_weights)
        if len(models) < len(targets):
            out_of_fold = np.zeros(len(y))
            for held_out in (fold_ids == fold for fold in range(folds)):
                out_of_fold[held_out] = fit(sample_weights * ~held_out).probabilities(
                    features
                )[held_out]
            features = features.with_column(out_of_fold)
    return ToxicityChain(terms, models)


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``CATEGORY_score`` for every category, and ``toxic``: whether the last score is at least ``threshold``.

    Every row, including duplicates, is scored on its full text, without a shuffle. Null and empty texts have no terms
    and get the models' base rates. Existing columns are preserved unless an output column has the same name.
    """
    fields = ", ".join(f"`{category}_score`: double" for category in chain.links)
    scored = expand_struct(docs, map_texts(chain.predict, fields, text_column))
    return scored.drop("toxic").withColumn(
        "toxic", F.col(scored.columns[-1]) >= threshold
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and id, plus one id-to-term dictionary for full words and each stem length."""
    rows, word_ids, words = dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    )
    stems = [
        pc.utf8_replace_slice(words, length, 1 << 31, "*") for length in _STEM_LENGTHS
    ]
    return rows, word_ids, [words, *stems]


def _build_term_count_matrix(
    rows: np.ndarray, term_ids: Sequence[np.ndarray], shape: tuple[int, int]
) -> SparseMatrix:
    """Build a document-term count matrix from the column indices of each word's terms; -1 means out of vocabulary."""
    flat_indices = np.concatenate(
        [rows[ids >= 0] * shape[1] + ids[ids >= 0] for ids in term_ids]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseMatrix(*np.divmod(flat_indices, max(shape[1], 1)), counts, shape)


def _build_features(vocabulary: pa.Array, texts: pa.Array) -> SparseMatrix:
    """Return the square root of each relative term frequency, so neither text length nor a repeated word dominates."""
    rows, word_ids, dictionaries = _extract_terms(texts)
    term_ids = [
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[word_ids]
        for terms in dictionaries
    ]
    counts = _build_term_count_matrix(rows, term_ids, (len(texts), len(vocabulary)))
    term_freqs = counts.values / np.bincount(rows, minlength=len(texts))[counts.rows]
    return SparseMatrix(counts.rows, counts.columns, np.sqrt(term_freqs), counts.shape)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        rows, word_ids, dictionaries = _extract_terms(chunk["text"])
        encoded = pa.concat_arrays(dictionaries).dictionary_encode()
        term_ids = [
            ids[word_ids]
            for ids in np.split(encoded.indices.to_numpy(), len(dictionaries))
        ]
        counts = _build_term_count_matrix(
            rows, term_ids, (len(chunk), len(encoded.dictionary))
        )
        doc_freqs = {
            name: np.bincount(
                counts.columns, chunk[name].to_numpy()[counts.rows], counts.shape[1]
            ).astype(np.int64)
            for name in chunk.schema.names[1:]
        }
        yield pa.record_batch({"term": encoded.dictionary} | doc_freqs)


def _select_discriminative_terms(
    sample: DataFrame, category_count: int, max_terms: int
) -> pa.Array:
    """Select the terms most significantly overrepresented in any category, ranked by G statistic."""
    indicators = {
        f"positive_{i}": F.coalesce(F.col("labels")[i], F.lit(0.0))
        for i in range(category_count)
    }
    labelled = sample.select(
        "text",
        F.lit(1.0).alias("texts"),
        *(col.alias(name) for name, col in indicators.items()),
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in labelled.columns[1:]
    ]
    totals = labelled.agg(*sums).first()
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in labelled.columns[1:])]
    )
    counts = (
        labelled.mapInArrow(_count_document_frequencies, schema)
        .groupBy("term")
        .agg(*sums)
    )
    max_g = F.array_max(
        F.array(
            *(
                _g_statistic(F.col(name), totals[name], totals.texts)
                for name in indicators
            )
        )
    )
    significant = counts.select("term", "texts", max_g.alias("evidence")).filter(
        F.col("evidence") >= _MIN_EVIDENCE
    )
    top_terms = significant.orderBy(F.desc("evidence"), "term").take(max_terms)
    cutoff = np.searchsorted(
        np.cumsum([row.texts for row in top_terms]), _MAX_CELLS, "right"
    )
    return pa.array([row.term for row in top_terms[:cutoff]], pa.string())


def _g_statistic(positive: Column, total_positive: float, total_texts: float) -> Column:
    """Return a term's G statistic against the category's base rate, or 0 if its odds ratio is too low."""
    doc_freq = F.col("texts")
    base_rate = total_positive / max(total_texts, 1)
    negative = doc_freq - positive
    negative_part = F.when(
        negative > 0, negative * F.log(negative / (doc_freq * (1 - base_rate)))
    ).otherwise(0.0)
    statistic = 2 * (
        positive * F.log(positive / (doc_freq * base_rate)) + negative_part
    )
    is_discriminative = (
        positive * (1 - base_rate) > _MIN_ODDS_RATIO * negative * base_rate
    )
    return (
        F.when(is_discriminative, statistic).otherwise(0.0)
        if 0 < base_rate < 1
        else F.lit(0.0)
    )


def _collect_training_data(
    sample: DataFrame, terms: pa.Array, category_count: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels (NaN if unknown) and text hashes. The texts stay on the executors."""

    def vectorize(texts: pa.Array) -> dict:
        x = _build_features(terms, texts)
        offsets = np.searchsorted(x.rows, np.arange(len(texts) + 1)).astype(np.int32)
        arrays = {
            "columns": x.columns.astype(np.int32),
            "values": x.values.astype(np.float32),
        }
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in arrays.items()
        }

    rows = expand_struct(
        sample,
        map_texts(vectorize, "columns: array<int>, values: array<float>", "text"),
    )
    rows = rows.select(
        F.xxhash64("text").alias("lot"),
        F.hash("labels").alias("tie"),
        "labels",
        "columns",
        "values",
    )
    table = rows.toArrow().sort_by([("lot", "ascending"), ("tie", "ascending")])
    labels, columns, values = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("labels", "columns", "values")
    )
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    features = SparseMatrix(row_indices, columns, values, (len(table), len(terms)))
    return features, labels.reshape(-1, category_count), table["lot"].to_numpy()
