"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams of length one to three. Spherical k-means fits
several centroids per language to cover its scripts and registers, and the highest cosine similarity determines the
prediction. A text farther from its nearest centroid than nearly all training texts of that language is rejected as
an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.llm.chunks import to_list_array, map_texts, iter_text_chunks
from wagelens.llm.frames import expand_struct, lot, oversample_fraction, text_or_empty

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Caps the collected and broadcast model at 128 MB of centroids, or 512 languages with the default settings.
_MAX_MODEL_CELLS = 1 << 25
_KMEANS_ITERATIONS = 10

# Odd hash multipliers for the current, previous and next character.
_OWN, _BEFORE, _AFTER = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket IDF weights, a matrix with one column per centroid, and each centroid's language and radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, list]:
        """Return the prediction columns described in ``identify_languages``."""
        results = []
        for buckets, weights in _compute_tfidf_vectors(self.idf, texts):
            if not len(buckets) or not self.languages:
                results.append((UNDETERMINED, UNDETERMINED, 0.0))
                continue
            similarities = weights @ self.centroids[buckets]
            best_index = similarities.argmax()
            nearest = self.languages[best_index]
            score = min(float(similarities[best_index]), 1.0)
            results.append(
                (
                    nearest if 1 - score <= self.radii[best_index] else UNDETERMINED,
                    nearest,
                    score,
                )
            )
        return dict(
            zip(
                ("language", "nearest_language", "score"),
                map(list, zip(*results, strict=True)),
                strict=True,
            )
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_rows_per_language: int = 1000,
    outlier_share: float = 0.005,
    bucket_bits: int = 14,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on the labeled rows. Document frequencies are computed over all labeled rows.

    Centroids and radii are fitted on at most ``max_rows_per_language`` distinct, untruncated texts, in one task per
    language; ``outlier_share`` is the fraction of those outside the radius. Texts without letters do not affect the
    centroids or radii, and empty input produces a model with no languages.
    """
    labeled = docs.select(
        F.col(label_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    labeled = labeled.dropna(subset=["language"])
    max_languages = (_MAX_MODEL_CELLS >> bucket_bits) // centroids_per_language
    row_counts = dict(labeled.groupBy("language").count().take(max_languages + 1))
    if len(row_counts) > max_languages:
        raise ValueError(
            f"{label_column} has over {max_languages} values; use fewer buckets or centroids"
        )
    idf = _compute_idf(labeled, sum(row_counts.values()), bucket_bits)

    def fit_centroids(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = np.zeros(
            (min(max_rows_per_language, row_counts[key[0].as_py()]), len(idf)),
            np.float32,
        )
        for chunk in iter_text_chunks(batches):
            for rank, (buckets, weights) in zip(
                chunk["place"].to_pylist(),
                _compute_tfidf_vectors(idf, chunk["text"]),
                strict=True,
            ):
                vectors[rank - 1, buckets] = weights
        if (has_letters := vectors.any(axis=1)).any():
            centroids = _spherical_kmeans(
                vectors, np.flatnonzero(has_letters)[:centroids_per_language]
            )
            radius = np.quantile(
                1 - (vectors @ centroids.T).max(axis=1)[has_letters],
                1 - outlier_share,
                method="higher",
            )
            metadata = {
                "language": [key[0].as_py()] * len(centroids),
                "radius": [float(radius) + 1e-4] * len(centroids),
            }
            yield pa.record_batch(
                metadata | {"centroid": to_list_array(list(centroids))}
            )

    sample = _sample_per_language(labeled, row_counts, max_rows_per_language).groupBy(
        "language"
    )
    table = sample.applyInArrow(
        fit_centroids, "language string, radius double, centroid array<float>"
    ).toArrow()
    table = table.sort_by("language")
    centroids = np.ascontiguousarray(
        pc.list_flatten(table["centroid"]).to_numpy().reshape(-1, len(idf)).T
    )
    return LanguageModel(
        idf, centroids, table["language"].to_pylist(), table["radius"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity as ``score``, and the predicted ``language``.

    ``language`` is the nearest language, or ``und`` if the text falls outside its radius. Each row, including
    duplicates, is classified independently on its full text, without a shuffle. Null texts, texts without letters,
    and all texts under a model with no languages get ``und`` with score 0. Ties are broken alphabetically by
    language. Existing columns are preserved unless an output column has the same name.
    """
    schema = "language: string, nearest_language: string, score: double"
    return expand_struct(docs, map_texts(model.predict, schema, text_column))


def _count_ngrams(
    bits: int, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hash buckets and counts.

    Each letter contributes a unigram, a bigram with the previous character, and a trigram with both neighbors.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        " ".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    letter_indices = np.flatnonzero(is_letter)
    unigrams = code_points[letter_indices] * _OWN
    bigrams = unigrams + code_points[letter_indices - 1] * _BEFORE
    buckets = np.column_stack(
        [unigrams, bigrams, bigrams + code_points[letter_indices + 1] * _AFTER]
    ) >> (32 - bits)
    for text_buckets in np.split(
        buckets,
        np.searchsorted(
            letter_indices, np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)
        )[:-1],
    ):
        counts = np.bincount(text_buckets.ravel())
        nonzero_buckets = np.flatnonzero(counts > 0)
        yield nonzero_buckets, counts[nonzero_buckets]


def _compute_tfidf_vectors(
    idf: np.ndarray, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's buckets and L2-normalized TF-IDF weights, using sublinear (log) term frequency."""
    for buckets, counts in _count_ngrams(len(idf).bit_length() - 1, texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
        yield buckets, weights / np.sqrt(weights @ weights)


def _count_document_frequencies(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << bits, np.int64)
    for chunk in iter_text_chunks(batches):
        for buckets, _ in _count_ngrams(bits, chunk["text"]):
            doc_freqs[buckets] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _compute_idf(docs: DataFrame, num_docs: int, bits: int) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_document_frequencies, bits), "bucket long, documents long"
    )
    table = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        table["bucket"].to_numpy(), table["documents"].to_numpy(), 1 << bits
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    docs: DataFrame, row_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample the distinct texts with the lowest sampling hashes per language, ranked from 1 in ``place``."""
    fractions = [oversample_fraction(max_rows, count) for count in row_counts.values()]
    fractions = F.map_from_arrays(
        F.lit(list(row_counts)).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )
    oversampled = docs.filter(
        lot("text") < F.try_element_at(fractions, F.col("language"))
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(lot("text"), "text")
    )
    return oversampled.withColumn("place", rank).filter(F.col("place") <= max_rows)


def _spherical_kmeans(vectors: np.ndarray, seed_indices: np.ndarray) -> np.ndarray:
    """Fit unit centroids to unit or zero vectors, initialized from ``seed_indices``. Empty clusters are dropped."""
    centroids = vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = assignments.astype(np.float32) @ vectors
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
