"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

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
from wagelens.llm.jaccard_join import JaccardJoin, JoinSettings
from wagelens.llm.queries import near_duplicate_classes
from wagelens.queries.tables import table


def reference_similar_pairs(rows):
    """Return the row indices and Jaccard similarity of every pair with a similarity of at least 0.8."""
    word_lists = [(text or "").lower().split() for _, text in rows]
    ngram_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    pairs = (
        (a, b, len(ngram_sets[a] & ngram_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def reference_clusters(rows):
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b, _ in reference_similar_pairs(rows):
        degrees[a] += 1
        degrees[b] += 1
        for i in (merged := clusters[a] | clusters[b]):
            clusters[i] = merged
    cluster_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_id, degree)
        for row, cluster_id, degree in zip(rows, cluster_ids, degrees, strict=True)
    ]


def make_skewed_rows():
    """Build skewed rows: a third are near duplicates of one text and a third are exact duplicates.

    The remaining rows include a chain of incrementally edited texts.
    """
    rng = random.Random(1)
    original = generate_text(0, 150)
    texts = [
        replace_words(
            original, *rng.sample(range(150), rng.randint(1, 3)), word=f"w{n % 7}"
        )
        for n in range(140)
    ]
    texts += [original, original.upper().replace(" ", "\n")] * 70
    texts += [
        replace_words(generate_text(1, 100), *range(10, 10 * step, 10))
        for step in range(1, 10)
    ]
    texts += [
        generate_text(2, 14),
        " ".join(generate_text(2, 14).split()[:12]),
        "Two words",
        "two  WORDS",
        "two other words",
    ]
    return list(enumerate(texts + [generate_text(seed) for seed in range(10, 136)]))


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(max_block_nodes=9, max_block_ngrams=1000)]
)
def test_clusters_and_degrees_match_brute_force_across_block_sizes(spark, settings):
    rows = make_skewed_rows()
    assert_rows_equal(
        JaccardJoin(create_df(spark, rows, DOCS_SCHEMA), settings).classes(),
        reference_clusters(rows),
    )


def test_representative_pairs_and_membership_preserve_all_edges(spark):
    rows = make_skewed_rows()
    join = JaccardJoin(
        create_df(spark, rows, DOCS_SCHEMA), JoinSettings(min_block_nodes=20)
    )
    representative_by_id = dict(join.membership().collect())
    edges = reference_similar_pairs(rows)
    assert 0.8 in {similarity for _, _, similarity in edges}
    assert all(
        representative_by_id[a] == representative_by_id[b]
        for a, b, similarity in edges
        if similarity == 1
    )
    assert_rows_equal(
        join.pairs(),
        {
            (*sorted((representative_by_id[a], representative_by_id[b])), similarity)
            for a, b, similarity in edges
            if similarity < 1
        },
    )


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        near_duplicate_classes(spark, sample_dir), reference_clusters(rows)
    )


def test_clusters_and_deduplicates_edge_case_rows(spark, odd_docs):
    # Doc 9 differs from LONG_TEXT only in its last word; doc 10 is missing its second half.
    extra_rows = [
        (9, replace_words(LONG_TEXT, 199_999)),
        (10, LONG_TEXT[: len(LONG_TEXT) // 2]),
        (11, generate_text(1010)),
    ]
    join = JaccardJoin(
        odd_docs.unionByName(
            create_df(spark, extra_rows, DOCS_SCHEMA), allowMissingColumns=True
        )
    )
    assert_rows_equal(join.classes(), reference_clusters(EDGE_CASE_ROWS + extra_rows))
    deduplicated_df = join.one_per_class()
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 2, 3, 4, 5, 6, 7, 8, 8, 10, 11, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_df(spark, [], DOCS_SCHEMA)).classes().collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1.0, 0.99)]
)
def test_chooses_most_selective_banding_that_meets_recall(threshold, recall):
    def compute_recall(bands, rows_per_band):
        return 1 - (1 - threshold**rows_per_band) ** bands

    bands, rows_per_band = JoinSettings(
        threshold=threshold, recall=recall, max_hashes=192
    ).banding()
    assert bands * rows_per_band <= 192
    assert (
        compute_recall(bands, rows_per_band)
        >= recall
        > max(
            compute_recall(bands - 1, rows_per_band),
            compute_recall(192 // (rows_per_band + 1), rows_per_band + 1),
        )
    )


def test_banding_raises_when_recall_is_unreachable():
    with pytest.raises(ValueError, match="no banding"):
        JoinSettings(threshold=0.01).banding()


def test_transitive_chain_deduplicates_to_one_row_with_few_probe_nodes(spark):
    def make_shifted_text(prefix, step):
        return " ".join(f"{prefix}{i}" for i in range(10 * step, 10 * step + 104))

    rows = [(step, make_shifted_text("a", step)) for step in range(25) if step != 15]
    rows += [
        (100 + step, f"{make_shifted_text('b', 0)} end{step}") for step in range(30)
    ]
    join = JaccardJoin(
        create_df(spark, rows, DOCS_SCHEMA),
        JoinSettings(min_block_nodes=1, max_block_nodes=2),
    )
    assert_rows_equal(join.one_per_class().select("doc_id"), [(0,), (16,), (100,)])


def test_dense_cluster_is_connected_by_small_fraction_of_edges(spark):
    common_prefix = " ".join(f"word{i}" for i in range(100))
    docs_df = create_df(
        spark, [(n, f"{common_prefix} end{n}") for n in range(600)], DOCS_SCHEMA
    )
    join = JaccardJoin(docs_df, JoinSettings(min_block_nodes=20, max_block_nodes=20))
    edges_df = join._connecting_links()
    assert edges_df.groupBy().sum("links").first()[0] < 600 * 599 / 5
    assert_rows_equal(join._classified(edges_df).select("head.id").distinct(), [(0,)])
