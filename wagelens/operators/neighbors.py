"""Approximate nearest neighbor search by cosine similarity of sparse count vectors.

Vectors are sorted by random-hyperplane LSH signatures (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002), which places similar vectors close together, then split into fixed-size blocks so
that duplicate vectors do not cause skew. Each block is compared with those within a search radius (``reach``).
The radius doubles until recall against the exact neighbors of a random validation sample (``panel``) is high
enough. A radius that covers all blocks gives an exact result, so the number of passes is logarithmic in the
number of vectors.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.ranking import most_frequent_first, rank_rows, top_k
from wagelens.session import register_pickle_by_value
from wagelens.sources.scratch import WorkingTable, materialize, scratch_scope

register_pickle_by_value(__name__)

BLOCK_SIZE = 1024

# Stop once this fraction of the validation sample's neighbors is within the tolerance of the exact similarity.
REQUIRED_SHARE, TOLERANCE = 0.97, 0.02

_PANEL_SIZE = 200
_ORDERS_PER_PASS = 8
_SIGNATURE_BITS = 63

_PAIRS = "item string, neighbor string, similarity double"


def find_nearest_neighbors(
    df: DataFrame,
    item: str,
    feature: str,
    k: int = 5,
    min_rows: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest neighbors, by row counts per feature, of each item with at least ``min_rows`` rows.

    Returns the item column, ``rank``, ``neighbor`` and the pair's exact cosine ``similarity``.
    """
    vectors_df = materialize(
        _build_feature_vectors(df, item, feature, min_rows), "profiles"
    )
    num_items = vectors_df.count()
    num_blocks = math.ceil(num_items / block_size)
    neighbors_df = (
        _search_approx_neighbors(vectors_df, num_items, k, block_size)
        if num_blocks > _ORDERS_PER_PASS
        else None
    )
    if neighbors_df is None:
        ranked_df = rank_rows(
            vectors_df.withColumn("ordering", F.lit(0)), ["item"], ["ordering"]
        )
        neighbors_df = _top_k_neighbors(
            _compare_blocks(ranked_df, block_size, num_blocks, num_blocks, k), k
        )
    return neighbors_df.select(
        F.col("item").alias(item), "rank", "neighbor", "similarity"
    )


def _search_approx_neighbors(
    vectors_df: DataFrame, num_items: int, k: int, block_size: int
) -> DataFrame | None:
    """Return neighbors that meet the recall target, or None once another pass would cost more than an exact search."""
    sample_pdf = pd.DataFrame(
        vectors_df.orderBy(F.xxhash64("item")).take(_PANEL_SIZE),
        columns=vectors_df.columns,
    )
    exact_df = materialize(
        _top_k_neighbors(
            vectors_df.mapInPandas(
                partial(_search_sample_neighbors, sample_pdf, k), _PAIRS
            ),
            k,
        ),
        "panel",
    )
    signature_schema = f"{vectors_df.schema.toDDL()}, ordering int, signature long"
    num_blocks = math.ceil(num_items / block_size)
    # Start empty: seeding the search with the sample's exact neighbors would leak them into the recall estimate.
    neighbors_df = exact_df.limit(0)
    working_table = WorkingTable("neighbors")
    reach = 0
    while _ORDERS_PER_PASS * (2 * reach + 1) < num_blocks:
        with scratch_scope():
            sort_keys = ["signature", F.xxhash64("item", "ordering", F.lit(reach))]
            ranked_df = rank_rows(
                vectors_df.mapInPandas(
                    partial(_compute_lsh_signatures, reach), signature_schema
                ),
                sort_keys,
                ["ordering"],
            )
            candidates_df = _compare_blocks(ranked_df, block_size, num_blocks, reach, k)
            neighbors_df = working_table.replace(
                _top_k_neighbors(candidates_df.union(neighbors_df.drop("rank")), k)
            )
        if (
            neighbors_df.count() == num_items * min(k, num_items - 1)
            and _estimate_recall(neighbors_df, exact_df) >= REQUIRED_SHARE
        ):
            return neighbors_df
        reach = 2 * reach + 1
    working_table.close()
    return None


def _compare_blocks(
    ordered: DataFrame, block_size: int, blocks: int, reach: int, k: int
) -> DataFrame:
    """Find each vector's top ``k`` matches in every block within ``reach`` of its own, one block pair at a time."""

    def compare_block_pair(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdfs = [block_pdf for _, block_pdf in pair_pdf.groupby("block")]
        return pd.concat(
            _find_top_k_similar(queries, candidates, k)
            for queries, candidates in zip(
                block_pdfs, reversed(block_pdfs), strict=True
            )
        )

    block = F.col("block")
    nearby_blocks = F.sequence(
        F.greatest(block - reach, F.lit(0)), F.least(block + reach, F.lit(blocks - 1))
    )
    blocked_df = ordered.withColumn("block", F.floor((F.col("rank") - 1) / block_size))
    block_pairs_df = blocked_df.withColumn("partner", F.explode(nearby_blocks))
    block_pairs_df = block_pairs_df.withColumns(
        {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
    )
    return block_pairs_df.groupBy("ordering", "low", "high").applyInPandas(
        compare_block_pair, _PAIRS
    )


def _build_feature_vectors(
    df: DataFrame, item: str, feature: str, min_rows: int
) -> DataFrame:
    """Build an L2-normalized sparse vector per item, with one entry per distinct feature regardless of row count."""
    counts_df = df.groupBy(
        F.col(item).alias("item"), F.xxhash64(feature).alias("code")
    ).count()
    feature_count = F.col("count").cast("double")
    return (
        counts_df.groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("code", "count"))).alias("entries"),
            F.sqrt(F.sum(feature_count * feature_count)).alias("length"),
            F.sum("count").alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
        .selectExpr(
            "item",
            "entries.code AS codes",
            "transform(entries.count, count -> count / length) AS weights",
        )
    )


def _top_k_neighbors(pairs_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = pairs_df.groupBy("item", "neighbor").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(
        deduplicated_df, k, most_frequent_first("similarity", "neighbor"), ["item"]
    )


def _estimate_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    joined_df = exact_df.selectExpr("item", "rank", "similarity AS possible").join(
        approx_df, ["item", "rank"]
    )
    within_tolerance = (F.col("similarity") >= F.col("possible") - TOLERANCE).cast(
        "double"
    )
    return joined_df.agg(F.coalesce(F.avg(within_tolerance), F.lit(1.0))).first()[0]


def _blocks(vectors: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    for row_indices in np.array_split(
        np.arange(len(vectors)), math.ceil(len(vectors) / size)
    ):
        yield vectors.iloc[row_indices]


def _concat_feature_codes(vectors: pd.DataFrame) -> np.ndarray:
    return np.concatenate(vectors["codes"].tolist())


def _to_dense_matrix(vectors: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to rows of a dense matrix. ``columns`` holds the sorted feature codes to include."""
    codes = _concat_feature_codes(vectors)
    weights = np.concatenate(vectors["weights"].tolist())
    row_indices = np.repeat(np.arange(len(vectors)), vectors["codes"].map(len))
    mask = np.isin(codes, columns)
    matrix = np.zeros((len(vectors), len(columns)))
    matrix[row_indices[mask], np.searchsorted(columns, codes[mask])] = weights[mask]
    return matrix


def _find_top_k_similar(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's ``k`` most similar candidates. Selects ``k + 1``, since one may be a self-match."""
    columns = np.unique(_concat_feature_codes(queries))
    similarity = (
        _to_dense_matrix(queries, columns) @ _to_dense_matrix(candidates, columns).T
    )
    num_selected = min(k + 1, len(candidates))
    top_indices = np.argpartition(-similarity, num_selected - 1)[:, :num_selected]
    pairs = pd.DataFrame(
        {
            "item": np.repeat(queries["item"].to_numpy(), num_selected),
            "neighbor": candidates["item"].to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(similarity, top_indices, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )
    return pairs[pairs["item"] != pairs["neighbor"]]


def _search_sample_neighbors(
    panel: pd.DataFrame, k: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    return (_find_top_k_similar(panel, batch, k) for batch in batches)


def _compute_lsh_signatures(
    seed: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each vector once per ordering with its LSH signature. Each feature code seeds its hyperplane components."""
    for batch in batches:
        for block in _blocks(batch, BLOCK_SIZE):
            columns = np.unique(_concat_feature_codes(block))
            rngs = (
                np.random.default_rng([seed, code])
                for code in columns.view(np.uint64).tolist()
            )
            hyperplanes = np.array(
                [
                    rng.standard_normal(_ORDERS_PER_PASS * _SIGNATURE_BITS)
                    for rng in rngs
                ]
            )
            sign_bits = (_to_dense_matrix(block, columns) @ hyperplanes > 0).reshape(
                len(block), _ORDERS_PER_PASS, -1
            )
            signatures = sign_bits @ (1 << np.arange(_SIGNATURE_BITS))
            yield from (
                block.assign(ordering=index, signature=signature)
                for index, signature in enumerate(signatures.T)
            )
