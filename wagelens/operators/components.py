"""Connected components of a graph given as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length. Each step is a per-node
minimum and a join, so the edges of a high-degree node are never collected into a single task.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.joins import join_lookup, hint_shuffle_join
from wagelens.session import register_pickle_by_value
from wagelens.sources.scratch import WorkingTable

register_pickle_by_value(__name__)

# Number of Arrow batches a task contracts at a time (one million edges at the default batch size).
_BATCHES_AT_ONCE = 100


def build_edges_by_shared_value(
    df: DataFrame, node: str, key_columns: Sequence[str]
) -> DataFrame:
    """Build edges (``node``, ``other``) connecting all nodes that share a key: one per node, not one per pair."""
    non_null_df = df.dropna(subset=list(key_columns))
    min_node_df = non_null_df.groupBy(*key_columns).agg(F.min(node).alias("other"))
    joined_df = join_lookup(non_null_df, hint_shuffle_join(min_node_df), key_columns)
    return joined_df.select(F.col(node).alias("node"), "other").filter("node != other")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own."""
    links = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node != other")
    working_table = WorkingTable("links")
    while True:
        links = working_table.replace(
            links.distinct().mapInPandas(_contract_local_components, links.schema)
        )
        if _has_converged(links):
            return links.withColumnRenamed("other", "root").distinct()
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbor, if it has a smaller one."""
    min_neighbor_df = links.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("smallest")
    )
    joined_df = join_lookup(links, hint_shuffle_join(min_neighbor_df), ["other"])
    return joined_df.selectExpr("node", "coalesce(smallest, other) AS other").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbor_df = links.groupBy("node").agg(F.min("other").alias("smallest"))
    joined_df = join_lookup(links, hint_shuffle_join(min_neighbor_df), ["node"])
    return joined_df.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _has_converged(links: DataFrame) -> bool:
    """Check that each node has exactly one candidate root, treating an edge's smaller endpoint as its own root."""
    candidate_roots_df = links.select(
        F.explode(F.array("node", "other")).alias("node"), "other"
    )
    return (
        candidate_roots_df.distinct()
        .groupBy("node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _contract_local_components(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Connect each node to the smallest node in its partition-local component, to reduce the number of iterations."""
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        nodes, endpoints = np.unique(pd.concat(chunk).to_numpy(), return_inverse=True)
        roots = find_local_roots(len(nodes), endpoints.reshape(-1, 2))
        yield pd.DataFrame({"node": nodes, "other": nodes[roots]})[
            roots != np.arange(len(nodes))
        ]


def find_local_roots(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given ``edges`` as pairs of zero-based node indices."""
    roots = np.arange(node_count)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
