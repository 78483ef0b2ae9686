"""Similarity self-join on the Jaccard similarity of documents' word n-gram sets, using MinHash LSH.

1. A single scan computes each document's set digest and band hashes. Identical sets are deduplicated into one node.
2. Nodes are shuffled by band hash. Buckets with the same minimum node ID form a group, so near-duplicates that
   collide in twenty bands are still shuffled only once.
3. Large groups are split into blocks, and each pair of blocks forms a tile of bounded size. A tile uses the full sets
   to verify the pairs whose first matching band belongs to its group, so every candidate is verified exactly once.
4. Each tile emits one row per node, with its link count and the minimum node ID of its local component. Individual
   pairs are materialized only when the caller requests them.

Deduplication needs connected components but no link counts, so it skips pairs in a group that are already connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wagelens.llm.chunks import to_list_array, map_texts, dictionary_encode_words
from wagelens.llm.frames import expand_struct, filter_by_keys, row_key
from wagelens.operators.components import connected_components, find_local_roots
from wagelens.operators.joins import (
    broadcast_by_row_count,
    join_lookup,
    hint_shuffle_join,
)
from wagelens.sources.scratch import materialize

# The bands that a group owns are stored as a bitmask in a single long.
_MAX_BANDS = 63

# A node is replicated once per block in its group. This many blocks yield 55 tiles; beyond that, block size grows
# before block count does.
_SUFFICIENT_BLOCKS = 10

_NGRAM_HASH_BATCH_SIZE = 1024
_VERIFY_BATCH_NODES = 128
_COMPARE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall, and limits on the average block size."""

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 320
    min_block_nodes: int = 256
    max_block_nodes: int = 2048
    max_block_ngrams: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that find a pair at the threshold with probability at least ``recall``.

        Recall is higher for more similar pairs. Among the options within ``max_hashes``, the one with the most rows
        is chosen because it produces the fewest false positives.
        """
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and ngram_words above 0"
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, min(self.max_hashes // rows, _MAX_BANDS) + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"no banding reaches a recall of {self.recall} at a similarity of {self.threshold}"
        )


class JaccardJoin:
    """Links documents whose Jaccard similarity meets the threshold. The constructor eagerly scans the documents.

    Texts are lowercased and tokenized on whitespace without truncation, and n-grams are compared as 64-bit hashes.
    A text shorter than an n-gram yields a single n-gram. Null and blank texts yield none and never match. Every row
    is a document, so repeated rows count as duplicates, and IDs may be non-unique or null. Other columns are
    never read. Empty input produces empty results.

    Exact duplicates take linear time. A group of m distinct near-duplicates has up to m * m links, so listing or
    counting them takes quadratic time, distributed over tiles of bounded size. ``one_per_class`` needs only enough
    links to connect the group, which takes linear time if its texts are highly similar.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings = JoinSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._docs = docs
        self._settings = settings
        self._id_column = id_column
        self._key = row_key(id_column, text_column)
        self._texts = docs.select(
            self._key.alias("key"), F.col(text_column).alias("text")
        )
        signature_fn = partial(
            _compute_signatures, settings.ngram_words, *settings.banding()
        )
        signatures = expand_struct(
            self._texts,
            map_texts(
                signature_fn, "digest: binary, size: long, bands: array<long>", "text"
            ),
        )
        self._rows = materialize(signatures.drop("text"), "signatures")
        by_digest = self._rows.filter("size > 0").groupBy("digest", "size")
        nodes = by_digest.agg(
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        self._nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "ngram-sets"
        )

    def classes(self) -> DataFrame:
        """Return each row's ID, ``class_id`` (minimum ID in its component) and ``n_links`` (count of similar rows)."""
        id_expr = F.col("key.id").alias(self._id_column)
        classified = self._classified(self._links(self._groups()))
        return classified.select(id_expr, F.col("head.id").alias("class_id"), "n_links")

    def membership(self) -> DataFrame:
        """Return each row's ID and ``representative_id``, the minimum ID with the same n-gram set."""
        rows = join_lookup(
            self._rows,
            hint_shuffle_join(self._nodes.select("digest", "first")),
            ["digest"],
        )
        representative = F.coalesce("first", "key")["id"].alias("representative_id")
        return rows.select(F.col("key.id").alias(self._id_column), representative)

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as ``left_id``, ``right_id`` and ``similarity``."""
        threshold = self._settings.threshold
        tiles = self._tiles(self._groups())
        links = tiles.applyInArrow(
            lambda tile: _find_similar_pairs(tile, threshold),
            "a long, b long, similarity double",
        )
        for side in ("a", "b"):
            node_keys = self._nodes.select(
                F.col("node").alias(side), F.col("first").alias(f"{side}_key")
            )
            links = join_lookup(links, hint_shuffle_join(node_keys), [side])
        left = F.least("a_key", "b_key")["id"]
        right = F.greatest("a_key", "b_key")["id"]
        return links.select(
            left.alias("left_id"), right.alias("right_id"), "similarity"
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the minimum ID per component. All columns are preserved."""
        key_counts = (
            self._classified(self._connecting_links())
            .filter("n_links > 0")
            .groupBy("key", "head")
            .count()
        )
        duplicates = materialize(
            key_counts.filter("key != head OR count > 1"), "surplus"
        )
        deduplicated = filter_by_keys(
            self._docs, self._key, duplicates.select("key"), "left_anti"
        )
        tied_keys = duplicates.filter("key = head").select("key")
        if tied_keys.isEmpty():
            return deduplicated
        tied_docs = filter_by_keys(self._docs, self._key, tied_keys, "left_semi")
        keyed_rows = tied_docs.select(
            self._key.alias("key"), F.struct("*").alias("row")
        )
        return deduplicated.union(
            keyed_rows.groupBy("key")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
            .select("row.*")
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return one row per tile and linked ``node``, with its local component root (``other``) and ``links`` count."""
        threshold = self._settings.threshold
        tiles = self._tiles(members)
        edges = tiles.applyInArrow(
            lambda tile: _summarize_components(tile, threshold),
            "node long, other long, links long",
        )
        return materialize(edges, "verified")

    def _connecting_links(self) -> DataFrame:
        """Return a subset of the links that yields the same connected components as the full set.

        The first pass compares one block of each group with the whole group. The second compares the remaining pairs,
        except those inside the group's largest component so far, since they cannot connect anything new.
        """
        members = self._groups()
        with_block_counts = join_lookup(
            members,
            hint_shuffle_join(members.groupBy("anchor").agg(self._block_count())),
            ["anchor"],
        )
        with_probe_flag = with_block_counts.withColumn(
            "probing", F.expr("pmod(hash(node), blocks) = 0")
        )
        members = materialize(with_probe_flag.drop("blocks"), "probes")
        edges = self._links(members)
        remaining = members.filter("NOT probing")
        if remaining.isEmpty():
            return edges
        remaining = remaining.join(
            hint_shuffle_join(connected_components(edges)), "node", "left"
        )
        remaining = remaining.withColumn("root", F.coalesce("root", "node"))
        largest_root = F.max(F.struct("count", "root")).root.alias("largest")
        largest_components = (
            remaining.groupBy("anchor", "root")
            .count()
            .groupBy("anchor")
            .agg(largest_root)
        )
        remaining = join_lookup(
            remaining, hint_shuffle_join(largest_components), ["anchor"]
        ).withColumn("probing", F.expr("root != largest"))
        remaining = materialize(remaining, "unconnected")
        return (
            edges
            if remaining.filter("probing").isEmpty()
            else edges.union(self._links(remaining))
        )

    def _classified(self, edges: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``head`` (minimum key in its component) and ``n_links``, based on ``edges``."""
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = degrees.join(
            hint_shuffle_join(connected_components(edges)), "node", "left"
        )
        nodes = self._nodes.join(
            hint_shuffle_join(linked_nodes), "node", "left"
        ).filter("copies > 1 OR links > 0")
        nodes = nodes.selectExpr(
            "digest",
            "first",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
        nodes = materialize(nodes, "linked")
        min_keys = nodes.groupBy("root").agg(F.min("first").alias("head"))
        rows = join_lookup(
            self._rows,
            hint_shuffle_join(
                join_lookup(nodes, hint_shuffle_join(min_keys), ["root"])
            ),
            ["digest"],
        )
        return rows.selectExpr(
            "key", "coalesce(head, key) AS head", "coalesce(n_links, 0) AS n_links"
        )

    def _groups(self) -> DataFrame:
        """Return one row per node and ``anchor`` (minimum node) of its shared buckets, with the band mask ``owned``.

        Every row has ``probing`` set, meaning the node is to be compared with its whole group.
        """
        band_entries = self._nodes.select(
            "node", "size", F.posexplode("bands").alias("band", "bucket")
        )
        buckets = band_entries.groupBy("bucket").agg(
            F.min("node").alias("anchor"), F.count("*").alias("nodes")
        )
        shared_buckets = materialize(
            buckets.filter("nodes > 1").drop("nodes"), "buckets"
        )
        members = band_entries.join(
            broadcast_by_row_count(shared_buckets), "bucket"
        ).groupBy("anchor", "node", "size")
        groups = materialize(
            members.agg(F.expr("bit_or(shiftleft(1L, band)) AS owned")), "groups"
        )
        return groups.withColumn("probing", F.lit(True))

    def _full_sets(self, nodes: DataFrame) -> DataFrame:
        """Add ``ngrams`` to ``nodes``. Recomputing these few sets is cheaper than storing all in the first scan."""
        texts = filter_by_keys(
            self._texts, F.col("key"), nodes.select("first"), "left_semi"
        )
        hashed = expand_struct(
            texts,
            map_texts(
                partial(_serialize_ngram_sets, self._settings.ngram_words),
                "ngrams: binary",
                "text",
            ),
        )
        ngram_sets = hashed.groupBy(F.col("key").alias("first")).agg(
            F.first("ngrams").alias("ngrams")
        )
        return ngram_sets.join(hint_shuffle_join(nodes), "first")

    def _block_count(self) -> Column:
        """Return an aggregate expression for the number of ``blocks`` to split the grouped nodes into."""
        settings = self._settings
        node_count = F.count("*")
        blocks_for_parallelism = F.least(
            node_count / settings.min_block_nodes, F.lit(_SUFFICIENT_BLOCKS)
        )
        blocks_for_size_limit = F.greatest(
            node_count / settings.max_block_nodes,
            F.sum("size") / settings.max_block_ngrams,
        )
        return F.least(
            F.ceil(F.greatest(blocks_for_parallelism, blocks_for_size_limit)),
            node_count,
        ).alias("blocks")

    def _tiles(self, members: DataFrame) -> GroupedData:
        """Tile each group to cover all pairs with a ``probing`` node. These nodes fill the first ``probes`` blocks."""
        blocks_by_side = (
            members.groupBy("anchor", "probing")
            .agg(self._block_count())
            .groupBy("anchor")
        )
        block_counts = blocks_by_side.agg(
            F.expr("sum(if(probing, blocks, 0)) AS probes"),
            F.sum("blocks").alias("blocks"),
        )
        # The collected list is bounded because a node belongs to at most one group per band.
        memberships = F.collect_list(
            F.struct("anchor", "owned", "probing", "probes", "blocks")
        ).alias("places")
        candidates = (
            join_lookup(
                members,
                hint_shuffle_join(block_counts.filter("probes > 0")),
                ["anchor"],
                "inner",
            )
            .groupBy("node")
            .agg(memberships)
        )
        candidates = materialize(
            self._nodes.join(hint_shuffle_join(candidates), "node"), "candidates"
        )
        exploded = self._full_sets(candidates).select(
            "node", "copies", "bands", "ngrams", F.inline("places")
        )
        block = F.expr(
            "if(probing, pmod(xxhash64(node), probes), probes + pmod(xxhash64(node), blocks - probes))"
        )
        partner_blocks = F.expr("sequence(0, if(probing, blocks, probes) - 1)")
        tiled = exploded.withColumn("block", block).withColumn(
            "partner", F.explode(partner_blocks)
        )
        tiled = tiled.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        return tiled.drop("probing", "probes", "blocks", "partner").groupBy(
            "anchor", "low", "high"
        )


def _hash_multipliers(salt: str, count: int) -> np.ndarray:
    """Return deterministic, pseudorandom odd 64-bit multipliers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(salt.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def _hash_ngram_sets(n: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    row_indices, word_ids, vocabulary = dictionary_encode_words(
        pc.utf8_split_whitespace(pc.utf8_lower(texts))
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    # Zero padding keeps n-grams from crossing text boundaries and completes the single n-gram of a short text.
    padded = np.zeros(len(row_indices) + n * (len(texts) + 1), np.uint64)
    padded[np.arange(len(row_indices)) + n * row_indices] = word_hashes[word_ids]
    hashes = sum(
        padded[offset : offset - n] * multiplier
        for offset, multiplier in enumerate(_hash_multipliers("place", n))
    )
    ngram_sets, start = [], 0
    for word_count in np.bincount(row_indices, minlength=len(texts)).tolist():
        sorted_hashes = np.sort(
            hashes[start : start + max(word_count - n + 1, min(word_count, 1))]
        )
        ngram_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
        start += word_count + n
    return ngram_sets


def _serialize_ngram_sets(n: int, texts: pa.Array) -> dict:
    return {"ngrams": [ngrams.tobytes() for ngrams in _hash_ngram_sets(n, texts)]}


def _compute_signatures(n: int, bands: int, rows: int, texts: pa.Array) -> dict:
    ngram_sets = _hash_ngram_sets(n, texts)
    permutations = _hash_multipliers("permutation", bands * rows).astype(np.uint32)
    signatures = np.full(
        (len(ngram_sets), bands * rows), np.iinfo(np.uint32).max, np.uint32
    )
    for ngrams, signature in zip(ngram_sets, signatures, strict=True):
        high_bits = (ngrams >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(high_bits), _NGRAM_HASH_BATCH_SIZE):
            np.minimum(
                signature,
                (high_bits[start : start + _NGRAM_HASH_BATCH_SIZE] * permutations).min(
                    axis=0
                ),
                out=signature,
            )
    band_hashes = (
        (signatures * _hash_multipliers("band", bands * rows))
        .reshape(-1, bands, rows)
        .sum(axis=2)
    )
    return {
        "digest": [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in ngram_sets],
        "size": [len(ngrams) for ngrams in ngram_sets],
        "bands": to_list_array(list(band_hashes.view(np.int64))),
    }


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs from the tile's two blocks whose first matching band this group owns."""
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    owned_bands = tile["owned"].to_numpy()
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    for batch in np.array_split(left, len(left) // _VERIFY_BATCH_NODES + 1):
        band_matches = bands[batch, None] == bands[None, right]
        is_owned = band_matches.any(axis=2) & (
            (owned_bands[batch, None] >> band_matches.argmax(axis=2)) & 1 == 1
        )
        a, b = np.nonzero(
            is_owned & (batch[:, None] < right) if low == high else is_owned
        )
        yield batch[a], right[b]


def _to_bitsets(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset, with one bit per n-gram that occurs in more than one set."""
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    shared = ngrams[counts > 1]
    bitsets = np.zeros((len(ngram_sets), math.ceil(len(shared) / 64)), np.uint64)
    for ngram_set, bitset in (
        zip(ngram_sets, bitsets, strict=True) if len(shared) else ()
    ):
        positions = np.searchsorted(shared, ngram_set) % len(shared)
        flags = np.zeros(64 * len(bitset), bool)
        flags[positions[shared[positions] == ngram_set]] = True
        bitset[:] = np.packbits(flags).view(np.uint64)
    return bitsets


def _iter_verified_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs that meet the threshold, along with their Jaccard similarities."""
    ngram_sets = [
        np.frombuffer(ngrams, np.uint64) for ngrams in tile["ngrams"].to_pylist()
    ]
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    bitsets = _to_bitsets(ngram_sets)
    for a, b in _iter_candidate_pairs(tile):
        batches = np.array_split(
            np.arange(len(a)), len(a) * bitsets[0].nbytes // _COMPARE_BATCH_BYTES + 1
        )
        overlap = np.concatenate(
            [
                np.bitwise_count(bitsets[a[batch]] & bitsets[b[batch]]).sum(
                    axis=1, dtype=int
                )
                for batch in batches
            ]
        )
        similarity = overlap / (sizes[a] + sizes[b] - overlap)
        is_match = similarity >= threshold
        yield a[is_match], b[is_match], similarity[is_match]


def _find_similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    a, b, similarity = map(
        np.concatenate, zip(*_iter_verified_pairs(tile, threshold), strict=True)
    )
    return pa.table(
        {"a": tile["node"].take(a), "b": tile["node"].take(b), "similarity": similarity}
    )


def _summarize_components(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b, _ in _iter_verified_pairs(tile, threshold):
        np.add.at(link_counts, np.append(a, b), copies[np.append(b, a)])
        roots = find_local_roots(len(tile), roots[np.column_stack([a, b])])[roots]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
