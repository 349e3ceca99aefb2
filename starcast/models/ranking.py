"""Exact top-k unrated businesses per user, scored by a boosted ensemble with all its features.

In each tree, a pair is routed to the one leaf reachable by both its user and its business. Two
optimizations save work without changing the results. First, users with the same reachable leaves
rank businesses identically, so they share one query. Second, queries with similar leaves are
clustered (``team``), and each business gets a gain bound per cluster (``lead``): an upper bound on
how far its score can exceed that of a high-scoring reference business. Businesses are scanned in
descending bound order, and a query stops early once no remaining business can enter its results.
Most queries stop after a few percent of the businesses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.stars import clamp
from starcast.models.forest import Forest
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.joins import join_lookups
from starcast.operators.ordering import add_row_numbers
from starcast.operators.search import (
    BLOCK_ROWS,
    MAX_QUERY_CLUSTERS,
    find_top_candidates,
)
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.storage import materialize

# Leaf values are rounded to multiples of this so that their sums are exact in any order. Equivalent
# businesses then tie exactly, and bounds need no floating-point tolerance.
_SCORE_RESOLUTION = 2.0**-44

MIN_QUERIES_PER_CLUSTER = 256


@dataclass(frozen=True)
class _LeafIndex:
    """Leaf values and the offset of each tree's first leaf."""

    values: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, forest: Forest) -> _LeafIndex:
        values = (
            np.round(forest.value[forest.leaves] / _SCORE_RESOLUTION)
            * _SCORE_RESOLUTION
        )
        return cls(values, np.searchsorted(forest.leaves, forest.roots))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Unpack reachable-leaf bitmasks into a boolean matrix with one row per mask."""
        mask_bytes = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(
            len(packed), -1
        )
        return np.unpackbits(mask_bytes, axis=1, count=len(self.values)).view(bool)

    def best_per_tree(self, is_reachable: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over the reachable leaves, per row and tree."""
        return np.maximum.reduceat(
            np.where(is_reachable, values, -np.inf), self.firsts, axis=1
        )

    def scores(self, users: pa.StructArray, businesses: pa.StructArray) -> np.ndarray:
        """Return the ensemble score of every user-business pair as a matrix."""
        user_masks, business_masks = (
            self.unpack(side.field("open")) for side in (users, businesses)
        )
        is_shared = user_masks.any(axis=0) & business_masks.any(axis=0)
        return (user_masks[:, is_shared] * self.values[is_shared]) @ business_masks[
            :, is_shared
        ].T


def _blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, BLOCK_ROWS) for start in range(0, len(batch), BLOCK_ROWS)
        )


def _with_reachable_leaves(profiles: DataFrame, key: str, forest: Forest) -> DataFrame:
    def pack_leaf_masks(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches):
            yield [
                block[key],
                [row.tobytes() for row in np.packbits(forest.open_leaves(block), 1)],
            ]

    return map_batches(profiles, pack_leaf_masks, f"{key} string, open binary")


def _with_gain_bounds(
    businesses: DataFrame, leaves: _LeafIndex, gains: np.ndarray
) -> DataFrame:
    """Return one row per business and cluster, with an upper bound on its summed leaf ``gains``."""

    def compute_bounds(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches):
            is_reachable = leaves.unpack(block["open"])
            for cluster_id, cluster_gains in enumerate(gains):
                bounds = leaves.best_per_tree(is_reachable, cluster_gains).sum(axis=1)
                yield [*block.columns, np.full(len(block), cluster_id), bounds]

    return map_batches(
        businesses,
        compute_bounds,
        "candidate string, open binary, team bigint, lead double",
    )


def _score_against_reference(
    queries: DataFrame, leaves: _LeafIndex, reference_mask: bytes
) -> tuple[DataFrame, np.ndarray]:
    """Add ``reference_score`` to the queries and find the maximum gain per cluster and leaf."""
    in_reference = leaves.unpack(pa.array([reference_mask]))
    get_reference_values = partial(
        leaves.best_per_tree, values=np.where(in_reference, leaves.values, -np.inf)
    )
    n_leaves = len(leaves.values)

    def add_reference_scores(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches):
            yield [
                *block.columns,
                get_reference_values(leaves.unpack(block["open"])).sum(axis=1),
            ]

    def compute_leaf_gains(batches: Batches) -> Iterator[Columns]:
        for block in _blocks(batches):
            is_reachable = leaves.unpack(block["open"])
            cluster_ids = block["team"].to_numpy()
            baseline = np.repeat(
                get_reference_values(is_reachable),
                np.diff(leaves.firsts, append=n_leaves),
                axis=1,
            )
            gains = np.where(is_reachable, leaves.values - baseline, -np.inf)
            for cluster_id in np.unique(cluster_ids):
                yield [
                    cluster_id * n_leaves + np.arange(n_leaves),
                    gains[cluster_ids == cluster_id].max(axis=0),
                ]

    block_gains = map_batches(queries, compute_leaf_gains, "cell bigint, gain double")
    gains = (
        block_gains.groupBy("cell")
        .max("gain")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    schema = f"{queries.schema.toDDL()}, reference_score double"
    return materialize(
        map_batches(queries, add_reference_scores, schema)
    ), gains.reshape(-1, n_leaves)


def take_first_unrated(
    user_queries: DataFrame, candidates: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the first ``k`` unrated candidates of each user's query, with a new ``rank_no``.

    The ranks to skip are looked up from the ratings, so full lists are never replicated per user.
    """
    entries = candidates.withColumnsRenamed(
        {"candidate": "business_id", "rank_no": "place"}
    )
    user_ratings = materialize(
        join_lookups(rated_pairs, {"user_id": user_queries}, "inner")
    )
    rated_entries = join_lookups(
        user_ratings, {("query", "business_id"): entries.drop("score")}, "inner"
    )
    skipped_ranks = rated_entries.groupBy("user_id").agg(
        F.collect_list("place").alias("skipped")
    )
    skipped_expr = "ifnull(skipped, array())"
    unrated_expr = f"slice(array_except(sequence(1, {k} + size({skipped_expr})), {skipped_expr}), 1, {k}) AS free"
    unrated_ranks = user_queries.join(skipped_ranks, "user_id", "left").selectExpr(
        "user_id", "query", unrated_expr
    )
    selected_ranks = materialize(unrated_ranks).selectExpr(
        "user_id", "query", "posexplode(free) AS (n, place)"
    )
    recommendations = join_lookups(
        selected_ranks, {("query", "place"): entries}, "inner"
    )
    return recommendations.selectExpr(
        "user_id", "n + 1 AS rank_no", "business_id", "score"
    )


def recommend_top_unrated(
    forest: Forest, users: DataFrame, businesses: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, rank_no, business_id, prediction)`` for each user's top ``k``.

    ``users`` and ``businesses`` must be non-empty, with one row of scaled features per id.
    Ranking uses the unclamped scores, with ties broken by the smaller id.
    """
    leaves = _LeafIndex.of(forest)
    rated_pairs = materialize(ratings.select(*PAIR_KEY).distinct())
    # Fetch enough to leave k unrated candidates. Powers of two let more users share a query.
    depth = F.expr(f"shiftleft(1L, length(bin(ifnull(count, 0) + {k - 1})))").alias(
        "depth"
    )
    user_leaves = materialize(
        _with_reachable_leaves(users, "user_id", forest)
        .join(rated_pairs.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", "open", depth)
    )
    distinct_queries = add_row_numbers(
        user_leaves.select("open", "depth").distinct(), "open", "depth", name="query"
    )
    n_queries = distinct_queries.count()
    n_clusters = min(MAX_QUERY_CLUSTERS, max(1, n_queries // MIN_QUERIES_PER_CLUSTER))
    queries = distinct_queries.withColumn(
        "team", F.expr(f"(query - 1) * {n_clusters} DIV {n_queries}")
    )
    catalog = materialize(_with_reachable_leaves(businesses, "business_id", forest))

    # The business with the highest worst-case score ranks near the top for most users.
    loss_bounds = _with_gain_bounds(catalog, leaves, -leaves.values[None])
    reference_mask = bytes(loss_bounds.orderBy("lead", "candidate").first().open)
    queries, gains = _score_against_reference(queries, leaves, reference_mask)
    gain_bounds = materialize(_with_gain_bounds(catalog, leaves, gains))
    ordered = add_row_numbers(
        gain_bounds, "team", F.desc("lead"), "candidate", name="place"
    )
    candidates = ordered.withColumn(
        "place", F.col("place") - F.col("team") * catalog.count()
    )
    upper_bound = F.expr("reference_score + next.lead")
    top_candidates = find_top_candidates(
        queries, candidates, leaves.scores, upper_bound, first_wave=1 / 3
    )
    user_queries = materialize(
        join_lookups(user_leaves, {("open", "depth"): queries}).select(
            "user_id", "query"
        )
    )
    prediction = clamp(F.col("score")).alias("prediction")
    recommendations = take_first_unrated(user_queries, top_candidates, rated_pairs, k)
    return recommendations.select("user_id", "rank_no", "business_id", prediction)
