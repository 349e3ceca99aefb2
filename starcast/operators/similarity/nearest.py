"""Exact Jaccard similarities without a threshold: each set's nearest neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import Columns
from starcast.operators.joins import join_lookups
from starcast.operators.ordering import add_row_numbers, top_k_per_group
from starcast.operators.search import find_top_candidates
from starcast.operators.similarity.index import SetIndex, select_join_side
from starcast.operators.similarity.overlaps import SetBlock, InvertedIndex
from starcast.operators.similarity.threshold import PAIR_COLUMNS, jaccard
from starcast.sources.storage import materialize


def _block_top_k_with_ties(block: SetBlock, k: int) -> Iterator[Columns]:
    """Each set's best ``k`` partners, and those that only their ids can tell from the last one."""
    found = []
    for code in block.members:
        partners, shared, similarity = block.overlaps(code)
        if len(partners) > k > 0:
            last = np.partition(similarity, -k)[-k]
            kept = similarity > last
            tied = np.flatnonzero(similarity == last)
            runs = block.runs(partners[tied])
            kept[tied] = np.arange(len(tied)) - runs.searchsorted(runs) < k
            partners, shared = partners[kept], shared[kept]
        found.append((np.full(len(partners), code), partners, shared))
    if found:
        yield [np.concatenate(column) for column in zip(*found)]


def _hub_only_similarity(
    cohorts: pa.StructArray, partners: pa.StructArray
) -> np.ndarray:
    lists = [side.field("hubs") for side in (cohorts, partners)]
    common = np.intersect1d(*(hubs.flatten().to_numpy() for hubs in lists))

    def incidence(hubs: pa.ListArray) -> np.ndarray:
        rows = hubs.value_parent_indices().to_numpy()
        codes = hubs.flatten().to_numpy()
        matrix = np.zeros((len(hubs), len(common)), np.float32)
        is_common = np.isin(codes, common)
        matrix[rows[is_common], np.searchsorted(common, codes[is_common])] = 1
        return matrix

    shared = (incidence(lists[0]) @ incidence(lists[1]).T).astype(np.int64)
    sizes = (
        cohorts.field("size").to_numpy()[:, None] + partners.field("size").to_numpy()
    )
    return np.where(shared > 0, shared / (sizes - shared), -np.inf)


def _find_hub_only_candidates(index: SetIndex, k: int) -> DataFrame:
    """The partners that could be among a set's best ``k`` while sharing nothing but hubs.

    Sets with the same hubs and size share one search for the ``k + 1`` best by hubs alone, one of
    which may be the set itself. Partners are visited by rising size, because a larger one can only
    be less similar for the same hubs, and only the smallest of each hub key take part at all.
    """
    sets = materialize(index.sets_with_hubs)
    cohorts = sets.drop("set_id").distinct().join(index.hub_lists, "hub_key")
    search = {
        "query": F.monotonically_increasing_id(),
        "depth": F.lit(k + 1),
        "team": F.lit(0),
    }
    cohorts = materialize(cohorts.withColumns(search))
    smallest = top_k_per_group(sets, ["hub_key"], ["size", "set_id"], k + 1)
    offered = smallest.join(index.hub_lists, "hub_key").select("set_id", "size", "hubs")
    partners = add_row_numbers(offered, "size", "set_id", name="place")
    candidates = partners.withColumnRenamed("set_id", "candidate").withColumn(
        "team", F.lit(0)
    )
    bound = F.expr("n_hubs / (size + greatest(next.size - n_hubs, 0))")
    lists = find_top_candidates(cohorts, candidates, _hub_only_similarity, bound)
    listed = join_lookups(
        lists.selectExpr("query", "candidate AS set_id_b"),
        {
            "query": select_join_side(cohorts, "a", "hub_key", "size", keep="query"),
            "set_id_b": select_join_side(sets, "b", "set_id", "size", "hub_key"),
        },
    )
    shortlists = {("hub_key_a", "size_a"): materialize(index.with_shared_hubs(listed))}
    return (
        join_lookups(
            select_join_side(sets, "a", "set_id", "size", "hub_key"),
            shortlists,
            "inner",
        )
        .where("set_id_a != set_id_b")
        .select(*PAIR_COLUMNS, F.col("shared_hubs").alias("n_shared"))
    )


def find_nearest_sets(index: SetIndex, k: int) -> DataFrame:
    """Return ``(set_id, rank_no, neighbor_id, n_shared, similarity)`` for each set's best ``k``.

    Every set that shares a member is considered. Ties go to the smaller ``neighbor_id``.
    """

    def best(overlaps: DataFrame) -> DataFrame:
        scored = overlaps.withColumn("similarity", jaccard())
        return top_k_per_group(
            scored, ["set_id_a"], [F.desc("similarity"), "set_id_b"], k
        )

    lists = InvertedIndex.of(index, index.ordinary_entries.select("set_id", "member"))
    of_plain_sets = lists.map_blocks(
        lambda block, _: _block_top_k_with_ties(block, k),
        "code_a int, code_b int, shared_others bigint",
    )
    of_other_sets = lists.counted(lists.sets.where("NOT is_plain"))
    nearest = best(lists.described(of_plain_sets.union(of_other_sets)))
    if index.has_hubs:
        contenders = nearest.select(*PAIR_COLUMNS, "n_shared").unionByName(
            _find_hub_only_candidates(index, k)
        )
        nearest = best(
            contenders.groupBy(*PAIR_COLUMNS).agg(F.max("n_shared").alias("n_shared"))
        )
    return nearest.selectExpr(
        "set_id_a AS set_id",
        "rank_no",
        "set_id_b AS neighbor_id",
        "n_shared",
        "similarity",
    )
