"""Edge counts and connected components of the set similarity graph, without listing every edge.

A single hub can make millions of small sets similar to each other. Sets with the same hubs and
size form a *cohort* and are interchangeable with respect to hubs, so edges due to hubs alone are
stored per pair of cohorts. Only sets that share a non-hub member get individual edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import Columns
from starcast.operators.components import connected_components
from starcast.operators.joins import join_lookups
from starcast.operators.similarity.index import SetIndex, select_join_side
from starcast.operators.similarity.overlaps import SetBlock, InvertedIndex
from starcast.operators.similarity.threshold import (
    DEFAULT_THRESHOLD,
    PAIR_COLUMNS,
    Threshold,
    find_candidate_pairs,
    join_shared_members,
)
from starcast.sources.storage import materialize

_EXPLODE_PAIR_IDS = "explode(array(set_id_a, set_id_b)) AS set_id"

# Below this similarity the prefix covers nearly the whole set, so counting all overlaps is cheaper.
_MIN_PREFIX_FILTER_THRESHOLD = Fraction(1, 4)


@dataclass(frozen=True)
class _SimilarityGraph:
    """The graph's edges (links) at one threshold. A pair of sets may appear in both tables.

    ``direct`` has one row per pair, with its ``n_shared`` members, ``shared_hubs`` of them hubs.
    ``cohort_links`` contains both directions. Each of the ``n_sets_a`` sets in one cohort has
    ``n_partners`` neighbours in the other, and a cohort's ``leader`` is its smallest set id.
    """

    index: SetIndex
    direct: DataFrame
    cohort_links: DataFrame

    def per_set(self, *agg_exprs: str) -> DataFrame:
        """Aggregate each cohort's links and join the result to every set in the cohort."""
        cohort_key = ("hub_key_a", "size_a")
        per_cohort = self.cohort_links.groupBy(*cohort_key).agg(*map(F.expr, agg_exprs))
        sets = select_join_side(
            self.index.sets_with_hubs, "a", "hub_key", "size", keep="set_id"
        )
        return join_lookups(sets, {cohort_key: per_cohort}, "inner").drop(*cohort_key)


def _find_links_by_prefix_filter(index: SetIndex, threshold: Threshold) -> DataFrame:
    non_hub_entries = index.ordinary_entries
    candidates = find_candidate_pairs(
        non_hub_entries, non_hub_entries, threshold, without_hubs=True
    )
    return (
        join_shared_members(
            candidates, index.entries.select("set_id", "member", "is_hub")
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"), F.count_if("is_hub").alias("shared_hubs"))
    )


def _find_links_by_overlap_count(index: SetIndex, threshold: Threshold) -> DataFrame:
    # Floating-point rounding is monotonic, so comparing as floats cannot drop a valid link.
    min_similarity = float(threshold.similarity)

    def find_block_links(block: SetBlock, _: pa.Table) -> Iterator[Columns]:
        results = []
        for code in block.members:
            neighbors, n_shared, similarity = block.overlaps(code)
            mask = (similarity >= min_similarity) & (neighbors > code)
            results.append((np.full(mask.sum(), code), neighbors[mask], n_shared[mask]))
        if results:
            yield [np.concatenate(column) for column in zip(*results)]

    inverted_index = InvertedIndex.of(
        index, index.ordinary_entries.select("set_id", "member")
    )
    plain_overlaps = inverted_index.map_blocks(
        find_block_links, "code_a int, code_b int, shared_others bigint"
    )
    other_overlaps = inverted_index.counted(
        inverted_index.sets.where("NOT is_plain")
    ).where("code_a < code_b")
    return inverted_index.described(plain_overlaps.union(other_overlaps)).drop(
        "code_a", "code_b"
    )


def _build_graph(index: SetIndex, threshold: Threshold) -> _SimilarityGraph:
    find_links = (
        _find_links_by_overlap_count
        if threshold.similarity < _MIN_PREFIX_FILTER_THRESHOLD
        else _find_links_by_prefix_filter
    )
    direct_links = find_links(index, threshold).where(
        f"n_shared >= {threshold.needed()}"
    )
    return _SimilarityGraph(
        index, materialize(direct_links), _find_cohort_links(index, threshold)
    )


def _find_cohort_links(index: SetIndex, threshold: Threshold) -> DataFrame:
    """Find hub-only links by comparing cohort leaders; only hub-dominated sets can qualify."""
    cohorts = (
        index.sets_with_hubs.where(f"n_hubs >= {threshold.needed_with_any()}")
        .groupBy("hub_key", "size")
        .agg(F.count("*").alias("n_sets"), F.min("set_id").alias("leader"))
    )

    def verify_leader_pairs(pairs: DataFrame) -> DataFrame:
        lookups = {
            f"leader_{side}": select_join_side(cohorts, side, *cohorts.columns)
            for side in "ab"
        }
        return (
            index.with_shared_hubs(join_lookups(pairs.toDF(*lookups), lookups, "inner"))
            .withColumn("n_partners", F.expr("n_sets_b - int(leader_a = leader_b)"))
            .where(f"n_partners > 0 AND shared_hubs >= {threshold.needed()}")
        )

    if not index.has_hubs:
        return verify_leader_pairs(cohorts.select("leader", "leader"))
    cohorts = materialize(cohorts)
    leader_lookup = {"set_id": cohorts.selectExpr("leader AS set_id")}
    entries = materialize(join_lookups(index.hub_entries, leader_lookup, "left_semi"))
    symmetric_pairs = find_candidate_pairs(entries, entries, threshold).selectExpr(
        "stack(2, set_id_a, set_id_b, set_id_b, set_id_a)"
    )
    candidates = materialize(symmetric_pairs.union(cohorts.select("leader", "leader")))
    return materialize(verify_leader_pairs(candidates))


def find_similar_groups(
    index: SetIndex, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(set_id, group_id, group_size, n_links)`` for every set with at least one link.

    A group is a connected component of the similarity graph, identified by its smallest set id.
    """
    graph = _build_graph(index, threshold)
    hub_link_stats = graph.per_set(
        "min(leader_a) AS leader", "sum(n_partners) AS n_links"
    )
    groups = connected_components(
        graph.direct.select("set_id_a", "set_id_b")
        .union(graph.cohort_links.select("leader_a", "leader_b"))
        .union(hub_link_stats.select("set_id", "leader"))
    ).toDF("set_id", "group_id")
    link_counts = (
        graph.direct.where(f"shared_hubs < {threshold.needed()}")
        .selectExpr(_EXPLODE_PAIR_IDS, "1L AS n_links")
        .unionByName(hub_link_stats.drop("leader"))
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    enriched = join_lookups(groups, {"group_id": group_sizes}).join(
        link_counts, "set_id"
    )
    return enriched.select("set_id", "group_id", "group_size", "n_links")


def sweep_thresholds(index: SetIndex, steps: int = 10) -> DataFrame:
    """Return ``(step, n_pairs, n_at_threshold, n_sets)`` for each threshold ``step / steps``."""
    graph = _build_graph(index, Threshold(Fraction(1, steps)))

    def max_step_expr(shared_col: str) -> str:
        return f"({steps} * {shared_col}) DIV (size_a + size_b - {shared_col})"

    def count_endpoints(
        links: DataFrame, shared_col: str, n_endpoints: str
    ) -> DataFrame:
        is_at_threshold = (
            f"({steps} * {shared_col}) % (size_a + size_b - {shared_col}) = 0"
        )
        n_at_threshold = f"if({is_at_threshold}, {n_endpoints}, 0)"
        return links.selectExpr(
            max_step_expr(shared_col), n_endpoints, n_at_threshold, "0"
        )

    max_step_per_set = (
        graph.direct.selectExpr(
            _EXPLODE_PAIR_IDS, f"{max_step_expr('n_shared')} AS reached"
        )
        .unionByName(graph.per_set(f"max({max_step_expr('shared_hubs')}) AS reached"))
        .groupBy("set_id")
        .agg(F.max("reached").alias("reached"))
    )
    # Cohort links count each pair by its shared hubs only. For a direct link, subtract that
    # contribution and count the pair by its full overlap instead.
    step_counts = (
        index.entries.sparkSession.range(1, steps + 1, numPartitions=1)
        .selectExpr("id AS reached", "0L AS ends", "0L AS exact_ends", "0L AS sets")
        .union(
            count_endpoints(graph.cohort_links, "shared_hubs", "n_sets_a * n_partners")
        )
        .union(count_endpoints(graph.direct, "shared_hubs", "-2"))
        .union(count_endpoints(graph.direct, "n_shared", "2"))
        .union(max_step_per_set.selectExpr("reached", "0", "0", "1"))
        .groupBy("reached")
        .agg(*(F.sum(name).alias(name) for name in ("ends", "exact_ends", "sets")))
    )
    return (
        step_counts.where("reached > 0")
        .withColumn("step", F.expr("explode(sequence(1, int(reached)))"))
        .groupBy("step")
        .agg(
            F.expr("sum(ends) DIV 2").alias("n_pairs"),
            F.expr("sum(if(step = reached, exact_ends, 0)) DIV 2").alias(
                "n_at_threshold"
            ),
            F.sum("sets").alias("n_sets"),
        )
    )
