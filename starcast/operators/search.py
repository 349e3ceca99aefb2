"""Exact top-k search per query, with early termination based on a score upper bound.

Candidates are scanned from most to least promising, in rounds of increasing size (based on the
threshold algorithm of Fagin, Lotem and Naor, 2001). A query terminates once its upper bound for the
remaining candidates is below its k-th best score. Within a round, query blocks are scored against
candidate blocks in tiles of bounded size, and tasks emit only candidates that improve a top-k list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.joins import get_shuffle_partitions
from starcast.sources.storage import materialize, release, materialize_and_release
from starcast.sources.tables import create_literal_df

BLOCK_ROWS = 1024
ROUND_GROWTH_FACTOR = 3

# Similar queries form a cluster (``team``) with its own candidate order, which tightens the bounds.
MAX_QUERY_CLUSTERS = 64

# Scores a block of queries against a block of candidates; a score of -inf excludes the pair.
Scorer = Callable[[pa.StructArray, pa.StructArray], np.ndarray]

_RESULT_SCHEMA = "query bigint, candidate string, score double"


def _find_improving_candidates(batches: Batches, scorer: Scorer) -> Iterator[Columns]:
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            queries, candidates = query_block.values, candidate_block.values
            scores, ids = scorer(queries, candidates), candidates.field("candidate")
            cutoffs, limits = (
                queries.field(f).to_numpy()[:, None] for f in ("floor", "depth")
            )
            # Candidates are sorted by id, so those that win the tie-break come first.
            id_arrays = (
                column.to_numpy(False) for column in (ids, queries.field("last"))
            )
            wins_ties = np.arange(len(ids)) < np.searchsorted(*id_arrays)[:, None]
            scores = np.where(
                (scores > cutoffs) | (scores == cutoffs) & wins_ties, scores, -np.inf
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : limits.max()]
            top_scores = np.take_along_axis(scores, top_indices, axis=1)
            rows, ranks = np.nonzero(
                (top_scores > -np.inf) & (np.arange(top_indices.shape[1]) < limits)
            )
            top_ids = ids.take(top_indices[rows, ranks])
            yield [queries.field("query").take(rows), top_ids, top_scores[rows, ranks]]


def _score_round(
    queries: DataFrame,
    candidates: DataFrame,
    positions: range,
    n_query_blocks: int,
    scorer: Scorer,
) -> DataFrame:
    query_block_id = F.pmod(F.xxhash64("query"), F.lit(n_query_blocks)).alias("strip")
    query_blocks = queries.groupBy("team", query_block_id).agg(
        F.collect_list(F.struct("*")).alias("queries")
    )
    record = F.struct(
        "candidate", *candidates.drop("candidate", "team", "place").columns
    )
    block_id = F.expr(f"(place - {positions.start}) DIV {BLOCK_ROWS} AS block")
    candidate_blocks = candidates.groupBy("team", block_id).agg(
        F.sort_array(F.collect_list(record))
    )
    all_block_ids = F.expr(
        f"explode(sequence(0, {(len(positions) - 1) // BLOCK_ROWS}))"
    )
    tiles = (
        query_blocks.withColumn("block", all_block_ids)
        .join(candidate_blocks.toDF("team", "block", "candidates"), ["team", "block"])
        .repartition(
            get_shuffle_partitions(queries.sparkSession), "team", "strip", "block"
        )
    )
    return map_batches(
        tiles,
        lambda batches: _find_improving_candidates(batches, scorer),
        _RESULT_SCHEMA,
    )


def find_top_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    scorer: Scorer,
    upper_bound: Column,
    first_wave: float = 1,
) -> DataFrame:
    """Return ``(query, candidate, score, rank_no)``, breaking ties by the smaller candidate id.

    Both inputs must be materialized. ``queries`` has a unique numeric id ``query``, a result limit
    ``depth``, and a cluster id ``team`` with at most ``MAX_QUERY_CLUSTERS`` distinct values.
    ``candidates`` assigns each string id ``candidate`` a consecutive 1-based position ``place``
    within each cluster. All other columns are passed to the scorer.

    ``upper_bound`` is a query's highest possible score for the candidate ``next`` or any later one.
    ``first_wave`` is the size of the first round in blocks; values below 1 suit tight bounds.
    """
    top_k = create_literal_df(
        queries.sparkSession, [], f"{_RESULT_SCHEMA}, depth bigint, rank_no int"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    )
    positions = range(1, math.ceil(BLOCK_ROWS * first_wave))
    while True:
        round_candidates = candidates.where(
            F.col("place").between(positions[0], positions[-1])
        )
        next_candidates = round_candidates.where(F.col("place") == positions[0]).select(
            "team", F.struct("*").alias("next")
        )
        cutoffs = top_k.where("rank_no = depth").selectExpr(
            "query", "score floor", "candidate last"
        )
        active_queries = materialize(
            queries.join(cutoffs, "query", "left")
            .fillna({"floor": -math.inf, "last": ""})
            .join(F.broadcast(next_candidates), "team")
            .where(upper_bound >= F.col("floor"))
            .drop("next")
        )
        cluster_sizes = [
            size for _, size in active_queries.groupBy("team").count().collect()
        ]
        if not cluster_sizes:
            return top_k.drop("depth")
        n_query_blocks = math.ceil(max(cluster_sizes) / BLOCK_ROWS)
        round_results = _score_round(
            active_queries, round_candidates, positions, n_query_blocks, scorer
        )
        merged = round_results.join(queries.select("query", "depth"), "query").union(
            top_k.drop("rank_no")
        )
        top_k = materialize_and_release(
            top_k, merged.withColumn("rank_no", rank).where("rank_no <= depth")
        )
        release(active_queries)
        positions = range(positions.stop, positions.stop * ROUND_GROWTH_FACTOR)
