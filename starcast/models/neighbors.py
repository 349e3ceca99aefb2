"""Item-based prediction: a user's ratings of other businesses, weighted by Jaccard similarity.

Every business with a similarity above 0 is a neighbor. A hub (a user who rated a very large number
of businesses) makes nearly all of them neighbors of each other. Each weight is therefore split into
the similarity from shared hubs alone, which is aggregated per cohort of businesses with the same
hubs and size, and a remainder, which is nonzero only for businesses that share a non-hub rater.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import Columns
from starcast.operators.joins import join_lookups, tiled_join
from starcast.operators.keys import HashKeys
from starcast.operators.similarity.index import SetIndex, select_join_side, build_index
from starcast.operators.similarity.overlaps import (
    SetBlock,
    InvertedIndex,
    positions_by_value,
)
from starcast.operators.similarity.threshold import jaccard
from starcast.operators.totals import average_stars_per_pair, compute_global_mean
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.storage import materialize

# Upper bound on the neighbor weight in a hybrid prediction, and the neighbor count that gives half.
MAX_NEIGHBOR_WEIGHT = 0.15
HALF_WEIGHT_NEIGHBORS = 20

# Maximum number of users whose rating histories are sent to one task for a single business.
MAX_BLOCK_ASKERS = 10_000


def _aggregate_votes(
    df: DataFrame, key: Sequence[str], count_expr: str, weight: Column
) -> DataFrame:
    """Sum the neighbor count, the weights and the weighted stars per key."""
    return df.groupBy(*key).agg(
        F.sum(F.expr(count_expr)).alias("n_neighbors"),
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("stars")).alias("weighted_stars"),
    )


def _compute_block_votes(block: SetBlock, questions: pa.Table) -> Iterator[Columns]:
    """Aggregate each user's ratings (``codes``, ``stars``), weighted by similarity to ``code``."""
    user_ids, query_codes, history_codes, stars = (
        questions[name].combine_chunks()
        for name in ("user_id", "code", "codes", "stars")
    )
    counts, weights, weighted_stars = np.zeros((3, len(questions)))
    for code, rows in positions_by_value(query_codes.to_numpy()).items():
        if code in block.members:
            neighbor_codes, _, similarity = block.overlaps(code)
            histories = history_codes.take(rows)
            rated_codes = histories.values.to_numpy()
            offsets = histories.offsets.to_numpy()[:-1]
            positions = np.minimum(
                neighbor_codes.searchsorted(rated_codes), len(neighbor_codes) - 1
            )
            is_neighbor = neighbor_codes[positions] == rated_codes
            weight = similarity[positions] * is_neighbor
            terms = is_neighbor, weight, weight * stars.take(rows).values.to_numpy()
            counts[rows], weights[rows], weighted_stars[rows] = np.add.reduceat(
                terms, offsets, 1
            )
    yield [user_ids, query_codes, counts.astype(np.int64), weights, weighted_stars]


def _compute_direct_votes(
    query_pairs: DataFrame, ratings: DataFrame, index: SetIndex
) -> DataFrame:
    """Compute votes from businesses that share a non-hub rater with the queried business.

    Non-hub users' pairs scan the user's ratings; hubs' pairs scan the business's overlaps. Ratings
    are scanned in the business's block, unless it has too many raters or queries for one task.
    """
    hubs = index.hub_entries.select("member").distinct()
    entries = ratings.selectExpr("business_id AS set_id", "user_id AS member", "stars")
    inverted_index = InvertedIndex.of(
        index, join_lookups(entries, {"member": hubs}, "left_anti")
    )
    histories = inverted_index.lists.withColumnRenamed("member", "user_id")
    businesses = materialize(
        inverted_index.sets.withColumnRenamed("set_id", "business_id")
        .join(query_pairs.groupBy("business_id").count(), "business_id")
        .selectExpr(
            "business_id",
            "code",
            f"is_plain AND count <= {MAX_BLOCK_ASKERS} AS in_block",
        )
    )
    queries = materialize(
        join_lookups(query_pairs, {"business_id": businesses}, "inner").drop(
            "business_id"
        )
    )
    block_votes = inverted_index.map_blocks(
        _compute_block_votes,
        f"{queries.select('user_id').schema.toDDL()}, code_a int,"
        " n_neighbors bigint, weight double, weighted_stars double",
        join_lookups(queries.where("in_block"), {"user_id": histories}, "inner").drop(
            "in_block"
        ),
    )

    skewed_queries = queries.where("NOT in_block")
    hub_queries = join_lookups(queries, {"user_id": hubs.toDF("user_id")}, "left_semi")
    overlaps = materialize(
        inverted_index.described(
            inverted_index.counted(skewed_queries.union(hub_queries))
        )
    )
    neighbors = (
        join_lookups(skewed_queries, {"user_id": histories}, "inner")
        .selectExpr(
            "user_id",
            "code code_a",
            "inline(arrays_zip(codes, stars)) AS (code_b, stars)",
        )
        .join(overlaps, ["code_a", "code_b"])
    )
    if index.has_hubs:
        candidates = tiled_join(
            hub_queries.selectExpr("user_id", "code AS code_a"), overlaps, "code_a"
        )
        neighbor_ratings = ratings.withColumnRenamed("business_id", "set_id_b")
        neighbors = neighbors.unionByName(
            candidates.join(neighbor_ratings, ["user_id", "set_id_b"])
        )
    non_hub_weight = jaccard() - jaccard("shared_hubs")
    joined_votes = _aggregate_votes(
        neighbors, ("user_id", "code_a"), "int(shared_hubs = 0)", non_hub_weight
    )
    id_lookup = {"code_a": businesses.selectExpr("code AS code_a", "business_id")}
    return join_lookups(
        materialize(block_votes.union(joined_votes)), id_lookup, "inner"
    ).drop("code_a")


def _compute_hub_votes(
    query_pairs: DataFrame, ratings: DataFrame, index: SetIndex
) -> DataFrame:
    def with_cohort(pairs: DataFrame, side: str) -> DataFrame:
        businesses = index.sets_with_hubs.withColumnRenamed("set_id", "business_id")
        cohorts = select_join_side(
            businesses, side, "hub_key", "size", "n_hubs", keep="business_id"
        )
        return join_lookups(pairs, {"business_id": cohorts}, "inner")

    query_key = ("user_id", "hub_key_a", "size_a")
    targets = materialize(with_cohort(query_pairs, "a"))
    cohort_ratings = materialize(
        with_cohort(ratings, "b")
        .groupBy("user_id", "hub_key_b", "size_b")
        .agg(F.count("*").alias("n_rated"), F.avg("stars").alias("stars"))
    )
    cohort_pairs = tiled_join(
        targets.select(*query_key).distinct(), cohort_ratings, "user_id"
    )
    overlapping_pairs = index.with_shared_hubs(cohort_pairs).where("shared_hubs > 0")
    cohort_weight = jaccard("shared_hubs") * F.col("n_rated")
    cohort_votes = materialize(
        _aggregate_votes(overlapping_pairs, query_key, "n_rated", cohort_weight)
    )
    # A business is not its own neighbor, but its cohort's sum includes it if the user rated it.
    self_weight = F.expr("n_hubs_a / (2 * size_a - n_hubs_a)")
    corrections = _aggregate_votes(
        targets.join(ratings, list(PAIR_KEY)), PAIR_KEY, "-1", -self_weight
    )
    return (
        join_lookups(targets, {query_key: cohort_votes}, "inner")
        .select(*corrections.columns)
        .unionByName(corrections)
    )


def predict_from_neighbors(
    pairs: DataFrame, ratings: DataFrame, hub_size: int | None = None
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction``, using the global mean for pairs without neighbors."""
    user_keys = HashKeys.of(
        ratings.select("user_id").union(pairs.select("user_id")), "user_id"
    )
    keyed_pairs = pairs.withColumns(
        {"given_id": F.col("user_id"), "user_id": user_keys.key("user_id")}
    )
    mean_ratings = average_stars_per_pair(
        ratings.withColumn("user_id", user_keys.key("user_id"))
    )
    index = build_index(
        mean_ratings.selectExpr("business_id AS set_id", "user_id AS member"), hub_size
    )
    query_pairs = materialize(keyed_pairs.select(*PAIR_KEY).distinct())
    votes = _compute_direct_votes(query_pairs, mean_ratings, index)
    if index.has_hubs:
        votes = votes.unionByName(_compute_hub_votes(query_pairs, mean_ratings, index))
    predictions = materialize(
        votes.groupBy(*PAIR_KEY)
        .agg(
            F.sum("n_neighbors").alias("n_neighbors"),
            F.try_divide(F.sum("weighted_stars"), F.sum("weight")).alias("prediction"),
        )
        .where("n_neighbors > 0")
    )
    fallback = {"n_neighbors": 0, "prediction": compute_global_mean(ratings)}
    scored_pairs = join_lookups(keyed_pairs, {PAIR_KEY: predictions}).fillna(fallback)
    return scored_pairs.withColumn("user_id", F.col("given_id")).drop("given_id")


def neighbor_weight(n_neighbors: Column) -> Column:
    """Return the neighbor model's hybrid weight, which grows from 0 with the neighbor count."""
    return MAX_NEIGHBOR_WEIGHT * n_neighbors / (n_neighbors + HALF_WEIGHT_NEIGHBORS)
