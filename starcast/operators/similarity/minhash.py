"""Approximate set similarity join using MinHash LSH with banding (Broder, 1997).

This avoids ordering members by frequency, which is the most expensive part of the exact search.
Candidates are verified exactly, so there are no false positives, but a few pairs may be missed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import join_lookups
from starcast.operators.similarity.index import select_join_side, build_index
from starcast.operators.similarity.threshold import (
    DEFAULT_THRESHOLD,
    PAIR_COLUMNS,
    Threshold,
    find_candidate_pairs,
    verify_candidates,
)
from starcast.sources.storage import materialize

HASHES_PER_BAND = 2


def compute_band_count(threshold: Threshold, miss_rate: float) -> int:
    """Return the band count that limits false negatives at the threshold to ``miss_rate``."""
    band_miss_rate = 1 - float(threshold.similarity) ** HASHES_PER_BAND
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def _assign_lsh_buckets(
    memberships: DataFrame, n_bands: int, members_are_hashes: bool
) -> DataFrame:
    def bucket_expr(band: int) -> str:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        min_hashes = ", ".join(f"min(xxhash64({seed}, code))" for seed in seeds)
        return f"xxhash64({band}, {min_hashes})"

    band_buckets = F.expr(f"array({', '.join(map(bucket_expr, range(n_bands)))})")
    return (
        memberships.withColumn(
            "code", F.col("member") if members_are_hashes else F.xxhash64("member")
        )
        .groupBy("set_id")
        .agg(F.count("*").alias("size"), band_buckets.alias("buckets"))
        .select("set_id", "size", F.explode("buckets").alias("bucket"))
    )


def find_approximate_pairs(
    memberships: DataFrame,
    threshold: Threshold = DEFAULT_THRESHOLD,
    miss_rate: float = 0.001,
    crowded_at: int = 200,
    members_are_hashes: bool = False,
) -> DataFrame:
    """Return ``(id_1, id_2, n_shared, similarity)``; identical sets are never missed.

    A frequent member can put a large fraction of all sets into one bucket. Skewed buckets, with
    ``crowded_at`` or more sets, skip the self-join and use the exact search, which misses no pairs.
    """
    buckets = materialize(
        _assign_lsh_buckets(
            memberships, compute_band_count(threshold, miss_rate), members_are_hashes
        )
    )
    bucket_sizes = (
        buckets.groupBy("bucket").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    )
    shared_buckets = materialize(
        join_lookups(buckets, {"bucket": bucket_sizes}, "inner")
    )

    small_buckets = shared_buckets.where(F.col("n_sets") < crowded_at)
    left, right = (
        select_join_side(small_buckets, side, "set_id", "size", keep="bucket")
        for side in "ab"
    )
    candidates = (
        left.join(right, "bucket")
        .where("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
        .where(f"size_a >= {threshold.needed()}")
        .select(*PAIR_COLUMNS)
    )
    skewed_set_ids = shared_buckets.where(F.col("n_sets") >= crowded_at).select(
        "set_id"
    )
    if not skewed_set_ids.isEmpty():
        skewed_memberships = materialize(
            join_lookups(
                memberships, {"set_id": skewed_set_ids.distinct()}, "left_semi"
            )
        )
        entries = build_index(skewed_memberships).entries
        candidates = candidates.unionByName(
            find_candidate_pairs(entries, entries, threshold)
        )
    return verify_candidates(candidates.distinct(), memberships, threshold)
