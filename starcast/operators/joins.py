"""Skew-resistant equi-joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

JoinKey = str | tuple[str, ...]

# Only the heaviest keys are salted. Any other key accounts for less than a thousandth of the work
# and is joined without salting.
MAX_SALTED_KEYS = 1000

# Skewed keys are detected in a sample of this many bytes per shuffle partition. The sample affects
# only partitioning, never the join result.
SAMPLE_BYTES = 128 * 1024
MIN_SAMPLE_ROWS = 100

# Rows per side in one tile of a many-to-many join.
TILE_ROWS = 1024

# Maximum stored size of the lookup table partition that one task may hold in memory.
MAX_HASH_JOIN_BYTES = 24 * 1024 * 1024

# Input rows per task when each row will be expanded into several.
EXPANDED_ROWS_PER_TASK = 200_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of a DataFrame's size in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup table with small partitions, to avoid a sort."""
    is_small = (
        estimate_size_bytes(df)
        <= get_shuffle_partitions(df.sparkSession) * MAX_HASH_JOIN_BYTES
    )
    return df.hint("shuffle_hash") if is_small and not fits_broadcast(df) else df


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'string({name})' for name in key)})"


def _collect_top_keys(counts: DataFrame, weight: Column, n: int) -> list[Row]:
    """Collect only the top ``n`` rows. A plain ``take`` would fetch ``n`` from every partition."""
    return counts.orderBy(weight.desc()).limit(n).coalesce(1).collect()


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salt buckets it needs."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hashes = df.selectExpr(f"{_key_hash(key)} AS key_hash")
    sample_fraction = min(
        1.0, n_partitions * SAMPLE_BYTES / max(1, estimate_size_bytes(df))
    )
    # The size estimate can be far too high. If the sample is too small, fall back to a full count.
    for fraction in sorted({sample_fraction, 1.0}):
        counts = hashes.sample(fraction, seed=0).rollup("key_hash").count()
        top_counts = dict(
            _collect_top_keys(counts, F.col("count"), MAX_SALTED_KEYS + 1)
        )
        total = top_counts.pop(None, 0)
        if total >= n_partitions * MIN_SAMPLE_ROWS:
            break
    return _compute_salt_counts(top_counts, total, n_partitions)


def find_skewed_keys_from_counts(
    counts: DataFrame, key: Sequence[str]
) -> dict[int, int]:
    """Like :func:`find_skewed_keys`, but use precomputed row counts from the ``weight`` column."""
    hashes = counts.selectExpr(f"{_key_hash(key)} AS key_hash", "weight")
    top_counts = dict(_collect_top_keys(hashes, F.col("weight"), MAX_SALTED_KEYS))
    total = counts.agg(F.sum("weight")).first()[0] or 0
    return _compute_salt_counts(
        top_counts, total, get_shuffle_partitions(counts.sparkSession)
    )


def _compute_salt_counts(
    top_counts: Mapping[int, int], total: int, n_partitions: int
) -> dict[int, int]:
    bucket_size = max(1, total / n_partitions / 4)
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in top_counts.items()
        if count > bucket_size
    }


def _deterministic_salt(df: DataFrame, n_salts: Column) -> Column:
    """Derive a salt from the row's values, so that a retried task partitions it identically."""
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.pmod(F.xxhash64(*hashable_cols), n_salts).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts.cast("int") - 1))


def _lookup_salt_count(key: Sequence[str], salt_counts: Mapping[int, int]) -> Column:
    """Look up each row's number of salt buckets by key hash, defaulting to 1."""
    if not salt_counts:
        return F.lit(1)
    hash_list = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    return F.expr(
        f"if({_key_hash(key)} IN ({hash_list}), map({map_entries})[{_key_hash(key)}], 1)"
    )


def join_lookups(
    df: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    how: str = "left",
    counts: Mapping[JoinKey, DataFrame] | None = None,
) -> DataFrame:
    """Join each table in ``lookups`` to ``df`` on its join key.

    A lookup table has one or a few rows per key, while ``df`` may be arbitrarily skewed. A table
    within the session's broadcast threshold is broadcast. For a larger one, each skewed key is
    salted across several partitions, and only that key's lookup rows are replicated. Detecting
    skew requires an extra scan of the key columns, so ``df`` should be cheap to compute, unless
    ``counts`` provides the row count of every key.
    """
    joined = df
    for join_key, lookup in lookups.items():
        key = [join_key] if isinstance(join_key, str) else list(join_key)
        if fits_broadcast(lookup):
            joined = joined.join(F.broadcast(lookup), key, how)
        else:
            salt_counts = (
                find_skewed_keys_from_counts(counts[join_key], key)
                if counts
                else find_skewed_keys(df, key)
            )
            n_salts = _lookup_salt_count(key, salt_counts)
            salted = joined.withColumn("_salt", _deterministic_salt(df, n_salts))
            replicated = lookup.withColumn("_salt", _explode_salts(n_salts))
            joined = salted.join(replicated, [*key, "_salt"], how).drop("_salt")
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join two tables that may both have many rows per key.

    Such a join has output skew, which adaptive query execution cannot detect. Each side of a
    skewed key is therefore salted into buckets of about ``tile_rows`` rows, at most one bucket per
    partition, and each pair of buckets is joined as a separate tile. Both sides are read twice.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    key_counts = (
        left.selectExpr(f"{_key_hash([key])} AS key_hash", "true AS is_left")
        .union(right.selectExpr(_key_hash([key]), "false"))
        .groupBy("key_hash")
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
    )
    join_cost = F.expr("(n_left + 1D) * (n_right + 1D)")
    is_skewed = F.greatest("n_left", "n_right") > tile_rows
    skewed_keys = _collect_top_keys(
        key_counts.where(is_skewed), join_cost, MAX_SALTED_KEYS
    )

    def get_salt_count(side: str) -> Column:
        counts = {
            row.key_hash: math.ceil(row[f"n_{side}"] / tile_rows) for row in skewed_keys
        }
        return F.least(_lookup_salt_count([key], counts), F.lit(n_partitions))

    tile_key = [key, "_left_strip", "_right_strip"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = _deterministic_salt(df, get_salt_count(side)).alias(f"_{side}_strip")
        other_salts = _explode_salts(get_salt_count(other_side)).alias(
            f"_{other_side}_strip"
        )
        matchable = df.where(get_salt_count(other_side) > 0)
        return matchable.select("*", salt, other_salts).repartition(
            n_partitions, *tile_key
        )

    left_tiles = partition_by_tile(left, "left", "right")
    right_tiles = partition_by_tile(right, "right", "left")
    return left_tiles.join(right_tiles.hint("merge"), tile_key).drop(*tile_key[1:])


def expand_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    like: DataFrame,
) -> DataFrame:
    """Apply ``transform``, which expands rows and then aggregates them within each ``key``.

    Rows are shuffled once, before expansion, into partitions of bounded size. Only skewed keys are
    left to the shuffles in ``transform``, which distribute them more finely. Keys and rows are
    counted in ``like``, a cheap-to-read table with roughly the same key distribution and size.
    """
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(like.count() / EXPANDED_ROWS_PER_TASK),
    )
    is_skewed = _lookup_salt_count([key], find_skewed_keys(like, [key])) > 1
    return transform(df.where(~is_skewed).repartition(n_tasks, key)).union(
        transform(df.where(is_skewed))
    )
