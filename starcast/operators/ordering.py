"""Order-dependent operators that never shuffle an entire table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.sources.storage import materialize


def latest_per_key(df: DataFrame, *key: str, order: str = "line_no") -> DataFrame:
    """Deduplicate by key, keeping the full row with the highest ``order`` and dropping null keys.

    This is implemented as an aggregation, so duplicates are reduced map-side before the shuffle.
    """
    record = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.where(" AND ".join(f"{name} IS NOT NULL" for name in key))
        .groupBy(*key)
        .agg(F.max_by(record, order).alias("record"))
        .select(*key, "record.*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_no``.

    Spark applies the limit within each partition before the shuffle, so a skewed group shuffles at
    most ``k`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= k)


def add_global_positions(
    df: DataFrame, split_cols: Sequence[str], counter_col: str, name: str
) -> DataFrame:
    """Convert consecutive per-split counters into 1-based global positions.

    A split is a partition or a file split, and splits are ordered by ``split_cols``. The cumulative
    sum processes only one summary row per split.

    The input is materialized first. Recomputing it, possibly with a different number of executors,
    could produce different splits from the ones that were counted.
    """
    df = materialize(df)
    preceding_window = Window.orderBy(*split_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = F.coalesce(F.sum("_length").over(preceding_window), F.lit(0))
    offsets = materialize(
        df.groupBy(*split_cols)
        .agg(F.count("*").alias("_length"), F.min(counter_col).alias("_first"))
        .select(*split_cols, (rows_before + 1 - F.col("_first")).alias("_shift"))
    )
    data_cols = [
        column for column in df.columns if column not in (*split_cols, counter_col)
    ]
    position = F.col(counter_col) + F.col("_shift")
    return df.join(offsets, list(split_cols)).select(position.alias(name), *data_cols)


def add_row_numbers(
    df: DataFrame, *order: Column | str, name: str = "row_pos"
) -> DataFrame:
    """Add consecutive 1-based row numbers using a distributed sort."""
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_partition"),
        F.monotonically_increasing_id().alias("_counter"),
    )
    return add_global_positions(sorted_df, ["_partition"], "_counter", name)
