"""Correlations and quantiles computed from bounded-size partial aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Batches = Iterator[pd.DataFrame]

# The rank error of an estimated quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
QUANTILE_SHARDS = 256


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(<group_col>, pct, n_values, estimate)`` from sketches of the non-null values."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = df.groupBy(group_col).agg(
        F.count(value_col).alias("n_values"),
        F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.select(
        group_col, "pct", "n_values", F.get("estimates", "place").alias("estimate")
    )


def estimate_weighted_quantiles(
    values: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Like :func:`estimate_quantiles`, but count each ``value`` with its frequency ``weight``.

    Spark's sketch does not support weights. Instead, each group's distinct values are hashed into
    shards, and each shard merges runs of adjacent values whose weight is below the error bound.
    Quantiles are computed from the remaining values, at most ``QUANTILE_ACCURACY`` per shard.
    """

    def preceding_weight_fraction(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("value")
        preceding_weight = F.sum("weight").over(window) - F.col("weight")
        return preceding_weight / F.sum("weight").over(
            Window.partitionBy(*partition_cols)
        )

    weight_sum = F.sum("weight").alias("weight")
    sketch = (
        values.where("value IS NOT NULL")
        .groupBy(group_col, "value")
        .agg(weight_sum)
        .withColumn("shard", F.pmod(F.xxhash64("value"), QUANTILE_SHARDS))
        .withColumn(
            "run",
            F.floor(preceding_weight_fraction(group_col, "shard") * QUANTILE_ACCURACY),
        )
        .groupBy(group_col, "shard", "run")
        .agg(F.max("value").alias("value"), weight_sum)
        .withColumn("share_before", preceding_weight_fraction(group_col))
    )
    return (
        sketch.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .groupBy(group_col, "pct")
        .agg(
            F.sum("weight").alias("n_values"),
            F.expr("max(value) FILTER (WHERE share_before <= pct / 100)").alias(
                "estimate"
            ),
        )
    )


def _make_moment_summariser(n_columns: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInPandas`` function reducing a partition to one row of moments per column pair.

    Cell ``[i, j]`` of each matrix describes column ``i`` over the rows where ``j`` is also non-null.
    """

    def summarise_partition(batches: Batches) -> Batches:
        n, sums, square_sums, cross_products = np.zeros((4, n_columns, n_columns))
        low, high = np.full((2, n_columns, n_columns), np.nan)
        shift = np.full(n_columns, np.nan)
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            not_null = ~np.isnan(values)
            # Centre on the first available batch median so large offsets do not lose precision.
            if np.isnan(shift).any():
                shift = np.where(
                    np.isnan(shift), batch.median().to_numpy(dtype=float), shift
                )
            centred = np.where(not_null, values - shift, 0.0)
            weights = not_null.astype(float)
            n += weights.T @ weights
            sums += centred.T @ weights
            square_sums += (centred**2).T @ weights
            cross_products += centred.T @ centred
            # The bounds only detect constant columns, so stop updating them once they differ.
            for j in np.flatnonzero(~(low < high).all(axis=0)):
                is_constant = ~(low[:, j] < high[:, j])
                bounds = low[is_constant, j], high[is_constant, j]
                observed = np.vstack([values[:, is_constant][not_null[:, j]], *bounds])
                low[is_constant, j], high[is_constant, j] = np.fmin.reduce(
                    observed
                ), np.fmax.reduce(observed)
        x, y = np.nonzero(np.triu(n, 1))
        moments = {"x": x, "y": y, "n": n[x, y]}
        moments["spread_xy"] = cross_products[x, y] - sums[x, y] * sums[y, x] / n[x, y]
        for side, cells in (("x", (x, y)), ("y", (y, x))):
            moments[f"mean_{side}"] = shift[cells[0]] + sums[cells] / n[cells]
            moments[f"spread_{side}{side}"] = (
                square_sums[cells] - sums[cells] ** 2 / n[cells]
            )
            moments[f"low_{side}"], moments[f"high_{side}"] = low[cells], high[cells]
        yield pd.DataFrame(moments)

    return summarise_partition


_MOMENTS_SCHEMA = """x int, y int, n double, spread_xy double,
    mean_x double, spread_xx double, low_x double, high_x double,
    mean_y double, spread_yy double, low_y double, high_y double"""


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_1, column_2, n_rows, correlation)`` for each column pair, in name order.

    Each Pearson correlation covers the rows where both columns are non-null, and is null if either
    is constant on those rows. Hundreds of SQL aggregates would be slow and MLlib's correlation
    matrix does not support nulls, so moments are computed per partition with matrix products and
    then merged in Spark.
    """
    names = sorted(columns)
    moments = df.select(*names).mapInPandas(
        _make_moment_summariser(len(names)), _MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("x", "y")
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(F.expr(f"n * mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "xy"
    }

    def comoment_expr(left: str, right: str) -> str:
        return f"sum(spread_{left}{right} + n * offset_{left} * offset_{right})"

    both_vary = "min(low_x) < max(high_x) AND min(low_y) < max(high_y)"
    pearson = f"try_divide({comoment_expr('x', 'y')}, sqrt({comoment_expr('x', 'x')}) * sqrt({comoment_expr('y', 'y')}))"
    correlations = (
        moments.withColumns(offsets)
        .groupBy("x", "y")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.expr(f"CASE WHEN {both_vary} THEN nanvl({pearson}, NULL) END").alias(
                "correlation"
            ),
        )
    )
    all_pairs = df.sparkSession.range(1, len(names), numPartitions=1).selectExpr(
        "explode(sequence(0, int(id) - 1)) AS x", "int(id) AS y"
    )
    names_array = F.lit(names)
    return all_pairs.join(correlations, ["x", "y"], "left").select(
        F.get(names_array, "x").alias("column_1"),
        F.get(names_array, "y").alias("column_2"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "correlation",
    )


def label_correlations(values: DataFrame) -> DataFrame:
    """Return ``(feature, n_rows, correlation)``, correlating each feature with the star rating.

    ``values`` has one row per feature and profile: the ``value``, and the ``weight`` (count),
    ``star_sum``, ``square_sum``, ``min_stars`` and ``max_stars`` of that profile's ratings.
    For numerical stability, a first pass computes the means and a second sums the deviations.
    """
    values = values.where("value IS NOT NULL")
    means = values.groupBy("feature").agg(
        F.expr("sum(weight * value) / sum(weight) AS mean_value"),
        F.expr("sum(star_sum) / sum(weight) AS mean_stars"),
    )
    both_vary = "min(value) < max(value) AND min(min_stars) < max(max_stars)"
    pearson = """try_divide(
        sum((value - mean_value) * (star_sum - weight * mean_stars)),
        sqrt(sum(weight * pow(value - mean_value, 2)))
          * sqrt(sum(square_sum - 2 * mean_stars * star_sum + weight * pow(mean_stars, 2))))"""
    # The means have one row per feature, so they are small enough to broadcast.
    return (
        values.join(F.broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.sum("weight").alias("n_rows"),
            F.expr(f"CASE WHEN {both_vary} THEN nanvl({pearson}, NULL) END").alias(
                "correlation"
            ),
        )
    )
