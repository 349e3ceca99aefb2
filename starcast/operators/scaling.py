"""Min-max feature scaling, followed by missing value imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.features import BUSINESS_FEATURES, FEATURES, USER_FEATURES
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import create_literal_df

# Sentinel for missing values after scaling, chosen to lie below the scaled range.
MISSING_FILL_VALUE = -1.0

VECTOR_COLUMN = "features"


def build_feature_list(spark: SparkSession) -> DataFrame:
    """Return the 38 feature names with their 1-based positions in the matrix."""
    positions = [(name, position) for position, name in enumerate(FEATURES, 1)]
    return create_literal_df(spark, positions, "feature string, feature_no int")


def count_rows_per_id(
    df: DataFrame, aggregations: Mapping[str, Column] | None = None
) -> dict[str, DataFrame]:
    """Map each id column to its per-id row counts (``weight``) and any extra ``aggregations``."""
    aggregations = {"weight": F.count("*"), **(aggregations or {})}
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return {key: df.groupBy(key).agg(*agg_exprs) for key in PAIR_KEY}


def sum_row_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the total row count from :func:`count_rows_per_id` as a single-value DataFrame."""
    return counts["business_id"].selectExpr("coalesce(sum(weight), 0)")


def compute_weighted_values(
    df: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``(feature, value, weight)`` for every profile referenced by ``df``.

    ``weight`` is the profile's row count, and ``aggregations`` are computed over the same rows.
    Each feature depends on only one of a row's two ids, so statistics over the enriched rows can
    be derived from this result without joining or shuffling the rows themselves.
    """
    return _weighted_values_from_counts(
        count_rows_per_id(df, aggregations), users, businesses
    )


def _weighted_values_from_counts(
    counts: Mapping[str, DataFrame], users: DataFrame, businesses: DataFrame
) -> DataFrame:
    def unpivot_features(
        profiles: DataFrame, key: str, feature_cols: Sequence[str]
    ) -> DataFrame:
        agg_cols = counts[key].drop(key).columns
        return profiles.join(counts[key], key).unpivot(
            agg_cols, list(feature_cols), "feature", "value"
        )

    return unpivot_features(users, "user_id", USER_FEATURES).unionByName(
        unpivot_features(businesses, "business_id", BUSINESS_FEATURES)
    )


def fit_ranges(
    df: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Compute each feature's minimum, maximum, mean and missing count over the enriched rows.

    If ``counts`` holds the materialized :func:`count_rows_per_id` result, ``df`` is not scanned.
    """
    n_rows = sum_row_counts(counts) if counts else df.agg(F.count("*"))
    feature_stats = (
        _weighted_values_from_counts(counts or count_rows_per_id(df), users, businesses)
        .where("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("sum(value * weight) / sum(weight)").alias("mean_value"),
            F.sum("weight").alias("n_present"),
        )
    )
    return (
        build_feature_list(df.sparkSession)
        .join(feature_stats, "feature", "left")
        .fillna(0, "n_present")
        .withColumn("n_missing", n_rows.scalar() - F.col("n_present"))
    )


def _min_max_scale_expr(feature: str, low: float | None, high: float | None) -> str:
    if low is None:
        return f"{MISSING_FILL_VALUE}D AS {feature}"
    return f"coalesce(({feature} - ({low!r}D)) / {high - low or 1.0!r}D, {MISSING_FILL_VALUE}D) AS {feature}"


def scale_features(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scale each feature column to ``(value - min) / (max - min)``, then fill nulls with -1.

    Constant features are divided by 1, and out-of-range values are not clipped. The ranges, one
    row per feature, are collected and inlined as literals, so scaling is a simple projection.
    """
    bounds = ranges.select("feature", "min_value", "max_value").collect()
    scale_exprs = {
        feature: _min_max_scale_expr(feature, low, high)
        for feature, low, high in bounds
    }
    return df.selectExpr(*(scale_exprs.get(name, name) for name in df.columns))


def assemble_features(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the given feature columns, in order, into a vector column for MLlib models."""
    return matrix.withColumn(VECTOR_COLUMN, array_to_vector(F.array(*features)))


def disassemble_features(matrix: DataFrame) -> DataFrame:
    """Replace the vector column with the 38 individual feature columns."""
    columns = list(matrix.columns)
    vector_idx = columns.index(VECTOR_COLUMN)
    feature_exprs = [
        f"{VECTOR_COLUMN}[{i}] AS {name}" for i, name in enumerate(FEATURES)
    ]
    columns[vector_idx : vector_idx + 1] = feature_exprs
    return matrix.withColumn(VECTOR_COLUMN, vector_to_array(VECTOR_COLUMN)).selectExpr(
        *columns
    )
