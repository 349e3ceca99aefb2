"""Untrained baseline predictors and error analysis reports for the profile baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.stars import rmse
from starcast.operators.errors import (
    error_histogram,
    prediction_error,
    report_total,
    side_by_side,
)
from starcast.operators.joins import join_lookups
from starcast.operators.statistics import estimate_quantiles
from starcast.operators.totals import compute_global_mean
from starcast.plans.history import History
from starcast.sources.exports import write_predictions
from starcast.sources.schemas import ENTITIES
from starcast.sources.storage import resolve_output_dir, materialize

HISTORY_BANDS = (0, 1, 5, 20, 100)
ERROR_PERCENTS = (50, 90, 99)


def _compute_baseline_errors(history: History) -> DataFrame:
    return history.with_baseline(history.judged_pairs).withColumn(
        "error", prediction_error()
    )


def _with_rating_summary(history: History, agg_expr: Column, name: str) -> DataFrame:
    """Return the baseline errors with rating aggregates ``user_<name>`` and ``business_<name>``."""
    aggregates = {
        entity.key: history.ratings.groupBy(entity.key).agg(
            agg_expr.alias(f"{entity.kind}_{name}")
        )
        for entity in ENTITIES
    }
    return join_lookups(materialize(_compute_baseline_errors(history)), aggregates)


def profile_baseline_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each pair by blending and clamping its two profile averages, and export the result.

    A missing or non-finite average is treated as null and only the other is used. If both are null,
    the prediction is 3.
    """
    history = History(spark, data_dir)
    predictions = materialize(history.with_baseline(history.pairs))
    path = f"{resolve_output_dir(spark, output_dir)}/baseline_predictions"
    write_predictions(predictions, path, "line_no")
    return predictions


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hold-out error of the four untrained baselines that a model has to beat.

    The baselines are the global mean, user mean, business mean and profile blend. An id without
    ratings falls back to the global mean.
    """
    history = History(spark, data_dir)
    global_mean = F.lit(compute_global_mean(history.ratings))
    predictors = {
        "global_mean": global_mean,
        "user_mean": F.coalesce("user_mean", global_mean),
        "business_mean": F.coalesce("business_mean", global_mean),
        "profile_blend": F.col("prediction"),
    }

    def build_metrics(name: str) -> Column:
        error = predictors[name] - F.col("stars")
        return F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_pairs"),
            rmse(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    labeled_pairs = _with_rating_summary(history, F.avg("stars"), "mean")
    return side_by_side(labeled_pairs, map(build_metrics, predictors))


def baseline_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profile baseline's absolute errors in the five reporting buckets.

    Buckets 0 to 4 hold errors in [0, 1), [1, 2), [2, 3), [3, 4) and of 4 or more.
    """
    histogram = error_histogram(_compute_baseline_errors(History(spark, data_dir)))
    return histogram.withColumn(
        "pair_share", F.try_divide("n_pairs", report_total("n_pairs"))
    )


def error_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the error by the rating counts of the user and the business.

    Each band is labeled with its lower bound. Band combinations with no pairs are omitted.
    """

    def assign_band(kind: str) -> Column:
        n_ratings = F.coalesce(f"{kind}_history", F.lit(0))
        lower_bounds = (F.when(n_ratings >= bound, bound) for bound in HISTORY_BANDS)
        return F.greatest(*lower_bounds).alias(f"{kind}_band")

    return (
        _with_rating_summary(History(spark, data_dir), F.count("*"), "history")
        .groupBy(*(assign_band(entity.kind) for entity in ENTITIES))
        .agg(F.count("*").alias("n_pairs"), rmse(F.col("error")).alias("rmse"))
    )


def worst_predicted_businesses(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the businesses with the highest total squared error.

    ``rank_no`` starts at 1, and ties are broken by ascending id.
    """
    # Round to six decimals so that floating-point summation order does not affect tie-breaking.
    sort_keys = (F.round("squared_error", 6).desc(), "business_id")
    worst_businesses = (
        _compute_baseline_errors(History(spark, data_dir))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("sum(error * error)").alias("squared_error"),
            rmse(F.col("error")).alias("rmse"),
        )
        .orderBy(*sort_keys)
        .limit(top)
    )
    return worst_businesses.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), "*"
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with actual stars in half-star bands of the prediction.

    ``band_no`` is twice the prediction, rounded down: 2 for [1, 1.5), up to 10 for exactly 5.
    """
    return (
        _compute_baseline_errors(History(spark, data_dir))
        .groupBy(F.floor(2 * F.col("prediction")).cast("int").alias("band_no"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("stars").alias("mean_stars"),
            rmse(F.col("error")).alias("rmse"),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the absolute error for each true star level."""
    errors = _compute_baseline_errors(History(spark, data_dir)).selectExpr(
        "int(floor(stars)) AS star_level", "abs(error) AS error"
    )
    estimates = estimate_quantiles(errors, "star_level", "error", ERROR_PERCENTS)
    return estimates.withColumnRenamed("n_values", "n_pairs")
