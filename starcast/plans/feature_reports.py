"""Feature reports: distributions, drift, correlations, encoding collisions and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.encoders import text_code
from starcast.operators.features import FEATURES, enrich
from starcast.operators.scaling import build_feature_list, compute_weighted_values
from starcast.operators.statistics import (
    label_correlations,
    pairwise_correlations,
    estimate_weighted_quantiles,
)
from starcast.operators.totals import aggregate_star_totals
from starcast.plans.history import History
from starcast.sources.schemas import BUSINESS

PLACE_FIELDS = ("neighborhood", "city", "state", "address")
FEATURE_PERCENTS = [1, 25, 50, 75, 99]


def _summarise_split_ranges(ranges: DataFrame, split: str) -> DataFrame:
    return ranges.selectExpr(
        "feature",
        *(
            f"{statistic}_value AS {split}_{statistic}"
            for statistic in ("min", "max", "mean")
        ),
        f"try_divide(n_missing, n_present + n_missing) AS {split}_missing",
    )


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between ratings and pairs; count pairs outside the training range.

    Reports the minimum, maximum, mean and null rate of each split. Where they differ, scaling the
    scoring pairs independently would distort the predictions.
    """
    history = History(spark, data_dir)
    # One row per feature, so it is small enough to broadcast.
    train_stats = F.broadcast(_summarise_split_ranges(history.training_ranges, "train"))
    out_of_range = (
        compute_weighted_values(history.pairs, history.users, history.businesses)
        .join(train_stats, "feature")
        .where("value < train_min OR value > train_max")
        .groupBy("feature")
        .agg(F.sum("weight").alias("n_outside"))
    )
    score_stats = _summarise_split_ranges(history.ranges_of(history.pairs), "score")
    return (
        train_stats.join(score_stats, "feature")
        .join(out_of_range, "feature", "left")
        .fillna(0, "n_outside")
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the stars, over the ratings where the feature is non-null.

    The correlation is null where the feature or the stars are constant on those ``n_rows``.
    """
    history = History(spark, data_dir)
    agg_exprs = {
        "star_sum": F.sum("stars"),
        "square_sum": F.expr("sum(stars * stars)"),
        "min_stars": F.min("stars"),
        "max_stars": F.max("stars"),
    }
    values = compute_weighted_values(
        history.ratings, history.users, history.businesses, agg_exprs
    )
    features = build_feature_list(spark).select("feature")
    return features.join(label_correlations(values), "feature", "left").fillna(
        0, "n_rows"
    )


def feature_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over the ratings to identify redundant features.

    Returns one row for each of the 703 pairs, over the ``n_rows`` ratings where both are non-null.
    """
    history = History(spark, data_dir)
    enriched = enrich(history.ratings, history.users, history.businesses)
    column_mapping = {"column_1": "feature_1", "column_2": "feature_2"}
    return pairwise_correlations(enriched, FEATURES).withColumnsRenamed(column_mapping)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature percentiles to reveal long tails that push scaled values towards zero.

    Every estimate is an observed value, with a rank error of at most 0.05% of the rating count.
    """
    history = History(spark, data_dir)
    values = compute_weighted_values(history.ratings, history.users, history.businesses)
    percentile_grid = build_feature_list(spark).select(
        "feature", F.explode(F.lit(FEATURE_PERCENTS)).alias("pct")
    )
    estimates = estimate_weighted_quantiles(values, "feature", FEATURE_PERCENTS)
    return percentile_grid.join(estimates, ["feature", "pct"], "left").fillna(
        0, "n_values"
    )


def text_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct location strings that encode to the same code and look identical to a model.

    Returns one row per field and colliding code, with the first and last string in sort order.
    """
    businesses = History(spark, data_dir).current_profiles(BUSINESS, *PLACE_FIELDS)
    texts = businesses.unpivot([], list(PLACE_FIELDS), "field_name", "text").dropna()
    return (
        texts.groupBy("field_name", "text")
        .count()
        .groupBy("field_name", text_code("text").cast("bigint").alias("code"))
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("count").alias("n_businesses"),
            F.min("text").alias("first_text"),
            F.max("text").alias("last_text"),
        )
        .where("n_texts > 1")
    )


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and mean stars for each business attribute as a candidate boolean feature.

    Returns one row per attribute key. Every business counts as true, false, other or absent, and
    the two means cover all ratings of the true and false businesses respectively.
    """
    history = History(spark, data_dir)
    businesses = history.current_profiles(BUSINESS, "attributes")
    n_businesses = businesses.agg(F.count("*")).scalar()

    def mean_stars_expr(value: str) -> str:
        filter_clause = f"FILTER (WHERE value = '{value}')"
        return f"sum(star_sum) {filter_clause} / sum(n_ratings) {filter_clause}"

    return (
        businesses.join(
            aggregate_star_totals(history.ratings, BUSINESS.key), BUSINESS.key, "left"
        )
        .select(
            F.explode("attributes").alias("attribute_name", "value"),
            "n_ratings",
            "star_sum",
        )
        .groupBy("attribute_name")
        .agg(
            F.expr("count_if(value = 'True')").alias("n_true"),
            F.expr("count_if(value = 'False')").alias("n_false"),
            F.expr("count(*) - count_if(value IN ('True', 'False'))").alias("n_other"),
            F.count("*").alias("n_present"),
            F.expr(mean_stars_expr("True")).alias("mean_stars_true"),
            F.expr(mean_stars_expr("False")).alias("mean_stars_false"),
        )
        .withColumn("n_present", n_businesses - F.col("n_present"))
        .withColumnRenamed("n_present", "n_absent")
    )
