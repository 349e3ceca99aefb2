"""Rating summary reports and candidate features derived from ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.text import parse_list_items
from starcast.operators.friends import add_friend_rating_stats
from starcast.operators.joins import join_lookups, expand_per_key
from starcast.operators.totals import (
    add_leave_pair_out_means,
    explode_by_entity,
    aggregate_star_totals,
    with_mean_stars,
)
from starcast.plans.history import History
from starcast.sources.schemas import BUSINESS, ENTITIES, PAIR_KEY, USER, Entity
from starcast.sources.storage import materialize

# 2^14 HyperLogLog registers give distinct count estimates a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, star sum and mean for every user and every business."""
    ratings = explode_by_entity(History(spark, data_dir).ratings, "stars")
    return with_mean_stars(aggregate_star_totals(ratings, "kind", "entity_id"))


def profile_average_gap(
    spark: SparkSession, data_dir: str, min_ratings: int = 5, min_gap: float = 0.5
) -> DataFrame:
    """Find profiles whose stated average rating differs from their observed mean rating.

    The stated average is the strongest feature. ``gap`` is the observed mean minus the stated one.
    IDs with fewer than ``min_ratings`` ratings or an absolute gap below ``min_gap`` are excluded.
    """
    history = History(spark, data_dir)

    def compute_gaps(entity: Entity) -> DataFrame:
        observed_df = with_mean_stars(
            aggregate_star_totals(history.ratings, entity.key)
        )
        return observed_df.join(history.stated_stars(entity), entity.key).selectExpr(
            f"'{entity.kind}' AS kind",
            f"{entity.key} AS entity_id",
            "n_ratings",
            "stated_stars",
            "mean_stars AS observed_stars",
            "mean_stars - stated_stars AS gap",
        )

    # Round to nine decimals so floating-point error cannot drop a gap exactly at the threshold.
    meets_min_gap = F.round(F.abs("gap"), 9) >= min_gap
    gaps = reduce(DataFrame.unionByName, map(compute_gaps, ENTITIES))
    return gaps.where((F.col("n_ratings") >= min_ratings) & meets_min_gap)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and business mean ratings to each rating, excluding its own user-business pair.

    ``user_n`` and ``business_n`` count the ratings in each mean; a mean is null if its count is 0.
    """
    return add_leave_pair_out_means(History(spark, data_dir).ratings)


def friend_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ratings that the user's friends gave the business, for every pair.

    Friendships are directed and come from the user's latest profile. ``friend_stars`` is null if
    none of the ``n_friends`` has rated the business.
    """
    history = History(spark, data_dir)
    friend_lists = history.current_profiles(USER, "friends")
    return add_friend_rating_stats(history.pairs, friend_lists, history.ratings)


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per business category, a breakdown the single category code cannot give.

    A rating counts toward every category of its business. Unrated businesses are included.
    """
    history = History(spark, data_dir)
    businesses = history.current_profiles(BUSINESS, "categories")
    categories_df = materialize(
        businesses.withColumn("categories", parse_list_items(F.col("categories")))
    )
    category = F.explode("categories").alias("category")
    business_counts = (
        categories_df.select(category)
        .groupBy("category")
        .agg(F.count("*").alias("n_businesses"))
    )

    def aggregate_by_category_and_user(ratings: DataFrame) -> DataFrame:
        return aggregate_star_totals(
            ratings.select(category, USER.key, "stars"), "category", USER.key
        )

    joined_df = join_lookups(history.ratings, {BUSINESS.key: categories_df}, "inner")
    joined_df = joined_df.select("categories", USER.key, "stars")
    rating_stats = (
        expand_per_key(
            joined_df, USER.key, aggregate_by_category_and_user, like=history.ratings
        )
        .groupBy("category")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_raters"),
            F.expr("sum(star_sum) / sum(n_ratings)").alias("mean_stars"),
        )
    )
    return business_counts.join(rating_stats, "category", "left").fillna(
        0, ["n_ratings", "n_raters"]
    )


def _estimate_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)
    )


def approx_distinct_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, businesses and rated pairs per state ('' if unknown).

    The rating count is exact. The estimates use HyperLogLog sketches to avoid shuffling IDs.
    """
    history = History(spark, data_dir)
    return (
        join_lookups(
            history.ratings, {BUSINESS.key: history.current_profiles(BUSINESS, "state")}
        )
        .fillna("", "state")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_ratings"),
            _estimate_distinct(USER.key).alias("approx_users"),
            _estimate_distinct(BUSINESS.key).alias("approx_businesses"),
            _estimate_distinct(*PAIR_KEY).alias("approx_pairs"),
        )
    )
