"""Statistics on how a user's friends rated a business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import parse_list_items
from starcast.operators.joins import join_lookups, tiled_join
from starcast.operators.totals import average_stars_per_pair
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.storage import materialize

# Sentinel value that profiles use for an empty list.
EMPTY_LIST_MARKER = "None"


def explode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Explode each user's comma-separated ``friends`` into ``(user_id, friend_id)`` rows."""
    friend_id = F.col("friend_id")
    exploded_friends = F.explode(parse_list_items(F.col("friends"))).alias("friend_id")
    return friend_lists.select("user_id", exploded_friends).where(
        (friend_id != EMPTY_LIST_MARKER) & (friend_id != F.col("user_id"))
    )


def add_friend_rating_stats(
    pairs: DataFrame, friend_lists: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add ``n_friends``, ``n_friend_raters`` and ``friend_stars`` to every pair.

    Each friend who rated the business counts once, with their mean rating for it. Each pair is
    expanded over the shorter of two lists, the user's friends or the business's raters, and only
    probes the other. This avoids a join explosion for highly connected users or popular businesses.
    """
    query_users = pairs.select("user_id").distinct()
    friends = materialize(
        explode_friend_lists(friend_lists.join(query_users, "user_id", "left_semi"))
    )
    raters = average_stars_per_pair(ratings).withColumnRenamed("user_id", "friend_id")
    friend_counts = friends.groupBy("user_id").agg(F.count("*").alias("n_friends"))
    rater_counts = raters.groupBy("business_id").agg(F.count("*").alias("n_raters"))
    query_pairs = materialize(
        join_lookups(
            pairs, {"user_id": friend_counts, "business_id": rater_counts}, "inner"
        )
        .selectExpr(*PAIR_KEY, "n_friends <= n_raters AS has_fewer_friends")
        .distinct()
    )
    friend_candidates = tiled_join(
        query_pairs.where("has_fewer_friends"), friends, "user_id"
    )
    rater_candidates = tiled_join(
        query_pairs.where("NOT has_fewer_friends"), raters, "business_id"
    )
    friend_stats = materialize(
        friend_candidates.join(raters, ["business_id", "friend_id"])
        .unionByName(rater_candidates.join(friends, ["user_id", "friend_id"]))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_friend_raters"), F.avg("stars").alias("friend_stars")
        )
    )
    enriched_pairs = join_lookups(
        pairs, {"user_id": friend_counts, PAIR_KEY: friend_stats}
    )
    return enriched_pairs.fillna(0, ["n_friends", "n_friend_raters"])
