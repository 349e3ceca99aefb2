"""Popularity baseline for personalized recommendations: recommend the most rated businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import join_lookups
from starcast.operators.ordering import add_row_numbers, top_k_per_group
from starcast.sources.storage import materialize


def recommend_popular_unrated(
    users: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, rank_no, business_id)`` for each user's top ``k`` unrated businesses.

    ``rated_pairs`` must be deduplicated. Businesses are ranked by descending rater count, then by
    ascending id. A user's top ``k`` unrated businesses are either in the overall top ``k`` or at
    most ``k`` ranks after one they have rated, which avoids a cross join with the full ranking.
    """
    rater_counts = rated_pairs.groupBy("business_id").count()
    ranking = add_row_numbers(
        rater_counts, F.desc("count"), "business_id", name="place"
    ).drop("count")
    user_counts = (
        rated_pairs.groupBy("user_id").count().join(users, "user_id", "left_semi")
    )
    rated_ranks = materialize(
        join_lookups(
            rated_pairs, {"business_id": ranking, "user_id": user_counts}, "inner"
        )
        .where(F.col("place") <= F.col("count") + k)
        .select("user_id", "place")
    )
    unrated_ranks = (
        rated_ranks.union(users.select("user_id", F.lit(0)))
        .withColumn("place", F.expr(f"explode(sequence(place + 1, place + {k}))"))
        .distinct()
        .join(rated_ranks, rated_ranks.columns, "left_anti")
    )
    top_ranks = materialize(top_k_per_group(unrated_ranks, ["user_id"], ["place"], k))
    return join_lookups(top_ranks, {"place": ranking}, "inner").select(
        "user_id", "rank_no", "business_id"
    )
