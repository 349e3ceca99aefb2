"""Rating counts and star sums. Both are additive, so they can be merged and subtracted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.stars import NEUTRAL_STARS
from starcast.operators.joins import join_lookups
from starcast.sources.schemas import ENTITIES, PAIR_KEY
from starcast.sources.storage import materialize


def explode_by_entity(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into two ``(kind, entity_id)`` rows, for its user and its business."""
    stack_args = ", ".join(f"'{entity.kind}', {entity.key}" for entity in ENTITIES)
    return df.selectExpr(
        f"stack({len(ENTITIES)}, {stack_args}) AS (kind, entity_id)", *columns
    )


def aggregate_star_totals(ratings: DataFrame, *key: str) -> DataFrame:
    """Return ``n_ratings`` and ``star_sum`` per key."""
    return ratings.groupBy(*key).agg(
        F.count("*").alias("n_ratings"), F.sum("stars").alias("star_sum")
    )


def merge_totals(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Merge two tables of totals by key, summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in left.columns if name not in key]
    return left.unionByName(right).groupBy(*key).agg(*sums)


def with_mean_stars(totals: DataFrame) -> DataFrame:
    """Insert ``mean_stars`` after ``star_sum``."""
    columns = list(totals.columns)
    columns.insert(columns.index("star_sum") + 1, "star_sum / n_ratings AS mean_stars")
    return totals.selectExpr(*columns)


def compute_global_mean(ratings: DataFrame) -> float:
    """Return the mean star rating, or the midpoint of the scale if there are no ratings."""
    return ratings.agg(F.coalesce(F.avg("stars"), F.lit(NEUTRAL_STARS))).first()[0]


def average_stars_per_pair(ratings: DataFrame) -> DataFrame:
    """Compute and materialize the mean star rating of each user-business pair."""
    return materialize(ratings.groupBy(*PAIR_KEY).agg(F.avg("stars").alias("stars")))


def add_leave_pair_out_means(ratings: DataFrame) -> DataFrame:
    """Add ``user_n``, ``user_mean``, ``business_n`` and ``business_mean`` to every rating.

    These aggregates exclude all ratings of the same user-business pair to prevent label leakage.
    """
    # Only repeated pairs need a lookup. Most pairs occur once and exclude just the current rating.
    totals = {
        PAIR_KEY: materialize(
            aggregate_star_totals(ratings, *PAIR_KEY).where("n_ratings > 1")
        )
    }
    feature_exprs = []
    for entity in ENTITIES:
        kind, key = entity.kind, entity.key
        totals[key] = aggregate_star_totals(ratings, key).toDF(
            key, f"{kind}_count", f"{kind}_sum"
        )
        count_expr = f"{kind}_count - coalesce(n_ratings, 1)"
        sum_expr = f"{kind}_sum - coalesce(star_sum, stars)"
        feature_exprs += [
            f"{count_expr} AS {kind}_n",
            f"try_divide({sum_expr}, {count_expr}) AS {kind}_mean",
        ]
    return join_lookups(ratings, totals).selectExpr(*ratings.columns, *feature_exprs)
