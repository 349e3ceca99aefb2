"""A training-free baseline predictor that the other models are compared against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.stars import NEUTRAL_STARS, blend_scores, clamp
from starcast.operators.joins import join_lookups


def predict_profile_baseline(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add ``user_score``, ``business_score`` and their clamped mean, ``prediction``.

    ``users`` and ``businesses`` provide ``stated_stars`` for each id. If one score is null, the
    other is used. If both are null, the prediction falls back to the midpoint of the rating scale.
    """
    score_lookups = {
        "user_id": users.selectExpr("user_id", "stated_stars AS user_score"),
        "business_id": businesses.selectExpr(
            "business_id", "stated_stars AS business_score"
        ),
    }
    user_score = F.col("user_score")
    business_score = F.col("business_score")
    prediction = clamp(
        F.coalesce(
            blend_scores(user_score, business_score),
            user_score,
            business_score,
            F.lit(NEUTRAL_STARS),
        )
    )
    return join_lookups(pairs, score_lookups).select(
        *pairs.columns, user_score, business_score, prediction.alias("prediction")
    )
