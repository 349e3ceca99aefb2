"""Column expressions for 1-5 star ratings: validation, blending, clamping and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0
NEUTRAL_STARS = 3.0

# Absolute errors are bucketed into [0, 1), [1, 2), [2, 3), [3, 4) and 4 or more.
ERROR_BUCKETS = range(5)


def is_in_star_range(stars: Column) -> Column:
    """Check that a value is between 1 and 5 inclusive; false for NaN, null for null."""
    return stars.between(MIN_STARS, MAX_STARS)


def has_both_ids() -> Column:
    """Check that both ``user_id`` and ``business_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that a row has both ids and that ``stars`` is in range."""
    return has_both_ids() & is_in_star_range(F.col("stars"))


def clamp(score: Column) -> Column:
    """Clamp a score to [1, 5] without rounding. Null and NaN pass through unchanged."""
    return (
        F.when(score < MIN_STARS, MIN_STARS)
        .when((score > MAX_STARS) & ~F.isnan(score), MAX_STARS)
        .otherwise(score)
    )


def blend_scores(
    first: Column, second: Column, first_weight: Column | float = 0.5
) -> Column:
    """Return the weighted average of two scores, weighted equally by default."""
    return first * first_weight + second * (1 - first_weight)


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error; null for empty input."""
    return F.sqrt(F.avg(error * error))


def error_bucket(error: Column) -> Column:
    """Return the bucket of the absolute error, from 0 to 4; null for a null error."""
    abs_error = F.abs(error)
    max_bucket = ERROR_BUCKETS[-1]
    return (
        F.when(abs_error >= max_bucket, max_bucket)
        .otherwise(F.floor(abs_error))
        .cast("int")
    )
