"""Jobs that build features and model-ready matrices from the historical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.encoders import WEEKDAYS, WEEKEND, listed_days
from starcast.operators.features import (
    FEATURES,
    encode_businesses,
    encode_users,
    enrich,
)
from starcast.operators.ordering import latest_per_key
from starcast.operators.scaling import (
    VECTOR_COLUMN,
    assemble_features,
    disassemble_features,
)
from starcast.plans.history import History
from starcast.sources.schemas import BUSINESS, PAIR_KEY, USER, Entity
from starcast.sources.storage import resolve_output_dir, write_table


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's latest profile as 19 unscaled features.

    Counts and the average rating pass through, with NaN and infinities set to null. The friend
    list, elite years and sign-up date are encoded as sums; see :mod:`starcast.functions.encoders`.
    """
    return encode_users(History(spark, data_dir).profiles(USER)).drop("line_no")


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business's latest profile, including attributes and hours, as 19 features.

    Strings are encoded as code-point sums and maps as key counts. An attribute is -1 if absent
    and null if its value is invalid.
    """
    return encode_businesses(History(spark, data_dir).profiles(BUSINESS)).drop(
        "line_no"
    )


def opening_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekdays and weekend days in each business's hours, or -1 if hours is null."""
    counts = (
        History(spark, data_dir)
        .profiles(BUSINESS)
        .select(
            "line_no",
            BUSINESS.key,
            listed_days("hours", WEEKDAYS).cast("int").alias("weekday_days"),
            listed_days("hours", WEEKEND).cast("int").alias("weekend_days"),
        )
    )
    return latest_per_key(counts, BUSINESS.key).drop("line_no")


def entity_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature table of only the users and businesses referenced in training or scoring.

    Every referenced ID has a row, so lookups always match. Features are null for IDs without a
    profile, and the other entity type's feature columns are always null.
    """
    history = History(spark, data_dir)

    def build_entity_features(entity: Entity, features: DataFrame) -> DataFrame:
        joined_df = history.needed_ids(entity).join(
            features.drop("line_no"), entity.key, "left"
        )
        tagged_df = joined_df.select(F.lit(entity.kind).alias("kind"), "*")
        return tagged_df.withColumnRenamed(entity.key, "entity_id")

    users = build_entity_features(USER, encode_users(history.profiles(USER)))
    businesses = build_entity_features(
        BUSINESS, encode_businesses(history.profiles(BUSINESS))
    )
    features_df = users.unionByName(businesses, allowMissingColumns=True)
    return write_table(
        features_df, f"{resolve_output_dir(spark, output_dir)}/entity_features"
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unscaled user and business features onto every valid rating.

    Duplicate ratings are kept. Ratings without a matching profile are kept with null features.
    """
    history = History(spark, data_dir)
    enriched_df = enrich(history.ratings, history.users, history.businesses)
    return enriched_df.select("line_no", *PAIR_KEY, *FEATURES, "stars")


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unscaled features onto every scoring pair and flag missing profiles."""
    history = History(spark, data_dir)
    return enrich(history.pairs, history.users, history.businesses)


def _write_training_ranges(history: History, output_dir: str | None) -> DataFrame:
    ranges = history.ranges_of(history.ratings).drop("mean_value")
    return write_table(
        ranges, f"{resolve_output_dir(history.spark, output_dir)}/feature_ranges"
    )


def feature_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the ratings and write each feature's min, max and missing count."""
    return _write_training_ranges(History(spark, data_dir), output_dir)


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings with their features scaled to [0, 1] and missing values filled with -1.

    The table stores the 38 features in one MLlib vector column; the returned DataFrame has one
    column per feature.
    """
    history = History(spark, data_dir)
    matrix = assemble_features(history.matrix(history.ratings))
    vector_df = matrix.select("line_no", *PAIR_KEY, VECTOR_COLUMN, "stars")
    return disassemble_features(
        write_table(
            vector_df, f"{resolve_output_dir(spark, output_dir)}/training_matrix"
        )
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the pairs by their own feature ranges, so no training data is required."""
    history = History(spark, data_dir)
    return history.matrix(history.pairs, history.ranges_of(history.pairs))


def scoring_matrix_train_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the pairs by the stored training ranges, so scaling is independent of the batch.

    Values are not clipped, so they may fall outside [0, 1]. Missing values are filled with -1.
    """
    history = History(spark, data_dir)
    return history.matrix(history.pairs, _write_training_ranges(history, output_dir))
