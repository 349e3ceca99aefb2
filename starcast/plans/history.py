"""Base views over the historical tables in a data directory, shared by most jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.encoders import finite
from starcast.functions.stars import has_both_ids, is_valid_rating
from starcast.models.baselines import predict_profile_baseline
from starcast.operators.features import encode_businesses, encode_users
from starcast.operators.joins import fits_broadcast
from starcast.operators.matrix import MatrixParts, to_joined_matrix
from starcast.operators.ordering import latest_per_key
from starcast.operators.scaling import count_rows_per_id, fit_ranges
from starcast.sources.schemas import BUSINESS, ENTITIES, USER, Entity
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table


@dataclass
class History:
    """Views of ratings, holdout pairs and profiles. Derived tables are cached per instance."""

    spark: SparkSession
    data_dir: str

    @property
    def ratings(self) -> DataFrame:
        """Ratings with both IDs and stars from 1 to 5, including duplicates."""
        return read_table(self.spark, self.data_dir, "ratings").where(is_valid_rating())

    @property
    def pairs(self) -> DataFrame:
        """Holdout pairs with both IDs. ``stars`` is dropped to prevent label leakage."""
        pairs = read_table(self.spark, self.data_dir, "holdout_pairs")
        return pairs.where(has_both_ids()).drop("stars")

    @property
    def judged_pairs(self) -> DataFrame:
        """Holdout pairs with a valid ground-truth rating."""
        return read_table(self.spark, self.data_dir, "holdout_pairs").where(
            is_valid_rating()
        )

    def profiles(self, entity: Entity) -> DataFrame:
        """Return all profile records for an entity type, including superseded versions."""
        return read_table(self.spark, self.data_dir, entity.profile_table)

    def current_profiles(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the given columns from the latest profile record for each ID."""
        records = self.profiles(entity).select("line_no", entity.key, *columns)
        return latest_per_key(records, entity.key).drop("line_no")

    def stated_stars(self, entity: Entity) -> DataFrame:
        """Return the average rating from each ID's latest profile, or null if it is not finite."""
        latest_profiles = self.current_profiles(entity, entity.stated_stars)
        return latest_profiles.select(
            entity.key, finite(entity.stated_stars).alias("stated_stars")
        )

    def profiled_ids(self) -> DataFrame:
        """Return ``(kind, entity_id)`` for each profile record with an ID, keeping duplicates."""
        users, businesses = (
            self.profiles(entity).select(F.lit(entity.kind), entity.key)
            for entity in ENTITIES
        )
        return users.union(businesses).toDF("kind", "entity_id").dropna()

    def needed_ids(self, entity: Entity) -> DataFrame:
        """Return the distinct IDs of an entity type referenced by a rating or holdout pair."""
        return (
            self.ratings.select(entity.key)
            .union(self.pairs.select(entity.key))
            .distinct()
        )

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add a baseline prediction that blends the user and business profile averages."""
        return predict_profile_baseline(
            pairs, self.stated_stars(USER), self.stated_stars(BUSINESS)
        )

    @cached_property
    def users(self) -> DataFrame:
        """The encoded user features."""
        return materialize(encode_users(self.profiles(USER)))

    @cached_property
    def businesses(self) -> DataFrame:
        """The encoded business features."""
        return materialize(encode_businesses(self.profiles(BUSINESS)))

    def ranges_of(self, df: DataFrame) -> DataFrame:
        """Fit feature ranges on the given ratings or pairs."""
        return fit_ranges(df, self.users, self.businesses)

    @cached_property
    def rating_counts(self) -> dict[str, DataFrame] | None:
        """Rating counts per user and per business, or None if a rescan is cheaper."""
        if fits_broadcast(self.ratings):
            return None
        return {
            key: materialize(df) for key, df in count_rows_per_id(self.ratings).items()
        }

    @cached_property
    def training_ranges(self) -> DataFrame:
        """The feature ranges fitted on the ratings."""
        feature_tables = self.users, self.businesses
        return materialize(
            fit_ranges(self.ratings, *feature_tables, self.rating_counts)
        )

    @property
    def training_parts(self) -> MatrixParts:
        """The join inputs for :attr:`training_matrix`."""
        return replace(self.parts(self.ratings), counts=self.rating_counts)

    def parts(self, df: DataFrame, ranges: DataFrame | None = None) -> MatrixParts:
        """Return the join inputs for :meth:`matrix`."""
        ranges = self.training_ranges if ranges is None else ranges
        return MatrixParts(df, self.users, self.businesses, ranges)

    def matrix(self, df: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
        """Join the 38 features onto ratings or pairs, scaled by the training ranges by default.

        The label, if present, is the last column.
        """
        return to_joined_matrix(self.parts(df, ranges))

    @cached_property
    def training_matrix(self) -> DataFrame:
        """The scaled features and ``stars`` label for every rating."""
        return materialize(self.matrix(self.ratings))
