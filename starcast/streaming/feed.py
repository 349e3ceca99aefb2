"""Streaming jobs for the rating feed. Delivery is at-least-once and can be weeks late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.stars import (
    ERROR_BUCKETS,
    error_bucket,
    has_both_ids,
    is_valid_rating,
)
from starcast.models.baselines import predict_profile_baseline
from starcast.operators.errors import prediction_error
from starcast.operators.totals import (
    explode_by_entity,
    aggregate_star_totals,
    with_mean_stars,
)
from starcast.plans.history import History
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.lines import BAD_VALUE, NO_ID
from starcast.sources.schemas import BUSINESS, ENTITIES, RATING_RECORD
from starcast.sources.storage import (
    resolve_output_dir,
    materialize,
    release,
    write_if_absent,
    write_table,
)
from starcast.sources.tables import stream_table
from starcast.streaming.runner import (
    BatchWriter,
    process_available_batches,
    create_empty_batch,
)

RATING_COLUMNS = ("rating_id", *RATING_RECORD.names)
RATING_DAY_EXPR = "to_date(coalesce(rated_at, received_at)) AS rating_day"
IS_LATE_EXPR = "coalesce(received_at > rated_at + INTERVAL 24 HOURS, false) AS is_late"


def _process_deduplicated_batches(
    feed: DataFrame, table: KeyedTable, write_batch: BatchWriter
) -> None:
    """Run :func:`process_available_batches`, passing each rating to ``write_batch`` only once.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict an id from the state
    store. Seen ids are tracked in a Parquet table instead. Ids increase over time, so each batch
    scans only the recent range. Duplicates within a batch are combined map-side before the shuffle.
    """
    seen_ids = KeyedTable(table.spark, f"{table.path}/seen_ids", ["rating_id"])
    seen_ids.create(create_empty_batch(feed).select("rating_id"))

    def write_new_ratings(batch_df: DataFrame, label: str) -> None:
        min_id, max_id = batch_df.agg(F.min("rating_id"), F.max("rating_id")).first()
        seen_df = seen_ids.read(before=label).where(
            F.col("rating_id").between(min_id, max_id)
        )
        new_df = materialize(
            batch_df.distinct().join(seen_df, "rating_id", "left_anti")
        )
        write_batch(new_df, label)
        seen_ids.append(label, new_df.select("rating_id"))
        release(new_df)

    process_available_batches(feed, table, write_new_ratings)


def _stream_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed").where(is_valid_rating())


def _accumulate_totals(
    feed: DataFrame,
    table: KeyedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add each batch's aggregates to the table without reading it, then return the totals."""
    table.create(aggregate_batch(create_empty_batch(feed)))
    _process_deduplicated_batches(
        feed, table, lambda batch_df, label: table.add(label, aggregate_batch(batch_df))
    )
    return table.read()


def stream_append_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid feed ratings to a table with their event date, and quarantine invalid ones.

    ``rating_day`` is the date of ``rated_at``, falling back to ``received_at``. ``is_late`` flags
    ratings received more than 24 hours after ``rated_at``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ratings = KeyedTable(spark, f"{output_root}/feed_ratings", ["rating_id"])
    quarantine = KeyedTable(
        spark, f"{output_root}/quarantine/rating_feed", ["rating_id"]
    )
    rejection_reason = F.when(has_both_ids(), BAD_VALUE).otherwise(NO_ID)

    def select_valid_ratings(batch_df: DataFrame) -> DataFrame:
        return batch_df.where(is_valid_rating()).selectExpr(
            *RATING_COLUMNS, RATING_DAY_EXPR, IS_LATE_EXPR
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        rejected_df = batch_df.where(~is_valid_rating().eqNullSafe(True))
        quarantine.append(label, rejected_df.withColumn("reason", rejection_reason))
        ratings.append(label, select_valid_ratings(batch_df))

    feed = stream_table(spark, data_dir, "rating_feed")
    ratings.create(select_valid_ratings(create_empty_batch(feed)))
    _process_deduplicated_batches(feed, ratings, write_batch)
    return ratings.read()


def stream_business_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each business's rating count, star sum and mean.

    Totals are initialized from historical ratings. ``n_streamed`` counts only feed ratings.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/business_totals",
        [BUSINESS.key],
    )
    initial_totals = aggregate_star_totals(
        History(spark, data_dir).ratings, BUSINESS.key
    )
    table.create(initial_totals.selectExpr("*", "0L AS n_streamed"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_star_totals(batch_df, BUSINESS.key).selectExpr(
            "*", "n_ratings AS n_streamed"
        )

    return with_mean_stars(
        _accumulate_totals(
            _stream_valid_ratings(spark, data_dir), table, aggregate_batch
        )
    )


def stream_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform incoming ratings into training rows with scaled features.

    Scaling ranges are persisted on the first run and reused, so all rows are scaled consistently.
    """
    history = History(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/training_rows", ["rating_id"])
    ranges = write_if_absent(
        history.ranges_of(history.ratings), f"{output_root}/training_rows_ranges"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.append(label, history.matrix(batch_df, ranges))

    feed = _stream_valid_ratings(spark, data_dir).select(*RATING_COLUMNS)
    table.create(history.matrix(create_empty_batch(feed), ranges))
    _process_deduplicated_batches(feed, table, write_batch)
    return table.read()


def stream_daily_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the profile baseline's daily RMSE and error bucket counts, including late ratings.

    The table stores additive aggregates, so a late rating simply updates the row for its date.
    """
    history = History(spark, data_dir)
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_error", ["rating_day"]
    )
    profile_averages = [
        materialize(history.stated_stars(entity)) for entity in ENTITIES
    ]
    error = prediction_error()
    bucket_conditions = {
        f"n_error_{bucket}": error_bucket(error) == bucket for bucket in ERROR_BUCKETS
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        by_day = predict_profile_baseline(batch_df, *profile_averages).groupBy(
            F.expr(RATING_DAY_EXPR)
        )
        return by_day.agg(
            F.count("*").alias("n_ratings"),
            F.sum(error * error).alias("squared_error"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in bucket_conditions.items()
            ),
        )

    daily_totals = _accumulate_totals(
        _stream_valid_ratings(spark, data_dir), table, aggregate_batch
    )
    return daily_totals.selectExpr(
        "rating_day",
        "n_ratings",
        "sqrt(squared_error / n_ratings) AS rmse",
        *bucket_conditions,
    )


def stream_new_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find users and businesses with no historical ratings, and flag whether each has a profile.

    Each row includes the entity's rating count and earliest rating date in the feed. Every batch
    adds its ids to ``entity_sightings``. The anti-join against historical ratings happens once per
    run rather than once per batch, and the result is written to ``new_entities``.
    """
    history = History(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    entity_key = ["kind", "entity_id"]
    table = KeyedTable(
        spark, f"{output_root}/entity_sightings", [*entity_key, "rating_day"]
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return explode_by_entity(batch_df, RATING_DAY_EXPR).groupBy(*table.key).count()

    new_entities = (
        _accumulate_totals(
            _stream_valid_ratings(spark, data_dir), table, aggregate_batch
        )
        .groupBy(*entity_key)
        .agg(F.min("rating_day").alias("first_day"), F.sum("count").alias("n_ratings"))
        .join(explode_by_entity(history.ratings).distinct(), entity_key, "left_anti")
        .join(
            history.profiled_ids().distinct().withColumn("has_profile", F.lit(True)),
            entity_key,
            "left",
        )
        .fillna(False, "has_profile")
    )
    return write_table(new_entities, f"{output_root}/new_entities")
