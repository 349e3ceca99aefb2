"""Jobs that merge an incoming file into a stored table.

The table is stored under ``output_dir`` and initialized from the historical data on the first run.
Merges are idempotent. Ratings must never be double counted, so a ratings file is identified by a
digest of its accepted rows, regardless of file name. A profile can revert to earlier values, so a
profile file counts as a replay only if its name, timestamp and all its lines match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.features import encode_businesses
from starcast.operators.ordering import latest_per_key
from starcast.operators.totals import (
    merge_totals,
    aggregate_star_totals,
    with_mean_stars,
)
from starcast.plans.history import History
from starcast.sources.inputs import BUSINESSES_JSON, RATINGS_CSV, USERS_JSON
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import BUSINESS, USER
from starcast.sources.storage import content_digest, resolve_output_dir, materialize


def _upsert(
    table: KeyedTable, batch_id: str, incoming_df: DataFrame, when_matched: Column
) -> DataFrame:
    """Upsert the incoming rows and return the resulting table with a ``change_kind`` per key.

    ``when_matched`` computes ``change_kind`` for matched keys from the ``old`` and ``new`` structs.
    Replaying a batch that is no longer the latest returns every current row as 'kept'.
    """
    table.merge(batch_id, incoming_df)
    if not table.is_latest(batch_id):
        return table.read().withColumn("change_kind", F.lit("kept"))
    value_struct = F.struct(
        *(name for name in incoming_df.columns if name not in table.key)
    )
    old_df = table.read(before=batch_id).select(*table.key, value_struct.alias("old"))
    new_df = incoming_df.select(*table.key, value_struct.alias("new"))
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise(when_matched)
    )
    joined_df = old_df.join(new_df, list(table.key), "full").withColumn(
        "winner", F.coalesce("new", "old")
    )
    return joined_df.select(*table.key, "winner.*", change_kind.alias("change_kind"))


def upsert_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert a user file into the stored profiles, fully replacing matched records.

    Returns every user with a ``change_kind``: 'inserted', 'replaced' or 'kept'.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/user_profiles", [USER.key])
    table.create(
        latest_per_key(History(spark, data_dir).profiles(USER), USER.key).drop(
            "line_no"
        )
    )
    path = source or USERS_JSON.path_in(spark, data_dir)
    records, batch_id = USERS_JSON.receive(spark, path, output_root)
    incoming_df = latest_per_key(records, USER.key).drop("line_no")
    return _upsert(table, batch_id, incoming_df, F.lit("replaced"))


def upsert_business_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert business features from a file and report which businesses need rescoring.

    Rows marked 'inserted' or 'updated' need rescoring. A profile change that affects no feature
    is marked 'unchanged'.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/business_features", [BUSINESS.key])
    table.create(
        encode_businesses(History(spark, data_dir).profiles(BUSINESS)).drop("line_no")
    )
    path = source or BUSINESSES_JSON.path_in(spark, data_dir)
    records, batch_id = BUSINESSES_JSON.receive(spark, path, output_root)
    encoded_df = materialize(encode_businesses(records))
    when_matched = F.when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise(
        "updated"
    )
    return _upsert(table, batch_id, encoded_df.drop("line_no"), when_matched)


def merge_rating_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Add a ratings file to each user's stored rating count and star sum, exactly once.

    Returns every user's totals after the merge; ``n_added`` counts the ratings from this file.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/user_totals", [USER.key])
    table.create(aggregate_star_totals(History(spark, data_dir).ratings, USER.key))
    ratings = RATINGS_CSV.load(
        spark, source or RATINGS_CSV.path_in(spark, data_dir), output_root
    )
    batch_id = content_digest(ratings)
    batch_totals = aggregate_star_totals(ratings, USER.key)
    table.add(batch_id, batch_totals)

    prior_totals = table.read(before=batch_id).withColumn("n_added", F.lit(0))
    return with_mean_stars(
        merge_totals(
            prior_totals,
            batch_totals.withColumn("n_added", F.col("n_ratings")),
            USER.key,
        )
    )
