"""Incremental user feature updates from a stream of raw profile lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.features import encode_users
from starcast.plans.history import History
from starcast.sources.inputs import USERS_JSON
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import USER
from starcast.sources.storage import resolve_output_dir, release
from starcast.sources.tables import stream_table
from starcast.streaming.runner import process_available_batches


def _encode_user_profiles(profiles: DataFrame) -> DataFrame:
    return encode_users(profiles).withColumnRenamed("line_no", "source_line_no")


def stream_user_feature_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert features from incoming JSON profile lines into the user feature table.

    Rows are versioned by ``source_line_no``, so stale updates that arrive out of order are ignored.
    Historical rows have a null version and are overwritten by any update.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/user_features", [USER.key])
    quarantine = KeyedTable(spark, f"{output_root}/quarantine/user_stream", ["line_no"])
    initial_features = _encode_user_profiles(History(spark, data_dir).profiles(USER))
    table.create(
        initial_features.withColumn("source_line_no", F.lit(None).cast("bigint"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        validated = USERS_JSON.check(batch_df)
        quarantine.append(label, validated.rejected)
        table.merge(
            label, _encode_user_profiles(validated.accepted), version="source_line_no"
        )
        release(validated.rows)

    process_available_batches(
        stream_table(spark, data_dir, "user_lines"), table, write_batch
    )
    return table.read()
