"""Helpers for writing a stream to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starcast.sources.keyed_table import KeyedTable

BatchWriter = Callable[[DataFrame, str], None]


def process_available_batches(
    stream: DataFrame, table: KeyedTable, write_batch: BatchWriter
) -> None:
    """Pass each available micro-batch to ``write_batch`` with a label that identifies the write.

    The label is an idempotency key: on restart, Spark replays the uncommitted batch with the same
    rows and label, and the table applies each label only once. The checkpoint is stored in the
    table's directory because batch ids are only meaningful relative to that checkpoint.
    """
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"stream-{batch_id}")
        )
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, for initializing tables."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)
