"""Streaming inference for user-business pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.stars import has_both_ids
from starcast.models.ensemble import load_ensemble, load_ranges
from starcast.plans.history import History
from starcast.plans.predictors import saved_models
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.storage import resolve_output_dir
from starcast.sources.tables import stream_table
from starcast.streaming.runner import process_available_batches, create_empty_batch


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a stream of pairs with the saved models, producing the same results as batch scoring.

    Features are scaled by the saved training ranges, so a prediction never depends on its batch.
    """
    history = History(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    model_dir = saved_models(history, output_root, model_dir)
    ensemble = load_ensemble(spark, model_dir)
    ranges = load_ranges(spark, model_dir)

    def predict(batch_df: DataFrame) -> DataFrame:
        return ensemble.predict(history.matrix(batch_df, ranges)).drop(
            "score_a", "score_b"
        )

    pairs = (
        stream_table(spark, data_dir, "holdout_pairs")
        .where(has_both_ids())
        .drop("stars")
    )
    table = KeyedTable(spark, f"{output_root}/scored_pairs", ["line_no"])
    table.create(predict(create_empty_batch(pairs)))
    process_available_batches(
        pairs, table, lambda batch_df, label: table.append(label, predict(batch_df))
    )
    return table.read()
