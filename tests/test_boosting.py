"""Tests for the residual checkpoint interval and the concurrency of boosting fits."""

from __future__ import annotations

import threading

import pytest

from starcast.models import boosting
from starcast.models.boosting import BoostingConfig, score, training_rows


def test_deeper_trees_are_checkpointed_more_often():
    configs = [
        BoostingConfig(trees=1, depth=depth, learning_rate=0.1)
        for depth in (0, 5, 8, 10, 30)
    ]
    assert [config.checkpoint_interval for config in configs] == [10, 10, 4, 2, 1]


def test_checkpoints_do_not_change_the_model(spark, monkeypatch):
    columns = (
        "id AS line_no",
        "sin(id) AS x",
        "cos(7 * id) AS y",
        "double(1 + id % 5) AS stars",
    )
    train_df = training_rows(spark.range(500).selectExpr(*columns))
    features = ("x", "y")

    def fit_and_score(interval):
        monkeypatch.setattr(boosting, "MAX_CHECKPOINT_INTERVAL", interval)
        model = BoostingConfig(trees=4, depth=2, learning_rate=0.3).fit(
            train_df, features
        )
        return sorted(score(model, train_df, "score", features).collect())

    assert fit_and_score(1) == fit_and_score(10)


@pytest.mark.parametrize(
    ("share", "side_by_side"), [(0.001, True), (0.25, True), (0.7, False)]
)
def test_fits_run_concurrently_only_with_enough_memory(
    spark, monkeypatch, share, side_by_side
):
    n_rows = int(
        share * boosting.get_storage_memory_bytes(spark) / boosting.CACHED_ROW_BYTES
    )
    barrier = threading.Barrier(2)

    def wait_for_concurrent_fit(estimator, df):
        try:
            barrier.wait(60 if side_by_side else 3)
        except threading.BrokenBarrierError:
            return False
        return True

    monkeypatch.setattr(boosting.GBTRegressor, "fit", wait_for_concurrent_fit)
    train_df = spark.range(n_rows).selectExpr("double(id) AS x", "3D AS stars")
    overlapped = boosting.run_concurrently(
        spark, lambda config: config.fit(train_df, ["x"]), boosting.FULL_MODELS
    )
    assert overlapped == [side_by_side] * 2
