"""Tests for the predictors trained on stored rating history."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext

from starcast.models.boosting import BoostingConfig, training_rows
from starcast.models.popularity import recommend_popular_unrated
from starcast.operators.features import FEATURES
from starcast.plans import history_sql
from starcast.sources.storage import materialize
from starcast.sources.tables import create_literal_df
from starcast.streaming.scoring import stream_score_pairs
from tests.helpers import (
    assert_same_rows,
    compute_rmse,
    run_sql,
)

MODELS = (BoostingConfig(5, 4, 0.4, feature_share=0.7), BoostingConfig(6, 3, 0.5))


def assert_good_predictions(rows, data_dir):
    """Assert that predictions are complete, in range, consistent and accurate.

    Each valid input row must have one prediction, duplicate pairs must get the same
    prediction, and RMSE must be at least 10% lower than the mean-rating baseline.
    """
    assert sorted(row[:3] for row in rows) == sorted(
        run_sql(history_sql.VALID_PAIRS, data_dir)[1]
    )
    assert all(1 <= row.prediction <= 5 for row in rows)
    assert len({(*row[1:3], row.prediction) for row in rows}) == len(
        {row[1:3] for row in rows}
    )
    labels = dict(
        run_sql(f"SELECT line_no, stars FROM {history_sql.LABELED_PAIRS}", data_dir)[1]
    )
    errors = [
        row.prediction - labels[row.line_no] for row in rows if row.line_no in labels
    ]
    assert compute_rmse(errors) <= 0.9 * np.std(list(labels.values()))


def test_model_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    def trees(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        features_df = spark.range(30_000, numPartitions=cores).selectExpr(
            "id AS line_no",
            *(f"xxhash64(id, '{name}') / 1e19 AS {name}" for name in FEATURES),
            "3 + u_fans * b_stars + u_cool AS stars",
        )
        train_df = training_rows(materialize(features_df))
        assert train_df.rdd.getNumPartitions() > 1
        return BoostingConfig(2, 4, 0.5).fit(train_df).toDebugString.splitlines()[1:]

    assert trees(cores=1) == trees(cores=7)


def test_popular_recommendations_exclude_already_rated_businesses(spark_at_scale):
    rng = random.Random(6)
    histories = {
        f"u{n}": rng.sample([f"b{b}" for b in range(30)], n) for n in range(31)
    }
    pairs = [
        (user, business) for user, history in histories.items() for business in history
    ]
    rating_counts = Counter(business for _, business in pairs)
    ranking = sorted(
        rating_counts, key=lambda business: (-rating_counts[business], business)
    )
    users_df = create_literal_df(
        spark_at_scale, [(user,) for user in histories], "user_id string"
    )
    rated_df = create_literal_df(
        spark_at_scale, pairs, "user_id string, business_id string"
    )
    expected = [
        (user, rank, business)
        for user, history in histories.items()
        for rank, business in enumerate([b for b in ranking if b not in history][:4], 1)
    ]
    assert_same_rows(recommend_popular_unrated(users_df, rated_df, 4), expected)
