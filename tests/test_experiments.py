"""Tests for the hyperparameter and feature experiments."""

from __future__ import annotations

import json

import numpy as np
import pytest

from starcast.models.boosting import BoostingConfig, error_reduction_shares
from starcast.operators.features import FEATURES
from starcast.plans import history_sql
from tests.helpers import compute_rmse, run_sql

MODEL = BoostingConfig(trees=4, depth=4, learning_rate=0.5)


@pytest.fixture(scope="module")
def folds(medium_data):
    """Return ``(fold, n_train, n_test, mean_rmse)`` for each cross-validation fold."""
    _, ratings = run_sql(
        f"SELECT line_no, stars FROM {history_sql.VALID_RATINGS}", medium_data
    )

    def summarize_fold(fold):
        train_labels = [stars for line_no, stars in ratings if line_no % 5 != fold]
        test_labels = np.array(
            [stars for line_no, stars in ratings if line_no % 5 == fold]
        )
        return (
            fold,
            len(train_labels),
            len(test_labels),
            compute_rmse(test_labels - np.mean(train_labels)),
        )

    return [summarize_fold(fold) for fold in range(5)]


def find_best_row(rows, metric="rmse"):
    (best_row,) = [row for row in rows if row.is_best]
    assert best_row[metric] == min(row[metric] for row in rows)
    return best_row


@pytest.mark.parametrize(
    ("stars", "shares"),
    [("1 + 2 * u_fans + b_stars", {"u_fans": 0.8, "b_stars": 0.2}), ("3", {})],
)
def test_feature_importance_equals_share_of_error_reduction(spark, stars, shares):
    feature_exprs = {"u_fans": "id % 2", "b_stars": "id DIV 2 % 2"}
    train_df = spark.range(40, numPartitions=1).selectExpr(
        *(f"double({feature_exprs.get(name, 0)}) AS {name}" for name in FEATURES),
        f"double({stars}) AS stars",
    )
    model = BoostingConfig(trees=2, depth=1, learning_rate=1.0).fit(train_df)
    expected = [shares.get(name, 0) for name in FEATURES]
    assert error_reduction_shares(model, train_df) == pytest.approx(expected)
