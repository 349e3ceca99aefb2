"""Check that fits on large matrices use binned rows and produce the same trees as MLlib."""

from __future__ import annotations

import json
import random
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest

from starcast.models import binned, boosting, trees
from starcast.models.boosting import BoostingConfig, score, training_rows
from starcast.operators.features import FEATURES
from starcast.operators.joins import find_skewed_keys_from_counts, find_skewed_keys
from starcast.operators.matrix import fingerprint_matrix, to_joined_matrix
from starcast.operators.scaling import count_rows_per_id, build_feature_list
from starcast.plans.history import History
from starcast.sources.storage import materialize
from starcast.streaming.scoring import stream_score_pairs
from tests.helpers import (
    assert_same_rows,
    create_data_dir,
    with_line_numbers,
    collect_stage_metrics,
)

MODEL = BoostingConfig(trees=2, depth=2, learning_rate=0.5, feature_share=0.7)
N_RATINGS = 12_000


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a matrix with high-cardinality, low-cardinality, sparse and constant features."""
    templates = (
        "{} / 1e19",
        "double(pmod({}, 3))",
        "greatest(0, {} / 1e19 - 0.5)",
        "-1D",
    )
    feature_exprs = (
        templates[n % 4].format(f"xxhash64(id, {n})") for n in range(len(FEATURES))
    )
    columns = (f"{expr} AS {name}" for expr, name in zip(feature_exprs, FEATURES))
    label_expr = f"3 + {FEATURES[0]} * {FEATURES[1]} + {FEATURES[2]} + xxhash64(id) / 1e19 AS stars"
    return materialize(
        spark.range(30_000).selectExpr("id AS line_no", *columns, label_expr)
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    rng = random.Random(5)
    users, businesses = (
        {f"{prefix}{n}": rng.uniform(2, 4) for n in range(40)} for prefix in "ub"
    )
    pairs = [(user, business) for user in users for business in businesses]
    ratings = [
        (u, b, (users[u] + businesses[b]) / 2 + rng.uniform(-1, 1)) for u, b in pairs
    ]
    business_profiles = [
        {"business_id": b, "stars": stars} for b, stars in businesses.items()
    ]
    return create_data_dir(
        tmp_path_factory.mktemp("history"),
        ratings=with_line_numbers(rng.choices(ratings, k=N_RATINGS)),
        holdout_pairs=with_line_numbers(ratings[::7]),
        user_profiles=with_line_numbers(users.items()),
        business_profiles=[
            {"line_no": n, **profile} for n, profile in enumerate(business_profiles)
        ],
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that forces all subsequent fits to use binned rows.

    That function returns a list that records the row count of each binned matrix.
    """

    def force_binning():
        row_counts, original_of = [], binned.BinnedRows.of

        def spy_of(rows, n_rows, thresholds):
            row_counts.append(n_rows)
            return original_of(rows, n_rows, thresholds)

        monkeypatch.setattr(boosting, "MAX_UNBINNED_VALUES", 0)
        monkeypatch.setattr(boosting.GBTRegressor, "fit", None)
        monkeypatch.setattr(binned.BinnedRows, "of", spy_of)
        return row_counts

    return force_binning


def assert_same_result_with_single_binning(job, force_binning):
    expected = job().collect()
    row_counts = force_binning()
    assert_same_rows(job(), expected)
    assert len(row_counts) == 1


@pytest.mark.parametrize(
    "model",
    [
        BoostingConfig(2, 10, 0.1),
        BoostingConfig(2, 8, 0.07, 0.7, 4, seed=-3),
        BoostingConfig(11, 1, 0.3),
    ],
)
def test_binned_fit_matches_mllib_scores(matrix, as_if_large, model):
    def fit():
        return model.fit(training_rows(matrix).where("line_no % 5 > 0"))

    mllib_model = fit()
    _ = as_if_large()
    binned_model = fit()
    scored_df = score(
        binned_model, score(mllib_model, matrix.where("line_no % 5 > 0"), "a"), "b"
    )
    assert scored_df.selectExpr("max(abs(a - b))").first()[0] < 1e-9
    assert binned_model.totalNumNodes == mllib_model.totalNumNodes
    assert binned_model.treeWeights == mllib_model.treeWeights


def test_executor_side_histogram_aggregation_matches_mllib_importances(
    matrix, as_if_large, monkeypatch
):
    def compute_importances():
        return np.array(
            [tree.featureImportances.toArray() for tree in MODEL.fit(matrix).trees]
        )

    expected, _ = compute_importances(), as_if_large()
    monkeypatch.setattr(binned, "MAX_COLLECTED_TASKS", 1)
    assert compute_importances() == pytest.approx(expected)


def test_small_subset_of_large_matrix_is_partitioned_for_mllib(matrix, monkeypatch):
    def fit_and_score():
        model = MODEL.fit(training_rows(matrix).where("line_no % 2 = 0"))
        return score(model, matrix, "score").select("score").distinct().collect()

    expected = fit_and_score()
    monkeypatch.setattr(boosting, "MAX_UNBINNED_VALUES", 20_000 * len(FEATURES))
    assert_same_rows(fit_and_score(), expected)


def test_fit_on_constant_feature_predicts_mean_and_unpersists_cache(spark, as_if_large):
    df = spark.range(4).selectExpr("0D AS x", "double(id + 1) AS stars")
    _ = as_if_large()
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_rows(
        score(MODEL.fit(df, ["x"]), df, "y", ["x"]).select("y"), [(2.5,)] * 4
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def assert_ratings_not_materialized(spark, job, data_dir):
    assert (
        max(
            stage.outputRecords()
            for stage in collect_stage_metrics(spark, job, data_dir)
        )
        < N_RATINGS
    )


def test_binning_before_join_matches_binning_after_join(spark_at_scale, awkward_data):
    dataset = History(spark_at_scale, awkward_data)
    unmatched_df = dataset.ratings.selectExpr(
        "-1 - line_no", "'nobody'", "'nowhere'", "stars + 0.1"
    )
    parts = dataset.parts(dataset.ratings.union(unmatched_df))
    n_rows = parts.rows.count()
    joined_df = materialize(to_joined_matrix(parts))
    thresholds = binned.find_thresholds(joined_df, n_rows, FEATURES[::-1], seed=1)

    def collect_binned_rows(matrix):
        with closing(binned.BinnedRows.of(matrix, n_rows, thresholds)) as binned_rows:
            return sorted(
                row
                for block in binned_rows.blocks.collect()
                for row in np.vstack(block).T.tolist()
            )

    expected = collect_binned_rows(joined_df)
    assert collect_binned_rows(parts) == expected
    assert sorted(row[-1] for row in expected) == sorted(
        row.stars for row in joined_df.collect()
    )


def test_binned_row_uses_less_than_one_byte_per_feature(matrix):
    with closing(boosting.TrainingSet(matrix)) as training_set:
        packed_bins, labels = training_set.binned(seed=1).blocks.first()
    assert packed_bins.nbytes + labels.nbytes < len(labels) * len(FEATURES)


@pytest.fixture(scope="module")
def ranges(spark):
    return build_feature_list(spark).selectExpr(
        "*", "0D AS min_value", "1D AS max_value"
    )


def test_binned_model_is_saved_without_loading_and_can_be_overwritten(
    matrix, as_if_large, tmp_path
):
    def load_saved_trees():
        return boosting.GBTRegressionModel.load(model_path).toDebugString.splitlines()[
            1:
        ]

    model_path = str(tmp_path / "model")
    _ = as_if_large()
    with closing(boosting.TrainingSet(matrix)) as training_set:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(boosting.GBTRegressionModel, "load", None)
            MODEL.fit_and_save(training_set, model_path)
        assert (
            load_saved_trees() == MODEL.fit(training_set).toDebugString.splitlines()[1:]
        )
        stump_config = BoostingConfig(1, 1, 0.5)
        stump_config.fit_and_save(training_set, model_path)
        assert (
            load_saved_trees()
            == stump_config.fit(training_set).toDebugString.splitlines()[1:]
        )


def test_parts_fingerprint_changes_only_when_joined_matrix_changes(spark, history):
    dataset = History(spark, history)
    parts = dataset.parts(dataset.ratings.where("user_id != 'u0'"))
    without_user = {
        u: replace(parts, users=parts.users.where(f"user_id != 'u{u}'")) for u in (0, 1)
    }
    changed_fingerprints = fingerprint_matrix(without_user[1]), fingerprint_matrix(
        parts.where("stars > 2")
    )
    assert (
        fingerprint_matrix(without_user[0])
        == fingerprint_matrix(parts)
        not in changed_fingerprints
    )


def test_precomputed_counts_match_row_level_results(
    spark, spark_at_scale, awkward_data
):
    dataset = History(spark_at_scale, awkward_data)
    assert dataset.rating_counts
    with_counts = dataset.training_parts
    baseline = dataset.parts(dataset.ratings)
    assert_same_rows(with_counts.ranges, dataset.ranges_of(dataset.ratings))
    assert (fingerprint_matrix(with_counts), with_counts.count()) == (
        fingerprint_matrix(baseline),
        baseline.count(),
    )
    assert (
        with_counts.where("stars > 3").count()
        == baseline.where("stars > 3").count()
        < baseline.count()
    )
    id_exprs = "string(if(id % 2 = 0, 0, id)) AS user_id", "'b' AS business_id"
    skewed_df = spark.range(2000).selectExpr(*id_exprs)
    for key, counts_df in count_rows_per_id(skewed_df).items():
        assert (
            find_skewed_keys_from_counts(counts_df, [key])
            == find_skewed_keys(skewed_df, [key])
            != {}
        )
