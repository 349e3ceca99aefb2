"""Model serving jobs: explain predictions, refresh them incrementally and retrain the models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.stars import is_valid_rating, rmse
from starcast.models.boosting import COMPACT_MODELS, BoostingConfig, run_concurrently
from starcast.models.ensemble import (
    has_ensemble,
    load_ensemble,
    load_ranges,
    put_in_service,
    train_ensemble,
    version_folder,
)
from starcast.models.forest import Forest, explain
from starcast.operators.errors import prediction_error
from starcast.operators.features import (
    FEATURES,
    encode_businesses,
    encode_users,
    enrich,
)
from starcast.operators.joins import join_lookups, hint_shuffle_hash
from starcast.operators.scaling import scale_features
from starcast.operators.totals import compute_global_mean
from starcast.plans.history import History
from starcast.plans.predictors import saved_models
from starcast.sources import storage
from starcast.sources.inputs import BUSINESSES_JSON, USERS_JSON
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import (
    BUSINESS,
    ENTITIES,
    PAIR_KEY,
    RATING_RECORD,
    USER,
    Entity,
)
from starcast.sources.tables import read_table, create_literal_df


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each pair's unclamped ensemble score into a base score and feature contributions.

    The base score is the mean score of the training rows. Each split on the pair's decision path
    attributes to its feature the change in the training mean from the parent node to the child.
    """
    history = History(spark, data_dir)
    model_dir = saved_models(
        history, storage.resolve_output_dir(spark, output_dir), model_dir
    )
    matrix = history.matrix(history.pairs, load_ranges(spark, model_dir))
    return explain(Forest.load(spark, model_dir), matrix)


def _hash_features(features: DataFrame, entity: Entity) -> Column:
    """Hash the feature columns. Return null if all of them are null, as for a missing profile."""
    feature_cols = features.drop(entity.key).columns
    digest = F.when(
        F.coalesce(*feature_cols).isNotNull(), storage.row_hash(feature_cols)
    )
    return digest.alias(f"{entity.kind}_digest")


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    users_file: str | None = None,
    businesses_file: str | None = None,
) -> DataFrame:
    """Upsert new profile files and rescore only the stored pairs whose features have changed.

    The first run stores the historical features and predictions under ``output_dir``. Each
    prediction is stored with hashes of its input features, so the next run completes the work of
    an interrupted one. Returns every pair with change flags and its old and new predictions.
    """
    history = History(spark, data_dir)
    output_root = storage.resolve_output_dir(spark, output_dir)
    model_dir = saved_models(history, output_root, model_dir)
    ensemble = load_ensemble(spark, model_dir)
    ranges = load_ranges(spark, model_dir)
    predictions = KeyedTable(spark, f"{output_root}/stored_predictions", ["line_no"])
    feature_tables = [
        KeyedTable(spark, f"{output_root}/scored_{e.kind}_features", [e.key])
        for e in ENTITIES
    ]

    def with_digests(pairs: DataFrame, features: Sequence[DataFrame]) -> DataFrame:
        hashes = {
            e.key: f.select(e.key, _hash_features(f, e))
            for e, f in zip(ENTITIES, features)
        }
        return join_lookups(
            pairs, {key: hint_shuffle_hash(df) for key, df in hashes.items()}
        )

    def predict(pairs: DataFrame, features: Sequence[DataFrame]) -> DataFrame:
        digests = map(_hash_features, features, ENTITIES)
        matrix = scale_features(
            enrich(pairs, *features).select(*pairs.columns, *digests, *FEATURES), ranges
        )
        return ensemble.predict(matrix).drop("score_a", "score_b")

    if not predictions.exists():
        initial_features = [
            encoded.drop("line_no") for encoded in (history.users, history.businesses)
        ]
        for table, features in zip(feature_tables, initial_features):
            table.create(features)
        predictions.create(predict(history.pairs, initial_features))

    labels = []
    for table, input_format, path, encode in (
        (feature_tables[0], USERS_JSON, users_file, encode_users),
        (feature_tables[1], BUSINESSES_JSON, businesses_file, encode_businesses),
    ):
        records, label = input_format.receive(
            spark, path or input_format.path_in(spark, data_dir), output_root
        )
        table.merge(label, encode(records).drop("line_no"))
        labels.append(label)
    label = storage.compute_signature(*labels)
    current_features = [storage.materialize(t.read()) for t in feature_tables]
    old_predictions = predictions.read(before=label).withColumnsRenamed(
        {
            name: f"old_{name}"
            for name in ("user_digest", "business_digest", "prediction")
        }
    )
    changed_exprs = {
        e: f"NOT {e.kind}_digest <=> old_{e.kind}_digest" for e in ENTITIES
    }
    stale_predictions = with_digests(old_predictions, current_features).where(
        " OR ".join(changed_exprs.values())
    )
    pairs_to_rescore = stale_predictions.select("line_no", *PAIR_KEY)
    predictions.merge(
        label, predict(storage.materialize(pairs_to_rescore), current_features)
    )
    return old_predictions.join(
        predictions.read().drop(*PAIR_KEY), "line_no"
    ).selectExpr(
        "line_no",
        *PAIR_KEY,
        f"{changed_exprs[USER]} AS user_changed",
        f"{changed_exprs[BUSINESS]} AS business_changed",
        "old_prediction",
        "prediction AS new_prediction",
    )


class _ModelVersion(NamedTuple):
    name: str
    n_train: int
    n_judged: int
    rmse: float | None
    mean_rmse: float | None


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[BoostingConfig] = COMPACT_MODELS,
) -> DataFrame:
    """Retrain with the rating feed and promote the new models only if their RMSE is lower.

    'current' is trained on the history and 'candidate' on the history plus the feed; both are
    evaluated on the holdout pairs. Version names are derived from the training data and config, so
    a serving version is never overwritten. Scoring jobs with this ``output_dir`` use the best one.
    """
    history = History(spark, data_dir)
    output_root = storage.resolve_output_dir(spark, output_dir)
    feed = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    new_ratings = feed.select(
        F.bitwise_not("rating_id"), *RATING_RECORD.names
    ).distinct()
    combined_ratings = storage.materialize(history.ratings.union(new_ratings))
    combined_ranges = storage.materialize(history.ranges_of(combined_ratings))
    combined_matrix = storage.materialize(
        history.matrix(combined_ratings, combined_ranges)
    )
    training_sets = {
        "current": (history.training_matrix, history.training_ranges),
        "candidate": (combined_matrix, combined_ranges),
    }

    def train_and_evaluate(role: str) -> _ModelVersion:
        matrix, ranges = training_sets[role]
        input_digests = map(storage.content_digest, (matrix, ranges.drop("mean_value")))
        version_name = f"{role}-{storage.compute_signature(*input_digests, models)}"
        model_dir = version_folder(output_root, version_name)
        if not has_ensemble(spark, model_dir):
            train_ensemble(matrix, ranges, models, model_dir)
        holdout_matrix = history.matrix(
            history.judged_pairs, load_ranges(spark, model_dir)
        )
        rmse_exprs = rmse(prediction_error()), rmse(
            F.col("stars") - compute_global_mean(matrix)
        )
        metrics = (
            load_ensemble(spark, model_dir)
            .predict(holdout_matrix)
            .agg(F.count("*"), *rmse_exprs)
            .first()
        )
        return _ModelVersion(version_name, matrix.count(), *metrics)

    versions = current, candidate = run_concurrently(
        spark, train_and_evaluate, training_sets
    )
    best_version = (
        candidate if current.n_judged and candidate.rmse < current.rmse else current
    )
    put_in_service(spark, output_root, best_version.name)
    return create_literal_df(
        spark,
        [
            (role, *version[1:], version is best_version)
            for role, version in zip(training_sets, versions)
        ],
        "version_name string, n_train bigint, n_judged bigint, rmse double, mean_rmse double,"
        " is_serving boolean",
    )
