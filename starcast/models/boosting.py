"""Gradient-boosted regression trees with squared-error loss, produced as MLlib models.

Small matrices are trained with MLlib. Large matrices and long production fits build the same trees
from binned rows, which use a fraction of the memory and can be reused across fits.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.models.binned import (
    BinnedRows,
    Residuals,
    score_binned_rows,
    find_thresholds,
)
from starcast.models.trees import Tree, fit_trees, write_mllib_model
from starcast.operators.features import FEATURES
from starcast.operators.matrix import Matrix, MatrixParts, to_joined_matrix
from starcast.operators.scaling import VECTOR_COLUMN, assemble_features
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.storage import (
    exists,
    materialize,
    new_scratch_path,
    ensure_shared_root,
)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Each tree level is one Spark job in which every partition sends a full set of histograms. That
# costs about as much as processing this many rows, so the best partition count grows as sqrt(rows).
MIN_PARTITION_ROWS = 6_000
MIN_PARTITIONS = 4
MAX_PARTITION_ROWS = 1_000_000

# Each job also serializes all trees since the last checkpoint. A checkpoint costs about as much as
# sending this many leaves, so the best interval is inversely proportional to sqrt(tree size).
CHECKPOINT_LEAF_THRESHOLD = 4_096
MAX_CHECKPOINT_INTERVAL = 10

# Fits run concurrently because a single fit leaves executors idle between its many short jobs.
MAX_CONCURRENT_FITS = 6

# Approximate bytes that MLlib caches per row during a fit: bins, weight and latest residuals.
CACHED_ROW_BYTES = 350

# Matrices with more feature values than this are binned. Affects only speed and memory usage.
MAX_UNBINNED_VALUES = 10_000_000

# Smaller matrices also benefit from binning when a fit has more total tree levels than this.
MAX_UNBINNED_LEVELS = 1_000

# Bytes cached per row by a binned fit: two residuals plus a portion of the shared bins.
BINNED_ROW_BYTES = 40

# Partitions are unevenly distributed, so concurrent fits may use only this fraction of the cache.
SHARED_CACHE_FRACTION = 0.6

# Metadata key on the ``line_no`` column that holds the partition count of a deferred repartition.
_TRAINING_PARTITIONS_KEY = "training_partitions"

_RUNNING_FITS: list[int] = []
_FIT_FINISHED = threading.Condition()


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total executor storage memory for caching, in bytes."""
    statuses = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    sizes = [statuses.apply(index)._1() for index in range(statuses.size())]
    # The driver is listed too and may be the largest entry, but only caches if it is the sole one.
    return sum(sizes) - max(sizes) or sizes[0]


@contextmanager
def _reserve_cache_memory(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Block until a fit can run without evicting the cached rows of concurrent fits.

    Every tree level scans all rows, which is many times slower from disk.
    """
    memory_budget = SHARED_CACHE_FRACTION * get_storage_memory_bytes(spark)
    with _FIT_FINISHED:
        _FIT_FINISHED.wait_for(
            lambda: not _RUNNING_FITS or sum(_RUNNING_FITS) + n_bytes <= memory_budget
        )
        _RUNNING_FITS.append(n_bytes)
    try:
        yield
    finally:
        with _FIT_FINISHED:
            _RUNNING_FITS.remove(n_bytes)
            _FIT_FINISHED.notify_all()


def _repartition_by_line_no(rows: DataFrame, n_partitions: int) -> DataFrame:
    return rows.repartition(n_partitions, "line_no").sortWithinPartitions("line_no")


class TrainingSet:
    """Output of :func:`training_rows` shared by several fits, counted and binned only once.

    ``n_levels`` is the total number of tree levels in the longest of those fits.
    """

    def __init__(
        self, matrix: Matrix, features: Sequence[str] = FEATURES, n_levels: int = 0
    ) -> None:
        rows = matrix.rows if isinstance(matrix, MatrixParts) else matrix
        self.spark = rows.sparkSession
        self.n_rows, self.mean_stars = rows.agg(F.count("*"), F.avg("stars")).first()
        if not self.n_rows:
            raise ValueError("there are no ratings to learn from")
        n_values = self.n_rows * len(features)
        self.is_large = n_values > MAX_UNBINNED_VALUES or n_levels > MAX_UNBINNED_LEVELS
        self.rows = matrix if self.is_large else to_joined_matrix(matrix)
        self._features = features
        self._lines = None
        self._lock = threading.Lock()
        self._binned: dict[int, BinnedRows] = {}
        n_partitions = "line_no" in rows.columns and rows.schema[
            "line_no"
        ].metadata.get(_TRAINING_PARTITIONS_KEY)
        if n_partitions and self.is_large:
            self._lines = _repartition_by_line_no(rows.select("line_no"), n_partitions)
        elif n_partitions:
            self.rows = _repartition_by_line_no(
                self.rows.drop(*PAIR_KEY), n_partitions
            ).checkpoint()

    def binned(self, seed: int) -> BinnedRows:
        """Return the rows binned with the thresholds for ``seed``, caching them on first use."""
        with self._lock:
            if seed not in self._binned:
                thresholds = find_thresholds(
                    self.rows, self.n_rows, self._features, seed, self._lines
                )
                self._binned[seed] = BinnedRows.of(self.rows, self.n_rows, thresholds)
            return self._binned[seed]

    def close(self) -> None:
        """Unpersist all cached binned rows."""
        while self._binned:
            self._binned.popitem()[1].close()


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for a gradient-boosted model."""

    trees: int
    depth: int
    learning_rate: float
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    seed: int = 555

    @property
    def n_levels(self) -> int:
        """The total number of levels across all trees. Each level runs as one Spark job."""
        return self.trees * self.depth

    @property
    def checkpoint_interval(self) -> int:
        """The number of trees between residual checkpoints. Affects only speed."""
        target_interval = math.isqrt(CHECKPOINT_LEAF_THRESHOLD >> self.depth)
        return min(max(1, target_interval), MAX_CHECKPOINT_INTERVAL)

    def _trainer(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=VECTOR_COLUMN,
            labelCol="stars",
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib fits each tree to the loss gradient, which is twice the residual.
            stepSize=self.learning_rate / 2,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            checkpointInterval=self.checkpoint_interval,
            seed=self.seed,
        )

    def fit(
        self, rows: Matrix | TrainingSet, features: Sequence[str] = FEATURES
    ) -> GBTRegressionModel:
        """Fit a model to predict ``stars`` from the given features of :func:`training_rows`."""
        if isinstance(rows, TrainingSet):
            return self._fit(rows, features)
        with closing(TrainingSet(rows, features)) as train:
            return self._fit(train, features)

    def _fit(self, train: TrainingSet, features: Sequence[str]) -> GBTRegressionModel:
        if not train.is_large:
            with _reserve_cache_memory(train.spark, train.n_rows * CACHED_ROW_BYTES):
                return self._trainer().fit(assemble_features(train.rows, features))
        path = new_scratch_path(train.spark)
        self._grow_into(path, train, features)
        return GBTRegressionModel.load(path)

    def _grown(self, train: TrainingSet, features: Sequence[str]) -> list[Tree]:
        with _reserve_cache_memory(train.spark, train.n_rows * BINNED_ROW_BYTES):
            return list(fit_trees(self._trainer(), train.binned(self.seed), features))

    def _grow_into(
        self, path: str, train: TrainingSet, features: Sequence[str]
    ) -> None:
        trees = self._grown(train, features)
        thresholds = train.binned(self.seed).thresholds
        write_mllib_model(
            train.spark, path, self._trainer(), trees, thresholds, features
        )

    def fit_and_save(self, train: TrainingSet, path: str) -> None:
        """Fit on all features and save the model, overwriting any existing one.

        If ``path`` does not exist, a binned fit is written directly without loading it into MLlib.
        """
        if train.is_large and not exists(train.spark, path):
            self._grow_into(path, train, FEATURES)
        else:
            self.fit(train).write().overwrite().save(path)

    def learning_curve(self, train: TrainingSet) -> list[float]:
        """Fit, and return the RMSE over all training rows after each tree.

        A fit on binned rows sums every row's squared residual as it goes, so none is scored again.
        """
        if not train.is_large:
            return rmse_per_iteration(self.fit(train), train.rows)
        return [
            math.sqrt(tree.error / train.n_rows)
            for tree in self._grown(train, FEATURES)
        ]

    def errors(
        self, train: TrainingSet, valid: Matrix
    ) -> Iterator[tuple[float, float]]:
        """Yield the training and validation RMSE after each tree, to support early stopping.

        MLlib cannot resume a fit, but with a fixed seed a longer fit starts with the same trees.
        On small matrices, a fifth of the trees are fitted first and the full model only on demand.
        """
        if not train.is_large:
            valid = to_joined_matrix(valid)
            for n_yielded, n_trees in pairwise(
                sorted({0, max(1, self.trees // 5), self.trees})
            ):
                model = replace(self, trees=n_trees).fit(train)
                curves = [
                    rmse_per_iteration(model, rows)[n_yielded:]
                    for rows in (train.rows, valid)
                ]
                yield from zip(*curves)
            return
        binned_train = train.binned(self.seed)
        n_valid = valid.count()
        with (
            closing(
                BinnedRows.of(valid, n_valid, binned_train.thresholds)
            ) as binned_valid,
            closing(Residuals(binned_valid)) as residuals,
            closing(fit_trees(self._trainer(), binned_train, FEATURES)) as trees,
        ):
            for tree in trees:
                _, valid_error = residuals.subtract(tree.splits, tree.values)
                yield math.sqrt(tree.error / train.n_rows), math.sqrt(
                    valid_error / n_valid
                )


# The two production models.
MODEL_A = BoostingConfig(
    trees=325, depth=8, learning_rate=0.07, feature_share=0.7, min_leaf_rows=4
)
MODEL_B = BoostingConfig(trees=525, depth=10, learning_rate=0.1)
FULL_MODELS = (MODEL_A, MODEL_B)

# Lightweight models that train in seconds, for experiments and jobs where any model will do.
COMPACT_A = BoostingConfig(
    trees=20, depth=4, learning_rate=0.3, feature_share=0.7, min_leaf_rows=4
)
COMPACT_B = BoostingConfig(trees=16, depth=5, learning_rate=0.3, min_leaf_rows=20)
COMPACT_MODELS = (COMPACT_A, COMPACT_B)


def with_min_leaf_rows(
    configs: Sequence[BoostingConfig], rows: int
) -> tuple[BoostingConfig, ...]:
    """Let no leaf have fewer training rows than this.

    MLlib has no penalty on leaf values, so deep trees memorise single ratings where data is scarce.
    A floor of some hundred rows then predicts better and trains faster.
    """
    return tuple(
        replace(config, min_leaf_rows=max(config.min_leaf_rows, rows))
        for config in configs
    )


def training_rows(matrix: Matrix, n_rows: int | None = None) -> Matrix:
    """Partition a matrix deterministically for training and checkpoint it to shared storage.

    MLlib samples split candidates per partition, so partitioning and row order are derived from the
    data alone. The same rows then produce the same model on any cluster, regardless of how they
    were stored. Losing an executor only requires re-reading its partitions.

    A large matrix is only materialized, or left unjoined if it is a :class:`MatrixParts`. The fit
    then repartitions just the ``line_no`` column to sample the same split candidates.

    If ``n_rows`` is given, the matrix is computed only once and need not be materialized already.
    """
    is_unjoined = isinstance(matrix, MatrixParts)
    rows = matrix.rows if is_unjoined else matrix.drop(*PAIR_KEY)
    is_materialized = n_rows is None
    ensure_shared_root(rows.sparkSession)
    n_rows = matrix.count() if is_materialized else n_rows
    target_partitions = math.isqrt(n_rows // MIN_PARTITION_ROWS)
    n_partitions = max(
        MIN_PARTITIONS, target_partitions, math.ceil(n_rows / MAX_PARTITION_ROWS)
    )
    if n_rows * len(FEATURES) <= MAX_UNBINNED_VALUES:
        return _repartition_by_line_no(
            to_joined_matrix(matrix).drop(*PAIR_KEY), n_partitions
        ).checkpoint()
    if is_unjoined:
        return replace(
            matrix,
            rows=rows.withMetadata("line_no", {_TRAINING_PARTITIONS_KEY: n_partitions}),
        )
    return (rows if is_materialized else materialize(rows)).withMetadata(
        "line_no", {_TRAINING_PARTITIONS_KEY: n_partitions}
    )


def score(
    model: GBTRegressionModel,
    matrix: DataFrame,
    name: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add the model's unclamped score as the column ``name``."""
    scored_df = model.transform(
        assemble_features(matrix, features), {model.predictionCol: name}
    )
    return scored_df.drop(VECTOR_COLUMN)


def rmse_per_iteration(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Return the RMSE after each boosting iteration, computed in a single pass over the rows."""
    return [
        math.sqrt(mse)
        for mse in model.evaluateEachIteration(assemble_features(rows), "squared")
    ]


def error_reduction_shares(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Return each feature's share of the model's squared-error reduction on ``rows``.

    MLlib's feature importances sum raw gains, ignoring that shrinkage applies to every tree but the
    first. Here each tree is weighted by its actual reduction in training error.
    """
    errors = [
        rows.agg(F.var_pop("stars")).first()[0],
        *np.square(rmse_per_iteration(model, rows)),
    ]
    reductions = np.maximum(-np.diff(errors), 0.0)
    gains = reductions @ np.array(
        [tree.featureImportances.toArray() for tree in model.trees]
    )
    return (gains / (gains.sum() or 1.0)).tolist()


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def validation_scores(
    configs: Mapping[str, BoostingConfig], train: TrainingSet, valid: Matrix
) -> DataFrame:
    """Fit all models and return the ``stars`` of ``valid`` with each model's unclamped score.

    Models trained on the same bins also score binned rows, which avoids joining all 38 features.
    """
    spark, (seed, *other_seeds) = train.spark, {
        config.seed for config in configs.values()
    }
    if train.is_large and isinstance(valid, MatrixParts) and not other_seeds:
        model_trees = run_concurrently(
            spark, lambda config: config._grown(train, FEATURES), configs.values()
        )
        tree_arrays = (
            [(tree.splits, tree.values) for tree in trees] for trees in model_trees
        )
        return score_binned_rows(
            valid, train.binned(seed).thresholds, dict(zip(configs, tree_arrays))
        )
    models = run_concurrently(spark, lambda config: config.fit(train), configs.values())
    scored_df = to_joined_matrix(valid)
    for name, model in zip(configs, models):
        scored_df = score(model, scored_df, name)
    return scored_df.select("stars", *configs)
