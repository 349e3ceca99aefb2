"""Histogram-based gradient-boosted trees, aggregated over all rows with one Spark job per level.

Training follows MLlib's rules and the result is saved as an MLlib model. Only the smaller child of
each split is aggregated; the larger child is derived from its parent by histogram subtraction.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import SparkSession

from starcast.models.binned import BinnedRows, Residuals, TreeSplits, Thresholds
from starcast.models.draws import sample_feature_subsets
from starcast.sources.storage import write_bytes
from starcast.sources.tables import create_literal_df

# Relative differences below this are floating-point noise caused by summation order.
_GAIN_TOLERANCE = 1e-10

_MLLIB_NODE_EXPR = """struct(
    id, total / n AS prediction, greatest(0D, (squares - total * total / n) / n) AS impurity,
    array(n, total, squares) AS impurityStats, bigint(n) AS rawCount, gain, leftChild, rightChild,
    struct(
        featureIndex, if(featureIndex < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


@dataclass(frozen=True)
class Tree:
    """A fitted tree with its per-node residual sums, sums of squares and learning rate.

    ``error`` is the sum of squared residuals after applying the tree.
    """

    splits: TreeSplits
    sums: np.ndarray
    squares: np.ndarray
    rate: float
    error: float

    @property
    def values(self) -> np.ndarray:
        """Each leaf's contribution to the score."""
        return self.rate * self.sums.real / self.sums.imag


def _variance_reduction(left: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Return the variance reduction from splitting ``left`` off ``parent``."""
    deviation = left.real - left.imag * (parent.real / parent.imag)
    return deviation * deviation / np.maximum(left.imag * (parent.imag - left.imag), 1)


def _argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    return (gains >= (1 - _GAIN_TOLERANCE) * gains.max(-1, keepdims=True)).argmax(-1)


def _fit_tree(residuals: Residuals, trainer: GBTRegressor, tree_id: int) -> Tree:
    """Fit one tree to the residuals and subtract its predictions from them."""
    columns = residuals.columns
    subset_size = math.ceil(float(trainer.getFeatureSubsetStrategy()) * len(columns))
    subsets = sample_feature_subsets(
        trainer.getSeed() + tree_id, len(columns), subset_size
    )
    splits = TreeSplits.leaves(0, 1, 0)
    level_nodes = np.arange(1)
    min_instances = trainer.getMinInstancesPerNode()
    histograms, squares = residuals.histograms(splits, level_nodes)
    sums = histograms[0].sum(-1)
    for depth in range(1, trainer.getMaxDepth() + 1):
        node_sums = sums[level_nodes]
        left_sums = histograms.cumsum(-1)
        gains = _variance_reduction(left_sums, node_sums[:, None])
        gains *= (left_sums.imag >= min_instances) & (
            left_sums.imag <= node_sums.imag[:, None] - min_instances
        )
        impure_idx = np.flatnonzero(
            node_sums.real**2 / node_sums.imag < (1 - _GAIN_TOLERANCE) * squares
        )
        sampled = np.array([next(subsets) for _ in impure_idx], int).reshape(
            -1, subset_size
        )
        best_features = sampled[
            np.arange(len(impure_idx)),
            _argmax_with_tolerance(gains.max(-1)[sampled, impure_idx[:, None]]),
        ]
        best_bins = _argmax_with_tolerance(gains[best_features, impure_idx])
        has_gain = (
            gains[best_features, impure_idx, best_bins]
            > _GAIN_TOLERANCE**2 * (squares / node_sums.imag)[impure_idx]
        )
        split_idx = impure_idx[has_gain]
        best_features = best_features[has_gain]
        best_bins = best_bins[has_gain]
        if not len(split_idx):
            break

        children = TreeSplits.leaves(len(sums), 2 * len(split_idx), depth)
        parents = level_nodes[split_idx]
        splits = TreeSplits(*map(np.append, splits, children))
        splits.column[parents], splits.cut[parents] = (
            np.take(columns, best_features),
            best_bins,
        )
        splits.left[parents] = children.left[::2]
        best_left_sums = left_sums[best_features, split_idx, best_bins]
        sums = np.append(
            sums,
            np.column_stack([best_left_sums, node_sums[split_idx] - best_left_sums]),
        )
        if depth < trainer.getMaxDepth():
            is_right_smaller = 2 * best_left_sums.imag > node_sums[split_idx].imag
            smaller = splits.left[parents] + is_right_smaller
            larger = splits.left[parents] + ~is_right_smaller
            smaller_histograms, smaller_squares = residuals.histograms(splits, smaller)
            # Nodes sample their feature subsets in reverse order of creation.
            level_nodes = children.left[::-1]
            order = np.argsort(-np.append(smaller, larger))
            histograms = np.append(
                smaller_histograms,
                histograms.take(split_idx, 1) - smaller_histograms,
                1,
            ).take(order, 1)
            squares = np.append(smaller_squares, squares[split_idx] - smaller_squares)[
                order
            ]

    learning_rate = 2 * trainer.getStepSize() if tree_id else 1.0
    squares, error = residuals.subtract(splits, learning_rate * sums.real / sums.imag)
    for node in np.flatnonzero(splits.column >= 0)[::-1]:
        squares[node] = squares[splits.left[node]] + squares[splits.left[node] + 1]
    return Tree(splits, sums, squares, learning_rate, error)


def fit_trees(
    trainer: GBTRegressor, rows: BinnedRows, features: Sequence[str]
) -> Iterator[Tree]:
    """Fit a squared-error ensemble with the trainer's parameters, yielding each finished tree."""
    columns = [list(rows.thresholds).index(name) for name in features]
    with closing(Residuals(rows, columns)) as residuals:
        for tree_id in range(trainer.getMaxIter()):
            yield _fit_tree(residuals, trainer, tree_id)


def _label_scale_factor(tree_id: int) -> int:
    """Return MLlib's label scale: its first tree fits the stars, all others twice the residuals."""
    return 2 if tree_id else 1


def _build_node_table(
    tree_id: int, tree: Tree, thresholds: Thresholds, features: Sequence[str]
) -> pa.Table:
    """Build a table of the tree's nodes, numbered in pre-order."""
    column, split_bin, left, _ = tree.splits
    order = []
    stack = [0]
    names = list(thresholds)
    is_split = column >= 0
    feature = np.full(len(left), -1, np.int32)
    threshold = np.zeros(len(left))
    while stack:
        order.append(node := stack.pop())
        if is_split[node]:
            stack += [left[node] + 1, left[node]]
            name = names[column[node]]
            feature[node], threshold[node] = (
                features.index(name),
                thresholds[name][split_bin[node]],
            )
    ids = np.argsort(order).astype(np.int32)
    factor = _label_scale_factor(tree_id)
    fields = {
        "treeID": np.full(len(ids), tree_id, np.int32),
        "id": ids,
        "n": tree.sums.imag,
        "total": factor * tree.sums.real,
        "squares": factor**2 * tree.squares,
        "gain": np.where(
            is_split, factor**2 * _variance_reduction(tree.sums[left], tree.sums), -1
        ),
        "leftChild": np.where(is_split, ids[left], -1),
        "rightChild": np.where(is_split, ids[left + is_split], -1),
        "featureIndex": feature,
        "threshold": threshold,
    }
    return pa.table({name: values[order] for name, values in fields.items()})


def write_mllib_model(
    spark: SparkSession,
    path: str,
    trainer: GBTRegressor,
    trees: Sequence[Tree],
    thresholds: Thresholds,
    features: Sequence[str],
) -> None:
    """Write fitted trees to a new directory in MLlib's model persistence format."""

    def build_metadata(class_name: str, **fields: object) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": trainer.uid,
        }
        defaults = {"timestamp": 0, "paramMap": {}, "defaultParamMap": {}}
        return json.dumps(
            {**identity, **defaults, "sparkVersion": spark.version, **fields}
        )

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    params = {param.name: value for param, value in trainer.extractParamMap().items()}
    sizes = {"numFeatures": len(features), "numTrees": len(trees)}
    model_metadata = build_metadata("GBTRegressionModel", paramMap=params, **sizes)
    write_bytes(spark, f"{path}/metadata/part-00000", model_metadata.encode())
    weights = [
        (n, tree_metadata, tree.rate / _label_scale_factor(n))
        for n, tree in enumerate(trees)
    ]
    metadata_df = create_literal_df(
        spark, weights, "treeID int, metadata string, weights double"
    )
    metadata_df.write.parquet(f"{path}/treesMetadata")
    nodes = pa.concat_tables(
        _build_node_table(n, tree, thresholds, features) for n, tree in enumerate(trees)
    )
    nodes_df = spark.createDataFrame(nodes.combine_chunks()).repartition("treeID")
    nodes_df.selectExpr("treeID", _MLLIB_NODE_EXPR).write.parquet(f"{path}/data")
