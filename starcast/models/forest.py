"""Flat-array representation of a saved ensemble, for jobs that need the tree structure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.models.ensemble import MODEL_NAMES, load_ensemble
from starcast.models.saved_trees import read_nodes
from starcast.operators.batches import Batches, Columns, map_batches


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, with parents before children. For a leaf, ``feature`` is -1.

    A row goes left if its feature value is at most the threshold. A leaf's value is its
    contribution to the blended score. An internal node's value is the mean leaf value over the
    training rows that reach it.
    """

    features: Sequence[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Forest:
        """Load a saved ensemble. Its size depends on the hyperparameters, not the data volume."""
        ensemble = load_ensemble(spark, model_dir)
        table = pa.concat_tables(
            read_nodes(spark, f"{model_dir}/{name}") for name in MODEL_NAMES
        )
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        root_offsets = np.arange(len(table)) - nodes["id"]
        left = root_offsets + nodes["left"]
        right = root_offsets + nodes["right"]
        n_rows = nodes["n_rows"]
        value = nodes["prediction"] * (nodes["weight"] / len(MODEL_NAMES))
        for node in np.flatnonzero(nodes["feature"] >= 0)[::-1]:
            a, b = left[node], right[node]
            value[node] = (value[a] * n_rows[a] + value[b] * n_rows[b]) / (
                n_rows[a] + n_rows[b]
            )
        splits = nodes["feature"], nodes["threshold"], left, right
        return cls(ensemble.features, np.unique(root_offsets), *splits, value)

    @property
    def leaves(self) -> np.ndarray:
        """The indices of the leaf nodes, ordered by tree."""
        return np.flatnonzero(self.feature < 0)

    @property
    def base_score(self) -> float:
        """The mean score of the training rows."""
        return float(self.value[self.roots].sum())

    def open_leaves(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the leaves each row can reach, given only the features in ``batch``."""
        known_features = set(self.features) & set(batch.column_names)
        columns = {
            self.features.index(name): batch[name].to_numpy() for name in known_features
        }
        is_reachable = np.ones((len(self.value), len(batch)), bool)
        for node in np.flatnonzero(self.feature >= 0):
            is_reachable[[self.left[node], self.right[node]]] = is_reachable[node]
            if self.feature[node] in columns:
                goes_left = columns[self.feature[node]] <= self.threshold[node]
                is_reachable[self.left[node]] &= goes_left
                is_reachable[self.right[node]] &= ~goes_left
        return is_reachable[self.leaves].T

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the changes in node value along each row's decision paths, by split feature."""
        values = matrix.T.ravel()
        contribs = np.zeros(matrix.size)
        for root in self.roots:
            rows = np.arange(len(matrix))
            nodes = np.full(len(matrix), root)
            while (is_split := (features := self.feature.take(nodes)) >= 0).any():
                if not is_split.all():
                    rows = rows[is_split]
                    nodes = nodes[is_split]
                    features = features[is_split]
                flat_indices = features.astype(np.intp) * len(matrix) + rows
                goes_right = ~(values.take(flat_indices) <= self.threshold.take(nodes))
                children = self.left.take(nodes)
                children += goes_right * (self.right.take(nodes) - children)
                np.add.at(
                    contribs,
                    flat_indices,
                    self.value.take(children) - self.value.take(nodes),
                )
                nodes = children
        return contribs.reshape(matrix.T.shape).T


def explain(forest: Forest, matrix: DataFrame) -> DataFrame:
    """Add the unclamped ``score`` and ``base_score``, and replace features with contributions."""
    broadcast_forest = matrix.sparkSession.sparkContext.broadcast(forest)
    passthrough_schema = matrix.drop(*forest.features).schema

    def explain_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = np.column_stack(
                [batch[name].to_numpy() for name in broadcast_forest.value.features]
            )
            contribs = broadcast_forest.value.contributions(values)
            base_scores = np.full(len(batch), broadcast_forest.value.base_score)
            yield [
                *batch.select(passthrough_schema.names).columns,
                base_scores + contribs.sum(1),
                base_scores,
                *contribs.T,
            ]

    added_fields = (
        f"{name} double" for name in ("score", "base_score", *forest.features)
    )
    return map_batches(
        matrix, explain_batches, ", ".join([passthrough_schema.toDDL(), *added_fields])
    )
