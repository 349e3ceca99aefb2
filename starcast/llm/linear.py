"""Sparse linear models over hashed text features, with a cumulative logit link.

The probability that a text's grade exceeds ``k`` is ``sigmoid(weights . features - threshold[k])``.
With two grades this is logistic regression. Spark draws and featurises a bounded sample, the model
is fitted on that sample, and tasks then score any number of texts with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import to_list_array
from starcast.llm.tasks import select_id_and_text, slice_batches, repartition_if_small
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.sources.storage import materialize, release
from starcast.sources.tables import create_literal_df

FEATURE_BITS = 24

# Minimum score statistic for a feature to be included in the fit (chi-squared, p = 0.01).
MIN_ASSOCIATION = 6.63
MAX_FEATURES = 50_000

# Steps per stage: a short fit selects features via the L1 penalty, a longer one fits their weights.
FIT_STEPS = (60, 240)

# Features are screened in ranges of this many bits, which keeps the working arrays small.
_RANGE_BITS = 20
_RANGE_MASK = (1 << _RANGE_BITS) - 1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: parallel arrays with one element per non-zero entry."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, n_rows: int, rows: np.ndarray, hashes: np.ndarray) -> SparseRows:
        """Build a matrix of feature counts per row, given one 64-bit hash per occurrence."""
        features = (hashes >> (64 - FEATURE_BITS)).astype(np.int64)
        keys, counts = np.unique(rows << FEATURE_BITS | features, return_counts=True)
        return cls(n_rows, keys >> FEATURE_BITS, keys % (1 << FEATURE_BITS), counts)

    def restricted(self, features: np.ndarray) -> SparseRows:
        """Select the given sorted features and reindex them from 0."""
        # Prefilter with a small lookup table so that most entries skip the binary search.
        prefilter = np.zeros(1 << _RANGE_BITS, bool)
        prefilter[features & _RANGE_MASK] = True
        candidates = np.flatnonzero(prefilter[self.features & _RANGE_MASK])
        indices = np.searchsorted(features, self.features[candidates])
        found = np.append(features, -1)[indices] == self.features[candidates]
        rows = self.rows[candidates[found]].astype(np.intp)
        values = self.values[candidates[found]]
        return SparseRows(self.n_rows, rows, indices[found], values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.features] * self.values, self.n_rows)


Featuriser = Callable[[Sequence[str]], SparseRows]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class CumulativeLogit:
    """An ordinal model with feature weights shared by all grades, and increasing thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def margins(self, matrix: SparseRows) -> np.ndarray:
        """Return each row's linear predictor, before the thresholds are applied."""
        return matrix.restricted(self.features).times(self.weights)

    def exceedance(self, matrix: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and each grade ``k`` except the highest."""
        return sigmoid(self.margins(matrix)[:, None] - self.thresholds)


@dataclass(frozen=True)
class SampleBounds:
    """Training sample limits: the number of documents and of non-zero entries (12 bytes each)."""

    max_rows: int = 30_000
    max_entries: int = 8_000_000


@dataclass(frozen=True)
class Sample:
    """Featurised documents with their labels, and weights that correct for stratified sampling."""

    matrix: SparseRows
    labels: np.ndarray
    weights: np.ndarray


def _sample_stratified_ids(
    labels: DataFrame, stratum_counts: dict[int, int], max_rows: int
) -> DataFrame:
    """Sample about equally many ids per stratum, with a priority in [0, 1) for downsampling."""
    quota = max_rows / max(1, len(stratum_counts))
    rates = [
        (stratum, min(1.0, quota / size)) for stratum, size in stratum_counts.items()
    ]
    rates_df = create_literal_df(labels.sparkSession, rates, "stratum int, rate double")
    uniform = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    return (
        labels.join(F.broadcast(rates_df), "stratum")
        .select("doc_id", "label", (uniform / F.col("rate")).alias("priority"))
        .where("priority < 1")
        .groupBy("doc_id", "priority")
        .agg(F.max("label").alias("label"))
        .orderBy("priority")
        .limit(max_rows)
    )


def _deduplicate_and_cap_sample(
    sample_df: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Deduplicate rows by features and label, then truncate to ``bounds`` in priority order."""
    deduplicated_df = sample_df.groupBy(F.xxhash64("features", "values", "label")).agg(
        F.min(F.struct("priority", "row", F.size("features").alias("entries"))).alias(
            "first"
        )
    )
    sizes = (
        deduplicated_df.select("first.*")
        .orderBy("priority")
        .limit(bounds.max_rows)
        .toArrow()
    )
    within_limit = np.cumsum(sizes["entries"].to_numpy()) <= bounds.max_entries
    row_ids_df = sample_df.sparkSession.createDataFrame(
        sizes.filter(within_limit).select(["row"])
    )
    return sample_df.join(F.broadcast(row_ids_df), "row", "left_semi")


def _collect_sample(sample_df: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample to the driver as NumPy arrays, so that Arrow retains no second copy."""
    table = sample_df.select("label", "features", "values").toArrow()
    lengths = pc.list_value_length(table["features"]).to_numpy()
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = np.repeat(np.arange(len(table), dtype=np.int32), lengths)
    return SparseRows(len(table), rows, features, values), table["label"].to_numpy()


def draw_sample(
    docs: DataFrame, labels: DataFrame, featurise: Featuriser, bounds: SampleBounds
) -> Sample:
    """Collect a bounded sample of the documents listed in ``labels`` as ``(doc_id, label)``.

    The sample is stratified by label, rounded to whole grades, so that rare grades are represented.
    Sampling is deterministic by id. Duplicates count once, and an id with several labels takes the
    highest.
    """
    labels = labels.dropna().withColumn(
        "stratum", F.floor(F.col("label") + 0.5).cast("int")
    )
    stratum_counts = dict(labels.groupBy("stratum").count().collect())
    ids_df = F.broadcast(
        _sample_stratified_ids(labels, stratum_counts, bounds.max_rows)
    )

    def featurise_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            matrix = featurise(batch["text"].to_pylist())
            lengths = np.bincount(matrix.rows, minlength=matrix.n_rows)
            list_columns = to_list_array(matrix.features, lengths), to_list_array(
                matrix.values, lengths
            )
            yield [batch["priority"], batch["label"], *list_columns]

    schema = "priority double, label double, features array<int>, values array<float>"
    features_df = map_batches(
        select_id_and_text(repartition_if_small(docs)).join(ids_df, "doc_id"),
        featurise_batches,
        schema,
    )
    sample_df = materialize(
        features_df.withColumn("row", F.monotonically_increasing_id())
    )
    matrix, sample_labels = _collect_sample(
        _deduplicate_and_cap_sample(sample_df, bounds)
    )
    release(sample_df)
    strata, inverse, sizes = np.unique(np.floor(sample_labels + 0.5), False, True, True)
    weights = (np.array([stratum_counts[int(stratum)] for stratum in strata]) / sizes)[
        inverse
    ]
    weights *= len(weights) / max(1.0, weights.sum())
    return Sample(matrix, sample_labels, weights)


def _screen_features(sample: Sample, grades: np.ndarray) -> np.ndarray:
    """Screen features with a score test against the null model (Fan and Lv, 2008)."""
    matrix = sample.matrix
    z_scores = (grades - grades.mean()) / max(grades.std(), 1e-6)
    candidates = []
    for high_bits in range(1 << (FEATURE_BITS - _RANGE_BITS)):
        entries = np.flatnonzero(matrix.features >> _RANGE_BITS == high_bits)
        low_bits = matrix.features[entries] & _RANGE_MASK
        values = matrix.values[entries]
        covariance = np.bincount(low_bits, z_scores[matrix.rows[entries]] * values)
        statistic = covariance**2 / np.maximum(np.bincount(low_bits, values**2), 1e-30)
        significant = np.flatnonzero(statistic >= MIN_ASSOCIATION)
        candidates.append(
            (high_bits << _RANGE_BITS | significant, statistic[significant])
        )
    features, statistics = map(np.concatenate, zip(*candidates))
    return np.sort(features[np.argsort(-statistics, kind="stable")[:MAX_FEATURES]])


def link_gradient(
    margins: np.ndarray, thresholds: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy gradient w.r.t. ``margin - threshold``, per row and threshold."""
    exceedance = sigmoid(margins[:, None] - thresholds)
    grade_probs = -np.diff(exceedance, prepend=1.0, append=0.0)
    return (
        -np.diff(targets / np.maximum(grade_probs, 1e-15))
        * exceedance
        * (1 - exceedance)
    )


def _run_proximal_adam(
    matrix: SparseRows,
    targets: np.ndarray,
    model: CumulativeLogit,
    l1: float,
    n_steps: int,
) -> CumulativeLogit:
    """Run proximal Adam from ``model`` with learning rate decay, then drop zero-weight features."""
    matrix = matrix.restricted(model.features)
    n_weights = len(model.features)
    params = np.concatenate((model.weights, model.thresholds))
    weights = params[:n_weights]
    thresholds = params[n_weights:]
    min_offsets = 1e-3 * np.arange(len(thresholds))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, n_steps + 1):
        link_grads = link_gradient(matrix.times(weights), thresholds, targets)
        entry_grads = link_grads.sum(axis=1)[matrix.rows] * matrix.values
        gradient = np.append(
            np.bincount(matrix.features, entry_grads, n_weights),
            -link_grads.sum(axis=0),
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            0.5
            * (1 - step / n_steps)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params -= step_size * first_moment / (1 - 0.8**step)
        weights -= np.clip(
            weights, -l1 * step_size[:n_weights], l1 * step_size[:n_weights]
        )
        thresholds[:] = np.maximum.accumulate(thresholds - min_offsets) + min_offsets
    return CumulativeLogit(
        model.features[weights != 0], weights[weights != 0], thresholds.copy()
    )


def fit_cumulative_logit(
    sample: Sample, targets: np.ndarray, l1: float
) -> CumulativeLogit:
    """Fit the model by minimising cross-entropy plus an L1 penalty of strength ``l1``.

    ``targets`` holds a probability for every row and grade, so soft labels are supported. Empty
    input returns a model that predicts grade 0 for every text.
    """
    n_rows, n_grades = targets.shape
    if not n_rows:
        return CumulativeLogit(
            np.zeros(0, int), np.zeros(0), np.full(n_grades - 1, np.inf)
        )
    features = _screen_features(sample, targets @ np.arange(n_grades))
    weighted_targets = targets * sample.weights[:, None]
    cumulative_counts = np.cumsum(weighted_targets.sum(axis=0) + 0.5)
    thresholds = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    model = CumulativeLogit(features, np.zeros(len(features)), thresholds)
    for n_steps in FIT_STEPS:
        model = _run_proximal_adam(sample.matrix, weighted_targets, model, l1, n_steps)
    return model
