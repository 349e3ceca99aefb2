"""Cached, bit-packed training rows and the Spark jobs that aggregate their residuals.

Histograms are stored as complex numbers: the real part holds the residual sum and the imaginary
part holds the row count, so a single addition updates both.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcast.models.draws import derive_split_sample_seed
from starcast.operators.batches import Batches, Columns, map_batches, settle_worker
from starcast.operators.joins import join_lookups, hint_shuffle_hash
from starcast.operators.matrix import Matrix, MatrixParts, to_joined_matrix
from starcast.operators.scaling import MISSING_FILL_VALUE, scale_features
from starcast.sources.storage import materialize, ensure_shared_root

# MLlib defaults: bins per feature, and the sample size used to compute quantile bin edges.
N_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000

# Each task returns a set of histograms per tree level, so the task count scales with sqrt(rows).
MIN_TASK_ROWS = 30_000
MAX_TASK_ROWS = 6_000_000

# Approximate rows per block, chosen so that the working arrays fit in the CPU cache.
BLOCK_ROWS = 60_000
TREES_PER_CHECKPOINT = 10

# Above this task count, histograms are pre-aggregated on the executors.
MAX_COLLECTED_TASKS = 32

# For the first nodes of a tree, a full column scan is faster than a per-row lookup.
_MAX_SCANNED_NODES = 15

# Maximum cells in a joint (multi-feature) histogram, which should also fit in the CPU cache.
_MAX_JOINT_CELLS = 18_000

# Sentinel bin for non-finite values.
_NO_BIN = 255

Thresholds = Mapping[str, np.ndarray]


class BinLayout(NamedTuple):
    """The word index, bit offset and bit width of each feature's bin in a row of 32-bit words."""

    word: list[int]
    shift: list[int]
    bits: list[int]

    @classmethod
    def of(cls, thresholds: Thresholds) -> BinLayout:
        """Build a layout by filling words sequentially, widest features first."""
        bits = [max(1, len(edges)).bit_length() for edges in thresholds.values()]
        word = [0] * len(bits)
        shift = [0] * len(bits)
        bit_offset = 0
        for column in sorted(range(len(bits)), key=lambda column: -bits[column]):
            if bit_offset % 32 + bits[column] > 32:
                bit_offset += -bit_offset % 32
            word[column], shift[column] = divmod(bit_offset, 32)
            bit_offset += bits[column]
        return cls(word, shift, bits)

    @property
    def n_words(self) -> int:
        """The number of 32-bit words per row."""
        return max(self.word) + 1

    @property
    def n_bins(self) -> int:
        """The histogram size needed to hold the bins of any feature."""
        return 1 << max(self.bits)

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Bit-pack an ``(n_features, n_rows)`` bin array into an ``(n_words, n_rows)`` array."""
        words = np.zeros((self.n_words, bins.shape[1]), np.uint32)
        for feature_bins, word, shift in zip(bins, self.word, self.shift, strict=True):
            words[word] |= feature_bins.astype(np.uint32) << shift
        return words

    def bundles(self, columns: Sequence[int], n_nodes: int) -> list[list[int]]:
        """Group adjacent features into bundles small enough to share one joint histogram."""
        bundles, prev_end, n_cells = [], None, 0
        for word, shift, column in sorted(
            (self.word[c], self.shift[c], c) for c in columns
        ):
            if (word, shift) != prev_end or n_cells << self.bits[
                column
            ] > _MAX_JOINT_CELLS:
                bundles.append([])
                n_cells = n_nodes
            bundles[-1].append(column)
            prev_end = (word, shift + self.bits[column])
            n_cells = n_cells << self.bits[column]
        return bundles


class TreeSplits(NamedTuple):
    """A tree's nodes in level order. For a leaf, ``column`` is -1 and ``left`` is its own index.

    A row goes to ``left`` if its bin in ``column`` is at most ``cut``, otherwise to ``left + 1``.
    """

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray

    @classmethod
    def leaves(cls, first_id: int, count: int, depth: int) -> TreeSplits:
        """Create ``count`` leaf nodes with consecutive IDs starting at ``first_id``."""
        columns = np.full(count, -1, np.int16)
        cuts = np.full(count, 255, np.uint8)
        node_ids = np.arange(first_id, first_id + count, dtype=np.int32)
        return cls(columns, cuts, node_ids, np.full(count, depth, np.int8))

    def leaves_of(self, words: np.ndarray, layout: BinLayout) -> np.ndarray:
        """Return the leaf index for each row in a block."""
        n_rows = words.shape[1]
        is_split = self.column >= 0
        word, shift, bits = np.array(layout)[:, self.column]
        conditions = word * n_rows, (1 << bits) - 1 << shift, self.cut << shift
        node_table = np.column_stack([*(is_split * conditions), self.left]).astype(
            np.uint32
        )
        words = words.ravel()
        nodes = np.zeros(n_rows, np.uint8)
        for node in np.flatnonzero(is_split[:_MAX_SCANNED_NODES]).tolist():
            start, mask, limit, left = node_table[node].tolist()
            goes_right = (words[start : start + n_rows] & mask > limit).view(np.uint8)
            nodes += (nodes == node).view(np.uint8) * (goes_right + (left - node))
        if len(self.column) > _MAX_SCANNED_NODES:
            row_indices = np.arange(n_rows, dtype=np.uint32)
            for _ in range(self.depth[_MAX_SCANNED_NODES], self.depth[-1]):
                start, mask, limit, left = node_table.take(nodes, 0).T
                nodes = left + (words.take(start + row_indices) & mask > limit)
        return nodes.astype(np.intp)


def _compute_bin_edges(values: np.ndarray, n_expected: float) -> np.ndarray:
    """Compute equal-frequency bin edges, inferring the zero count from ``n_expected``."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 1e-9:
        index = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, index, 0)
        counts = np.insert(1.0 * counts, index, n_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= N_BINS:
        return midpoints
    cum_counts, edges = np.cumsum(counts).tolist(), []
    target = stride = n_expected / N_BINS
    for midpoint, prev_count, next_count in zip(midpoints, cum_counts, cum_counts[1:]):
        if abs(prev_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _sample_threshold_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample via the JVM RDD, as ``DataFrame.sample`` would select different rows than MLlib."""
    spark = rows.sparkSession
    sampled_rdd = rows._jdf.javaRDD().sample(
        False, fraction, derive_split_sample_seed(seed)
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def find_thresholds(
    rows: Matrix,
    n_rows: int,
    features: Sequence[str],
    seed: int,
    line_no_df: DataFrame | None = None,
) -> Thresholds:
    """Compute each feature's candidate split thresholds, matching MLlib's for the same rows.

    The result depends on the partitioning and row order of ``rows``, or of ``line_no_df`` if given.
    """
    fraction = min(1.0, THRESHOLD_SAMPLE_ROWS / n_rows)
    if line_no_df is None:
        sample_df = _sample_threshold_rows(
            to_joined_matrix(rows).select(*features), fraction, seed
        )
    else:
        line_no_df = F.broadcast(
            materialize(_sample_threshold_rows(line_no_df, fraction, seed))
        )
        rows = (
            to_joined_matrix(rows.only(line_no_df))
            if isinstance(rows, MatrixParts)
            else rows
        )
        grouped = rows.join(line_no_df, "line_no", "left_semi").groupBy("line_no")
        values_df = grouped.agg(F.max(F.struct(*features)).alias("values"))
        sample_df = values_df.join(line_no_df, "line_no").select("values.*")
    table = sample_df.toArrow()
    return {
        name: _compute_bin_edges(table[name].to_numpy(), fraction * n_rows)
        for name in features
    }


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks with a serializer batch size of 1, so ``zip`` need not reserialize them."""
    unbatched = blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _bins(batch: pa.RecordBatch, thresholds: Thresholds) -> np.ndarray:
    """Return ``(n_features, n_rows)`` bin indices: the number of thresholds below each value."""
    bins = np.zeros((len(thresholds), len(batch)), np.uint8)
    for feature_bins, (name, edges) in zip(bins, thresholds.items()):
        values = batch[name].to_numpy(zero_copy_only=False)
        (values > edges[:, None]).view(np.uint8).sum(0, np.uint8, feature_bins)
        feature_bins[~np.isfinite(values)] = _NO_BIN
    return bins


def _bin_profiles(profiles: DataFrame, key: str, thresholds: Thresholds) -> DataFrame:
    def bin_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            buffers = [None, pa.py_buffer(_bins(batch, thresholds).T.tobytes())]
            bins = pa.Array.from_buffers(
                pa.binary(len(thresholds)), len(batch), buffers
            )
            yield [batch[key], bins]

    schema = f"{key} string, {key}_bins binary"
    return materialize(
        map_batches(profiles.select(key, *thresholds), bin_batches, schema)
    )


def _join_binned_profiles(
    parts: MatrixParts, thresholds: Thresholds
) -> tuple[DataFrame, list[str]]:
    """Bin and join profiles. Return ``stars`` and ``bins`` (a byte per feature), and bin order."""
    lookups, bin_columns, order = {}, [], []
    for key, profiles in parts.profiles.items():
        if profile_thresholds := {
            name: thresholds[name] for name in profiles.columns if name in thresholds
        }:
            lookups[key] = hint_shuffle_hash(
                _bin_profiles(
                    scale_features(profiles, parts.ranges), key, profile_thresholds
                )
            )
            default_bins = _bins(
                pa.record_batch(
                    dict.fromkeys(profile_thresholds, [MISSING_FILL_VALUE])
                ),
                profile_thresholds,
            )
            bin_columns.append(F.coalesce(f"{key}_bins", F.lit(default_bins.tobytes())))
            order += profile_thresholds
    rows = join_lookups(parts.rows, lookups, counts=parts.counts)
    return rows.select("stars", F.concat(*bin_columns).alias("bins")), order


def _extract_joined_bins(
    order: Sequence[str], batch: pa.RecordBatch, thresholds: Thresholds
) -> np.ndarray:
    """Decode a batch from :func:`_join_binned_profiles` into the output format of :func:`_bins`."""
    column = batch["bins"].cast(pa.binary(len(order)))
    width = len(order)
    bins = np.frombuffer(
        column.buffers()[1], np.uint8, len(batch) * width, column.offset * width
    )
    return bins.reshape(-1, width).T[[order.index(name) for name in thresholds]]


def score_binned_rows(
    parts: MatrixParts,
    thresholds: Thresholds,
    models: Mapping[str, Sequence[tuple[TreeSplits, np.ndarray]]],
) -> DataFrame:
    """Return ``stars`` and a score column per model, given as ``(splits, leaf values)`` pairs.

    The joins shuffle one byte per feature, and each tree is evaluated on a whole batch at once.
    """
    (rows, order), layout = _join_binned_profiles(parts, thresholds), BinLayout.of(
        thresholds
    )
    broadcast_models = rows.sparkSession.sparkContext.broadcast(list(models.values()))

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bins = _extract_joined_bins(order, batch, thresholds)
            if (bins == _NO_BIN).any():
                raise ValueError("features must be finite numbers")
            words = layout.pack(bins)
            scores = [
                sum(
                    values.take(splits.leaves_of(words, layout))
                    for splits, values in trees
                )
                for trees in broadcast_models.value
            ]
            yield [batch["stars"], *scores]

    return map_batches(
        rows, score_batches, ", ".join(f"{name} double" for name in ("stars", *models))
    )


def _pack_block(
    layout: BinLayout, parts: Sequence[Row]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed batches into a block. Every job reads the labels, so use float16 if lossless."""
    words = [
        np.frombuffer(part.words, np.uint32).reshape(layout.n_words, -1)
        for part in parts
    ]
    stars = np.frombuffer(b"".join(part.stars for part in parts))
    with np.errstate(over="ignore"):
        stars_fp16 = stars.astype(np.float16)
    return np.hstack(words), stars_fp16 if np.array_equal(stars_fp16, stars) else stars


def _blocks(
    layout: BinLayout, parts: Iterable[Row]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += part.n_rows
        if n_rows >= BLOCK_ROWS:
            yield _pack_block(layout, buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield _pack_block(layout, buffer)


@dataclass(frozen=True)
class BinnedRows:
    """Cached ``(words, stars)`` blocks, packed using the :class:`BinLayout` of the thresholds."""

    thresholds: Thresholds
    blocks: RDD[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: Matrix, n_rows: int, thresholds: Thresholds) -> BinnedRows:
        """Replace each feature value with its bin index, then pack and cache the rows."""
        layout = BinLayout.of(thresholds)
        if isinstance(rows, MatrixParts):
            rows, order = _join_binned_profiles(rows, thresholds)
            get_bins = partial(_extract_joined_bins, order)
        else:
            rows, get_bins = rows.select(*thresholds, "stars"), _bins

        def pack_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                bins = get_bins(batch, thresholds)
                stars = batch["stars"].to_numpy(zero_copy_only=False).astype(float)
                if (bins == _NO_BIN).any() or not np.isfinite(stars).all():
                    raise ValueError("features and stars must be finite numbers")
                yield [[len(batch)], [layout.pack(bins).tobytes()], [stars.tobytes()]]

        ensure_shared_root(rows.sparkSession)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        target_tasks = max(2, math.isqrt(n_rows // MIN_TASK_ROWS))
        n_tasks = min(cores, target_tasks) * math.ceil(n_rows / cores / MAX_TASK_ROWS)
        packed_df = map_batches(
            rows, pack_batches, "n_rows int, words binary, stars binary"
        )
        blocks = _cache_blocks(
            packed_df.repartition(n_tasks).rdd.mapPartitions(partial(_blocks, layout))
        )
        # Recomputing the shuffle after a lost partition would misalign rows and their residuals.
        blocks.checkpoint()
        blocks.count()
        return cls(thresholds, blocks)

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self.blocks.unpersist()


def _compute_histograms(
    layout: BinLayout,
    columns: Sequence[int],
    splits: TreeSplits,
    nodes: np.ndarray,
    blocks: Iterable,
) -> np.ndarray:
    """Return flattened histograms per column and node, followed by each node's sum of squares."""
    settle_worker()
    bundles = layout.bundles(columns, len(nodes))
    sum_squares = np.zeros(len(nodes))
    widths = [sum(layout.bits[column] for column in bundle) for bundle in bundles]
    joint_hists = [np.zeros(len(nodes) << width, complex) for width in widths]
    node_to_slot = np.full(len(splits.left), len(nodes), np.uint32)
    node_to_slot[nodes] = np.arange(len(nodes))
    for (words, _), (residuals, _) in blocks:
        if len(node_to_slot) == 1:
            sum_squares += np.square(residuals).sum()
        else:
            slots = node_to_slot.take(splits.leaves_of(words, layout))
            rows = np.flatnonzero(slots < len(nodes))
            words, residuals, slots = (
                words.take(rows, 1),
                residuals.take(rows),
                slots.take(rows),
            )
            sum_squares += np.bincount(slots, residuals * residuals, len(nodes))
        offsets = {width: slots << width for width in set(widths) if len(nodes) > 1}
        increments = residuals + 1j
        for hist, (first_column, *_), width in zip(joint_hists, bundles, widths):
            indices = words[layout.word[first_column]] >> layout.shift[first_column]
            indices &= (1 << width) - 1
            if offsets:
                indices |= offsets[width]
            np.add.at(hist, indices.astype(np.intp), increments)
    flat = np.zeros((len(columns) * layout.n_bins + 1) * len(nodes), complex)
    sums = flat[: -len(nodes)].reshape(len(columns), len(nodes), layout.n_bins)
    for hist, (*leading_columns, last_column) in zip(joint_hists, bundles):
        for column in leading_columns:
            hist = hist.reshape(len(nodes), -1, 1 << layout.bits[column])
            sums[columns.index(column), :, : hist.shape[2]], hist = hist.sum(
                1
            ), hist.sum(2)
        sums[columns.index(last_column), :, : 1 << layout.bits[last_column]] = (
            hist.reshape(len(nodes), -1)
        )
    flat[-len(nodes) :] = sum_squares
    return flat


def _to_sparse_histograms(
    sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop empty cells, which dominate at deep tree levels, and downcast the counts."""
    is_nonzero = (sums.view(float) != 0).view(np.uint16) != 0
    values = sums.take(np.flatnonzero(is_nonzero))
    counts = values.imag.astype(np.min_scalar_type(int(values.imag.max(initial=0))))
    return np.packbits(is_nonzero), values.real.copy(), counts


class Residuals:
    """Per-row residuals of the trees fitted so far, cached alongside the binned rows.

    Histograms are computed for the given ``columns``.
    """

    def __init__(self, rows: BinnedRows, columns: Sequence[int] = ()) -> None:
        self.columns = columns
        self._blocks = rows.blocks
        self._layout = BinLayout.of(rows.thresholds)
        self._sum = partial(_compute_histograms, self._layout, columns)
        self._n_tasks = rows.blocks.getNumPartitions()
        self._n_trees = 0
        self._of_all_rows = None
        self._keep(rows.blocks.map(lambda block: (block[1].astype(float), None)))

    def _keep(self, state: RDD) -> None:
        self._state = _cache_blocks(state)
        self._with_rows = self._blocks.zip(self._state)

    def histograms(
        self, splits: TreeSplits, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(column, leaf, bin)`` histograms and sums of squares for the given leaves."""
        aggregate = partial(self._sum, splits, nodes)
        shape = (len(self.columns), len(nodes))
        n_cells = math.prod(shape) * self._layout.n_bins
        if len(splits.left) == 1 and self._of_all_rows is not None:
            sums = self._of_all_rows
        elif self._n_tasks > MAX_COLLECTED_TASKS:
            sums = self._with_rows.mapPartitions(
                lambda blocks: [aggregate(blocks)]
            ).treeReduce(add)
        else:
            sums = np.zeros(n_cells + len(nodes), complex)
            partition_hists = self._with_rows.mapPartitions(
                lambda blocks: [_to_sparse_histograms(aggregate(blocks))]
            )
            for nonzero_bitmap, totals, counts in partition_hists.collect():
                indices = np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
                np.add.at(sums, indices, totals + 1j * counts)
        return sums[:n_cells].reshape(*shape, -1), sums[n_cells:].real

    def subtract(
        self, splits: TreeSplits, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Subtract a tree's predictions. Return the old per-leaf and new total squared errors.

        The same Spark job also computes the root histograms for the next tree.
        """
        layout = self._layout
        aggregate_root = partial(self._sum, TreeSplits.leaves(0, 1, 0), np.arange(1))

        def update_residuals(block: tuple) -> tuple[np.ndarray, np.ndarray]:
            rows, (residuals, _) = block
            leaves = splits.leaves_of(rows[0], layout)
            updated = residuals - values.take(leaves)
            leaf_errors = np.bincount(leaves, residuals * residuals, len(values))
            return updated, np.append(
                aggregate_root([(rows, (updated, None))]).view(float), leaf_errors
            )

        previous_state = self._state
        self._keep(self._with_rows.map(update_residuals))
        self._n_trees += 1
        if self._n_trees % TREES_PER_CHECKPOINT == 0:
            self._state.checkpoint()
        totals = self._state.values().sum()
        previous_state.unpersist()
        self._of_all_rows = totals[: -len(values)].view(complex)
        return totals[-len(values) :].copy(), float(self._of_all_rows[-1].real)

    def close(self) -> None:
        """Unpersist the cached residuals."""
        self._state.unpersist()
