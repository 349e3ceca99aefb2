"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A vector is randomly rotated and split into a few blocks, each with its own random codewords. Every
choice of one codeword per block is a filter direction, so there are far more filters than stored
codewords. A vector passes a filter if their inner product reaches a threshold. Similar vectors
often share a filter, and unrelated ones almost never do.

The filters of one code share codewords and so tend to miss the same pairs. Several independent
codes with short lists therefore reach a given recall with far fewer filters per vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from starcast.llm.arrays import ranges, lengths_to_segment_ids

MIN_BLOCK_DIMENSIONS = 16
MAX_CODEWORDS = 2048

# A code has this many filters per vector in the table, so false positives per vector stay roughly
# constant as the table grows. On average a vector passes LIST_SIZE of a code's filters.
FILTERS_PER_VECTOR = 256
LIST_SIZE = 6

CALIBRATION_PAIRS = 2000
MAX_CODES = 500


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """A rotation, ``codewords[block, dimension, word]`` and the inner product threshold ``cap``."""

    rotation: np.ndarray
    codewords: np.ndarray
    cap: float = 1.0

    @classmethod
    def random(
        cls, dimensions: int, n_filters: float, rng: np.random.Generator
    ) -> ProductCode:
        """Generate a random code with at least ``n_filters`` unit-length filter directions."""
        n_blocks = max(2, math.ceil(math.log(n_filters, MAX_CODEWORDS)))
        n_words = math.ceil(n_filters ** (1 / n_blocks))
        block_dim = max(MIN_BLOCK_DIMENSIONS, -(-dimensions // n_blocks))
        rotation = np.linalg.qr(rng.normal(size=(n_blocks * block_dim, dimensions)))[
            0
        ].T
        codewords = unit_rows(
            rng.normal(size=(n_blocks * n_words, block_dim))
        ) / math.sqrt(n_blocks)
        return cls(rotation, codewords.reshape(n_blocks, n_words, block_dim).mT)

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return ``scores[block, vector, word]``; a filter's inner product is a sum over blocks."""
        n_blocks, block_dim, _ = self.codewords.shape
        return (unit_vectors @ self.rotation).reshape(-1, n_blocks, block_dim).swapaxes(
            0, 1
        ) @ self.codewords

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each vector passes, and the count per vector.

        A vector's closest filter comes first, and is included even if the vector lies in no cap.
        """
        return _list_decode(
            *_sort_scores_descending(self.block_scores(unit_vectors)), self.cap
        )


def _sort_scores_descending(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=2)
    return np.take_along_axis(scores, order, axis=2), order


def _list_decode(
    scores: np.ndarray, word_ids: np.ndarray, cap: float
) -> tuple[np.ndarray, ...]:
    """Extend codeword prefixes block by block, pruning those whose best completion is below ``cap``.

    Every retained prefix yields a result, so the work is proportional to the output size.
    """
    _, n_vectors, n_words = scores.shape
    vector_ids = np.arange(n_vectors)
    filter_ids = np.zeros(n_vectors, np.int64)
    slack = np.maximum(scores[:, :, 0].sum(axis=0) - cap, 0)
    for block_scores, block_word_ids in zip(scores, word_ids):
        losses = block_scores[:, :1] - block_scores
        # Losses are below 2, so offsetting rows by 4 lets them be searched as one sorted array.
        offset_losses = (losses + 4 * np.arange(n_vectors)[:, None]).ravel()
        counts = (
            np.searchsorted(offset_losses, slack + 4 * vector_ids, "right")
            - vector_ids * n_words
        )
        parents = lengths_to_segment_ids(counts)
        ranks = ranges(0, counts)
        vector_ids = vector_ids[parents]
        slack = np.maximum(slack[parents] - losses[vector_ids, ranks], 0)
        filter_ids = filter_ids[parents] * n_words + block_word_ids[vector_ids, ranks]
    return filter_ids, np.bincount(vector_ids, minlength=n_vectors)


def _calibrate_cap(
    code: ProductCode, unit_vectors: np.ndarray, list_size: int
) -> float:
    """Lower the cap threshold until the vectors pass ``list_size`` filters on average."""
    scores, word_ids = _sort_scores_descending(code.block_scores(unit_vectors))
    cap = float(scores[:, :, 0].sum(axis=0).max())
    while len(_list_decode(scores, word_ids, cap)[0]) < list_size * len(unit_vectors):
        cap *= 0.993
    return cap


@dataclass(frozen=True)
class FilterFamily:
    """Independent product codes of the same shape, with disjoint filter ids."""

    codes: tuple[ProductCode, ...]

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.codes[0].rotation)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``ProductCode.decode`` for every code and concatenate the results per vector."""
        id_lists, counts = zip(*(code.decode(unit_vectors) for code in self.codes))
        filter_ids = np.concatenate(
            [ids * len(id_lists) + i for i, ids in enumerate(id_lists)]
        )
        vector_ids = np.concatenate([lengths_to_segment_ids(sizes) for sizes in counts])
        return filter_ids[np.argsort(vector_ids, kind="stable")], np.sum(counts, axis=0)


def calibrate_filters(
    n_vectors: int, dimensions: int, min_cosine: float, recall: float, seed: int
) -> FilterFamily:
    """Generate enough codes for pairs at exactly ``min_cosine`` to reach the target ``recall``.

    Rotations are random, so the collision probability depends only on a pair's angle and simulated
    pairs are representative of any data. More similar pairs are more likely to collide.
    """
    rng = np.random.default_rng(seed)
    n_filters = max(n_vectors, 1000) * FILTERS_PER_VECTOR
    trial_code = ProductCode.random(dimensions, n_filters, rng)
    trial_code = replace(trial_code, rotation=np.eye(trial_code.rotation.shape[1]))
    left, noise = map(
        unit_rows, rng.normal(size=(2, CALIBRATION_PAIRS, len(trial_code.rotation)))
    )
    orthogonal = unit_rows(noise - left * np.vecdot(left, noise)[:, None])
    right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
    trial_code = replace(
        trial_code, cap=_calibrate_cap(trial_code, left[:500], LIST_SIZE)
    )
    filter_pair_keys = (
        filter_ids * CALIBRATION_PAIRS + lengths_to_segment_ids(counts)
        for filter_ids, counts in map(trial_code.decode, (left, right))
    )
    n_collisions = len(np.unique(np.intersect1d(*filter_pair_keys) % CALIBRATION_PAIRS))
    # Conservative estimate: two standard errors below the simulated collision rate.
    collision_prob = (n_collisions - 2 * math.sqrt(n_collisions)) / CALIBRATION_PAIRS
    if (1 - collision_prob) ** MAX_CODES > 1 - recall:
        raise ValueError(
            f"cap filters cannot find {recall:.1%} of pairs at cosine {min_cosine}"
        )
    n_codes = math.ceil(math.log(1 - recall, 1 - collision_prob))
    codes = (ProductCode.random(dimensions, n_filters, rng) for _ in range(n_codes))
    return FilterFamily(tuple(replace(code, cap=trial_code.cap) for code in codes))
