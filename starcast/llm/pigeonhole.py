"""Hamming search planning with the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split 64 bits into ``m`` parts and give each a threshold of -1 or more, such that the thresholds sum
to ``d - m + 1``. Two values within Hamming distance ``d`` are then within the threshold on at least
one part, and a part with -1 need not be probed at all. Thresholds are chosen per value, so each
value can avoid the parts where it falls into a hot bucket. Grouping correlated bits confines this
skew to a few parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.tasks import sum_batch_counts

N_BITS = 64
GROUP_BITS = 16
N_GROUPS = N_BITS // GROUP_BITS

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64
PROBES_PER_STEP = 1 << 19


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, N_BITS)


def group_correlated_bits(cooccurrence: np.ndarray, n_values: int) -> np.ndarray:
    """Greedily form equal-sized groups of correlated bits from pairwise co-occurrence counts."""
    frequencies = cooccurrence / max(1, n_values)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = (
        np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(N_BITS))
    )
    unassigned, order = list(range(N_BITS)), []
    while unassigned:
        if group := order[len(order) - len(order) % GROUP_BITS :]:
            scores = abs_correlation[np.ix_(unassigned, group)].sum(axis=1)
        else:
            scores = abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1)
        order.append(unassigned.pop(int(scores.argmax())))
    return np.reshape(order, (N_GROUPS, GROUP_BITS))


def _extract_group_values(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Extract the integer value of each bit group, as one row per group."""
    regrouped = np.packbits(
        unpack_bits(values).take(groups.ravel(), axis=1), bitorder="little"
    )
    return regrouped.view("<u2").reshape(-1, N_GROUPS).T.astype(np.int64)


def _shares_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of values at each exact distance, as ``[group, distance, group value]``."""
    shares = np.zeros((N_GROUPS, max_distance + 1, 1 << GROUP_BITS), np.float32)
    shares[:, 0] = histograms / max(1, histograms[0].sum())
    for bit in range(GROUP_BITS):
        shares[:, 1:] += shares[:, :-1].take(
            np.arange(1 << GROUP_BITS) ^ (1 << bit), axis=2
        )
    return shares


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose the minimum-cost valid thresholds for every value by dynamic programming.

    ``costs[part, t + 1, value]`` is the cost of threshold ``t``, from -1 to the search distance.
    Returns ``thresholds[part, value]``.
    """
    n_parts, n_choices, n_values = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: total + 1] + min_costs[total::-1] for total in range(n_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.empty((n_parts, n_values), np.int64)
    remaining = np.full(n_values, n_choices - 1)
    for part in range(n_parts - 1, 0, -1):
        allocation[part] = backpointers[part - 1][remaining, np.arange(n_values)]
        remaining -= allocation[part]
    allocation[0] = remaining
    return allocation - 1


@cache
def _bit_flip_masks(n_bits: int, distance: int) -> np.ndarray:
    """Return all masks with exactly ``distance`` of the lowest ``n_bits`` bits set."""
    return np.array(
        [sum(1 << b for b in bits) for bits in combinations(range(n_bits), distance)]
    )


@dataclass(frozen=True)
class HammingPlan:
    """Bit groups and their distance statistics. A part is one group or two adjacent groups."""

    max_distance: int
    n_values: int
    groups: np.ndarray
    shares: np.ndarray
    n_parts: int = N_GROUPS

    @property
    def part_bits(self) -> int:
        """The number of bits per part."""
        return N_BITS // self.n_parts

    def _probe_counts(self) -> np.ndarray:
        return np.cumsum(
            [math.comb(self.part_bits, t) for t in range(self.max_distance + 1)]
        )

    def _costs(self, shares: np.ndarray) -> np.ndarray:
        """Return probe plus candidate cost per threshold, from ``shares[part, distance, value]``."""
        costs = PROBE_COST * self._probe_counts()[
            :, None
        ] + self.n_values * shares.cumsum(axis=1)
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))

    def typical_cost(self) -> float:
        """Estimate the search cost for one value, assuming uniformly distributed values."""
        uniform_shares = np.diff(self._probe_counts(), prepend=0) / 2.0**self.part_bits
        costs = self._costs(np.tile(uniform_shares[:, None], (self.n_parts, 1, 1)))
        return costs[
            np.arange(self.n_parts), allocate_thresholds(costs)[:, 0] + 1
        ].sum()

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return each value's threshold per part, assuming the groups in a part are independent."""
        group_values = _extract_group_values(values, self.groups)
        shares = np.array(
            [table[:, keys] for table, keys in zip(self.shares, group_values)]
        )
        if self.n_parts < N_GROUPS:
            low, high = shares[::2], shares[1::2]
            distances = range(self.max_distance + 1)
            convolved = [
                (low[:, : t + 1] * high[:, t::-1]).sum(axis=1) for t in distances
            ]
            shares = np.stack(convolved, axis=1)
        return allocate_thresholds(self._costs(shares))

    def visits(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of value indices, bucket ids, bucket membership flags and probe flags."""
        keys = _extract_group_values(values, self.groups)
        if self.n_parts < N_GROUPS:
            keys = keys[::2] | keys[1::2] << GROUP_BITS
        for part, thresholds in enumerate(self.thresholds(values)):
            home_buckets = keys[part] | part << self.part_bits
            yield np.arange(len(values)), home_buckets, np.ones(
                len(values), bool
            ), thresholds >= 0
            for distance in range(
                1, min(self.part_bits, thresholds.max(initial=0)) + 1
            ):
                masks = _bit_flip_masks(self.part_bits, distance)
                rows = np.flatnonzero(thresholds >= distance)
                for chunk in np.array_split(
                    rows, -(-len(rows) * len(masks) // PROBES_PER_STEP)
                ):
                    buckets = (home_buckets[chunk, None] ^ masks).ravel()
                    is_probe = np.ones(len(buckets), bool)
                    yield np.repeat(chunk, len(masks)), buckets, ~is_probe, is_probe


def plan_search(fingerprints_df: DataFrame, max_distance: int) -> HammingPlan:
    """Build a search plan in two passes over the ``fingerprint`` column.

    The plan affects cost, not results. Four narrow parts need few probes, but their buckets grow
    with the table. Above about 60 million values, two wide parts are cheaper.
    """

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrence, n_values = sum_batch_counts(
        fingerprints_df, count_bit_pairs, N_BITS * N_BITS + 1
    )
    groups = group_correlated_bits(np.reshape(cooccurrence, (N_BITS, N_BITS)), n_values)

    def count_group_values(batch: pa.RecordBatch) -> np.ndarray:
        group_values = _extract_group_values(batch["fingerprint"].to_numpy(), groups)
        bins = group_values | np.arange(N_GROUPS)[:, None] << GROUP_BITS
        return np.bincount(bins.ravel(), minlength=N_GROUPS << GROUP_BITS)

    histograms = sum_batch_counts(
        fingerprints_df, count_group_values, N_GROUPS << GROUP_BITS
    ).reshape(N_GROUPS, -1)
    shares = _shares_by_distance(histograms, max_distance)
    narrow_plan = HammingPlan(max_distance, int(n_values), groups, shares)
    return min(
        narrow_plan,
        replace(narrow_plan, n_parts=N_GROUPS // 2),
        key=HammingPlan.typical_cost,
    )
