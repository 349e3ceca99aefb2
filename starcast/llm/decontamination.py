"""Detect benchmark contamination by approximate string matching (Rasmussen, Stoye and Myers, 2006).

Texts are normalised to lower-case alphanumeric words separated by single spaces. A passage is any
sufficiently long substring of a benchmark item. A document is contaminated by the item if one of
its substrings is within a passage's edit budget (maximum edit distance).

By the q-gram lemma, a passage of ``m`` characters and a match with ``k`` edits share at least
``m + 1 - q * (k + 1)`` q-grams, all on ``k + 1`` adjacent diagonals. The filter slides a window
along each diagonal band, and only item offsets whose window reaches that hit threshold are aligned.
The filter has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    ranges,
    lengths_to_segment_ids,
)
from starcast.llm.characters import CharBuffer
from starcast.llm.tasks import select_id_and_text, slice_batches, repartition_if_small
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.sources.storage import materialize

# Chunk sizes for counting q-gram hits and for aligning candidate regions.
HITS_PER_STEP = 1 << 21
REGIONS_PER_STEP = 1 << 13

_QGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DIAGONAL_BITS = 36
_MAIN_DIAGONAL = 1 << (_DIAGONAL_BITS - 1)
_SENTINEL_CODEPOINT = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that define a contamination match.

    Every substring of an item with at least ``passage_chars`` characters is a passage; a shorter
    item is a single passage. A passage's edit budget is ``edit_rate`` times its length, rounded
    down. Items shorter than ``min_chars``, such as a bare "yes", are ignored because they are not
    evidence of contamination. The q-gram size ``q`` affects only performance.
    """

    edit_rate: float = 0.1
    passage_chars: int = 80
    min_chars: int = 20
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_rate < 1
            or min(self.passage_chars, self.min_chars, self.q) < 1
        ):
            raise ValueError(
                "edit_rate must be at least 0 and below 1, and lengths at least 1"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)


def _hash_qgrams(codepoints: np.ndarray, q: int, n_bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so they cannot hide a match."""
    n_grams = max(0, len(codepoints) - q + 1)
    hashes = np.zeros(n_grams, np.uint32)
    for shift in range(q):
        hashes += codepoints[shift : shift + n_grams]
        hashes *= _QGRAM_HASH_MULTIPLIER
    return hashes >> (32 - n_bits)


def _hit_keys(items: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """Encode each hit as an integer key that sorts by item, then by diagonal."""
    return (items << _DIAGONAL_BITS) + _MAIN_DIAGONAL + diagonals


def _match_prefixes(
    patterns: np.ndarray,
    min_lengths: np.ndarray,
    max_lengths: np.ndarray,
    windows: np.ndarray,
    rule: MatchRule,
) -> np.ndarray:
    """Return the length and edit distance of each pattern's shortest matching prefix, or zeros.

    Each column is an independent banded alignment of a pattern against its window, over prefixes of
    ``min_lengths`` to ``max_lengths`` characters. Pattern character ``i`` may align with window
    characters ``i`` to ``i + len(windows) - len(patterns)``.
    """
    band_width = len(windows) - len(patterns) + 1
    budgets = rule.budgets(np.arange(len(patterns) + 1))
    matches = np.zeros((2, len(min_lengths)), np.int64)
    pending = np.arange(len(min_lengths))
    costs = np.zeros((band_width, len(pending)), np.min_scalar_type(len(windows) + 1))
    is_active = np.ones(len(pending), bool)
    for length in range(1, len(budgets)):
        deletion_costs = costs[1:] + 1
        costs += windows[:band_width] != patterns[0]
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for gap in (1 << bit for bit in range(int(budgets[-1]).bit_length())):
            np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
        patterns = patterns[1:]
        windows = windows[1:]
        edits = costs.min(axis=0)
        is_match = is_active & (length >= min_lengths) & (edits <= budgets[length])
        matches[0, pending[is_match]], matches[1, pending[is_match]] = (
            length,
            edits[is_match],
        )
        is_active &= (
            ~is_match & (length < max_lengths) & (edits <= budgets[max_lengths])
        )
        if not is_active.any():
            break
        if 4 * np.count_nonzero(is_active) <= len(is_active):
            state = (
                patterns,
                min_lengths,
                max_lengths,
                windows,
                pending,
                costs,
                is_active,
            )
            state = [values.compress(is_active, axis=-1) for values in state]
            patterns, min_lengths, max_lengths, windows, pending, costs, is_active = (
                state
            )
    return matches


class _BenchmarkItems:
    """Normalised benchmark items, stored as ranges of ``codes``, with passage length bounds."""

    def __init__(self, ids: np.ndarray, texts: Sequence[str], rule: MatchRule) -> None:
        normalised = CharBuffer.of(texts).folded()
        sizes = np.diff(normalised.offsets) - 1
        is_valid = sizes >= rule.min_chars
        self.rule, self.codes = rule, normalised.codes
        self.ids = ids[is_valid]
        self.starts = normalised.offsets[:-1][is_valid]
        self.sizes = sizes[is_valid]
        self.shortest = np.minimum(self.sizes, rule.passage_chars)
        # Longer passages need no search: if one matches, so does one of its halves.
        self.longest = np.minimum(self.sizes, 2 * rule.passage_chars - 1)
        self.budgets = rule.budgets(self.longest)

    def lengths_by_budget(
        self,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each edit budget, a mask of applicable items, and their min/max passage lengths."""
        budgets = self.rule.budgets(np.arange(self.longest.max(initial=0) + 1))
        for budget in range(budgets[-1] + 1):
            start, stop = np.searchsorted(budgets, (budget, budget + 1))
            min_lengths = np.maximum(self.shortest, start)
            max_lengths = np.minimum(self.longest, stop - 1)
            if (has_budget := min_lengths <= max_lengths).any():
                yield budget, has_budget, min_lengths, max_lengths

    def _excerpts(
        self, text: CharBuffer, regions: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Extract each region's ``size`` item characters and band text, padded by the budget."""
        doc_indices, items, bands, offsets = regions.T
        budgets = self.budgets[items]
        pattern_rows = np.arange(size)[:, None]
        patterns = self.codes.take(
            self.starts[items] + offsets + pattern_rows, mode="clip"
        )
        window_rows = np.arange(size + 3 * budgets.max())[:, None]
        positions = bands * (budgets + 1) - budgets + offsets + window_rows
        in_bounds = (positions >= text.offsets[doc_indices]) & (
            positions < text.offsets[doc_indices + 1] - 1
        )
        return patterns, np.where(
            in_bounds, text.codes.take(positions, mode="clip"), _SENTINEL_CODEPOINT
        )

    def sift(
        self, text: CharBuffer, runs: np.ndarray, run_lengths: np.ndarray, q: int
    ) -> np.ndarray:
        """Expand offset runs into the regions that also satisfy the q-gram lemma for this ``q``."""
        span = (run_lengths - 1 + self.longest[runs[:, 1]]).max()
        patterns, windows = self._excerpts(text, runs, span)
        is_shared = np.zeros((span - q + 1, len(runs)), bool)
        for diagonal in range(len(windows) - span + 1):
            is_equal = patterns == windows[diagonal : diagonal + span]
            is_shared |= reduce(
                np.logical_and, (is_equal[n : n + len(is_shared)] for n in range(q))
            )
        prefix_sums = np.pad(is_shared.cumsum(axis=0, dtype=np.int32), ((1, 0), (0, 0)))

        run_ids = lengths_to_segment_ids(run_lengths)
        shifts = ranges(0, run_lengths)
        items = runs[run_ids, 1]
        is_candidate = np.zeros(len(run_ids), bool)
        for budget, has_budget, min_lengths, max_lengths in self.lengths_by_budget():
            n_grams = np.maximum(max_lengths[items] - q + 1, 0)
            n_shared = (
                prefix_sums[shifts + n_grams, run_ids] - prefix_sums[shifts, run_ids]
            )
            is_candidate |= has_budget[items] & (
                n_shared >= min_lengths[items] + 1 - q * (budget + 1)
            )
        regions = runs[run_ids[is_candidate]]
        regions[:, -1] += shifts[is_candidate]
        return regions

    def align(self, text: CharBuffer, regions: np.ndarray) -> np.ndarray:
        """Return the shortest match's length and edits per ``(document, item, band, offset)``."""
        _, items, _, offsets = regions.T
        max_lengths = np.minimum(self.longest[items], self.sizes[items] - offsets)
        patterns, windows = self._excerpts(text, regions, max_lengths.max())
        return _match_prefixes(
            patterns, self.shortest[items], max_lengths, windows, self.rule
        )


class _QGramIndex:
    """Inverted index from q-gram hashes to their occurrences in a subset of benchmark items."""

    def __init__(
        self, items: _BenchmarkItems, item_indices: np.ndarray, q: int
    ) -> None:
        self.q = q
        self.items = items
        self.needed = items.longest.copy()
        for budget, has_budget, min_lengths, _ in items.lengths_by_budget():
            np.minimum(
                self.needed,
                min_lengths + 1 - q * (budget + 1),
                out=self.needed,
                where=has_budget,
            )
        self.reach = int((items.longest + items.budgets).max())
        n_grams = items.sizes[item_indices] - q + 1
        qgram_items = np.repeat(item_indices, n_grams)
        item_offsets = ranges(0, n_grams)
        self.bits = min(24, len(qgram_items).bit_length() + 5)
        buckets = _hash_qgrams(items.codes, q, self.bits)[
            items.starts[qgram_items] + item_offsets
        ]
        # Adding a text position to an entry gives the hit's (item, diagonal) key.
        self.entries = _hit_keys(qgram_items, -item_offsets)[np.argsort(buckets)]
        counts = np.bincount(buckets, minlength=1 << self.bits)
        self.is_used = counts > 0
        self.firsts = lengths_to_offsets(counts).astype(np.int32)

    def regions(self, text: CharBuffer) -> Iterator[np.ndarray]:
        """Yield the ``(document, item, band, offset)`` candidates that pass the q-gram filter."""
        buckets = _hash_qgrams(text.codes, self.q, self.bits)
        positions = np.flatnonzero(self.is_used.take(buckets))
        bucket_starts = self.firsts[buckets[positions]]
        counts = self.firsts[buckets[positions] + 1] - bucket_starts
        for start, stop in chunk_ranges_by_size(counts, HITS_PER_STEP):
            # Overlap chunks by a passage length so that every match is fully contained in one.
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self.reach)
            )
            hit_positions = np.repeat(positions[chunk], counts[chunk])
            hits = (
                self.entries[ranges(bucket_starts[chunk], counts[chunk])]
                + hit_positions
            )
            order = np.argsort(hits)
            runs, run_lengths = self._full_windows(
                hits[order], hit_positions[order], text
            )
            for run_start in range(0, len(runs), REGIONS_PER_STEP):
                run_slice = slice(run_start, run_start + REGIONS_PER_STEP)
                # A few common words can reach the hit threshold for long q-grams, but not short ones.
                yield self.items.sift(
                    text, runs[run_slice], run_lengths[run_slice], max(1, self.q // 2)
                )

    def _full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return the (item, band) pairs in which a run of diagonals with enough hits starts."""
        items = hits >> _DIAGONAL_BITS
        budgets = self.items.budgets
        last_hit = np.arange(len(hits)) + self.needed[items] - 1
        meets_threshold = (last_hit < len(hits)) & (
            hits.take(last_hit, mode="clip") - hits <= budgets[items]
        )
        items, diagonals = np.divmod(
            np.unique(hits[meets_threshold]), 1 << _DIAGONAL_BITS
        )
        bands = (diagonals - _MAIN_DIAGONAL) // (budgets[items] + 1)
        return np.unique(np.stack((items, bands)), axis=1)

    def _full_windows(
        self, hits: np.ndarray, hit_positions: np.ndarray, text: CharBuffer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first region and length of each offset run whose windows have enough hits."""
        items, bands = self._full_bands(hits)
        budgets = self.items.budgets[items]
        min_keys = _hit_keys(items, bands * (budgets + 1))
        band_starts = np.searchsorted(hits, min_keys)
        counts = np.searchsorted(hits, min_keys + 2 * budgets, "right") - band_starts
        hit_indices = ranges(band_starts, counts)
        band_ids = lengths_to_segment_ids(counts)
        items = items[band_ids]
        bands = bands[band_ids]
        doc_indices = text.owners(hit_positions[hit_indices])
        item_offsets = _hit_keys(items, hit_positions[hit_indices]) - hits[hit_indices]
        # A band can span several short documents, so count hits per (band, document) group.
        groups = band_ids * len(text) + doc_indices
        order = np.lexsort((item_offsets, groups))
        groups = groups[order]
        doc_indices = doc_indices[order]
        item_offsets = item_offsets[order]

        # Each hit represents the windows that contain it as their first hit and meet the threshold.
        starts = item_offsets + 1
        for (
            budget,
            has_budget,
            min_lengths,
            max_lengths,
        ) in self.items.lengths_by_budget():
            last_hit = (
                np.arange(len(item_offsets))
                + min_lengths[items]
                - self.q * (budget + 1)
            )
            is_valid = (
                has_budget[items]
                & (last_hit < len(groups))
                & (groups.take(last_hit, mode="clip") == groups)
            )
            earliest_starts = (
                item_offsets.take(last_hit, mode="clip") + self.q - max_lengths[items]
            )
            np.minimum(starts, earliest_starts, out=starts, where=is_valid)
        has_previous_hit = np.diff(groups, prepend=-1) == 0
        starts = np.maximum(
            starts, np.where(has_previous_hit, np.roll(item_offsets, 1) + 1, 0)
        )
        run_lengths = (
            np.minimum(item_offsets, (self.items.sizes - self.items.shortest)[items])
            + 1
            - starts
        )
        return (
            np.column_stack((doc_indices, items, bands, starts))[run_lengths > 0],
            run_lengths[run_lengths > 0],
        )


class PassageFinder:
    """Searches documents for passages from a size-bounded block of benchmark items."""

    def __init__(
        self, item_ids: np.ndarray, texts: Sequence[str], rule: MatchRule
    ) -> None:
        self.items = _BenchmarkItems(item_ids, texts, rule)
        # Short passages need a smaller q for the lemma to guarantee at least one shared q-gram.
        q = np.full(len(self.items.ids), rule.q)
        for budget, has_budget, min_lengths, _ in self.items.lengths_by_budget():
            np.minimum(q, min_lengths // (budget + 1), out=q, where=has_budget)
        self.indexes = [
            _QGramIndex(self.items, np.flatnonzero(q == size), size)
            for size in np.unique(q).tolist()
        ]

    def matches(self, doc_ids: np.ndarray, texts: Sequence[str]) -> Iterator[Columns]:
        """Yield document id, item id, passage start, length and edit distance for each match."""
        text = CharBuffer.of(texts).folded()
        item_ids = self.items.ids
        for regions in (
            candidates for index in self.indexes for candidates in index.regions(text)
        ):
            for start in range(0, len(regions), REGIONS_PER_STEP):
                chunk = regions[start : start + REGIONS_PER_STEP]
                lengths, edits = self.items.align(text, chunk)
                is_match = lengths > 0
                doc_indices, items, _, offsets = chunk[is_match].T
                yield [
                    doc_ids[doc_indices],
                    item_ids[items],
                    offsets,
                    lengths[is_match],
                    edits[is_match],
                ]


def _blocks(items_df: DataFrame, max_chars: int) -> Iterator[DataFrame]:
    """Hash-partition the items until each block fits in ``max_chars`` or has a single item."""
    pending = [(items_df, 0)]
    while pending:
        block_df, depth = pending.pop()
        n_items, n_chars = block_df.agg(
            F.count("*"), F.sum(F.length("text") + 1)
        ).first()
        if n_items <= 1 or n_chars <= max_chars:
            if n_items or not depth:
                yield block_df
            continue
        n_buckets = min(n_items, math.ceil(1.1 * n_chars / max_chars))
        bucket = F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(n_buckets))
        pending += [
            (block_df.where(bucket == bucket_id), depth + 1)
            for bucket_id in range(n_buckets)
        ]


def _search_block(
    docs_df: DataFrame, block_df: DataFrame, rule: MatchRule
) -> DataFrame:
    items = block_df.toArrow()
    broadcast_finder = docs_df.sparkSession.sparkContext.broadcast(
        PassageFinder(items["item_id"].to_numpy(), items["text"].to_pylist(), rule)
    )

    def search_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in slice_batches(batches):
            yield from broadcast_finder.value.matches(
                chunk["doc_id"].to_numpy(), chunk["text"].to_pylist()
            )

    schema = (
        "doc_id long, item_id long, passage_start long, passage_chars long, edits long"
    )
    matches_df = materialize(
        map_batches(
            select_id_and_text(repartition_if_small(docs_df)), search_batches, schema
        )
    )
    broadcast_finder.destroy()
    return matches_df


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Find approximate matches of ``benchmark`` (``item_id``, ``text``) passages in the documents.

    Returns one row per ``doc_id``, ``item_id`` and ``passage_start`` (an offset in the normalised
    item), with the ``passage_chars`` and minimum ``edits`` of the shortest matching passage at that
    offset. Matches of at least twice ``rule.passage_chars`` are reported as shorter passages. Null
    and empty texts never match, items with a null id are ignored, and duplicate rows are reported
    once.

    The texts are never shuffled. The benchmark is broadcast in blocks of at most ``block_chars``
    characters, and the corpus is scanned once per block.
    """
    items_df = select_id_and_text(benchmark, "item_id").distinct()
    match_dfs = [
        _search_block(docs_df, block_df, rule)
        for block_df in _blocks(items_df, block_chars)
    ]
    grouped_matches = reduce(DataFrame.union, match_dfs).groupBy(
        "doc_id", "item_id", "passage_start"
    )
    shortest_match = F.min(F.struct("passage_chars", "edits")).alias("shortest")
    return grouped_matches.agg(shortest_match).select(
        "doc_id", "item_id", "passage_start", "shortest.*"
    )


def flag_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Summarise the output of ``find_contamination`` for every document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``edits`` of the
    match with the lowest edit distance (both null for a clean document). Ties are broken by the
    smallest item id.
    """
    summary_df = matches_df.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    return (
        select_id_and_text(docs_df)
        .join(summary_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.edits",
        )
    )


def drop_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Drop documents with a null id or a ``find_contamination`` match, keeping all columns."""
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    contaminated_df = matches_df.select("doc_id").distinct()
    return valid_df.join(
        contaminated_df, valid_df["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )
