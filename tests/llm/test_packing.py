"""Test packing plans against known optima, and packed sequences against the source token IDs."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.configurations import (
    solve_unbounded_knapsack,
    plan_sequences,
    round_relaxed_solution,
    solve_relaxation,
)
from starcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def assert_plan_matches_demand(plan, demand):
    packed_counts = np.zeros_like(demand)
    for configuration, copies in plan.items():
        assert copies > 0 and 0 < sum(size * n for size, n in configuration) < len(
            demand
        )
        for size, n in configuration:
            packed_counts[size] += n * copies
    assert packed_counts.tolist() == demand.tolist()


def test_knapsack_matches_brute_force():
    prices = np.append(
        0, np.random.default_rng(1).random(12) * np.arange(1, 13) * ([0, 1, 1] * 4)
    )

    def max_value(capacity):
        return max(
            [
                0,
                *(
                    prices[size] + max_value(capacity - size)
                    for size in range(1, capacity + 1)
                ),
            ]
        )

    assert solve_unbounded_knapsack(prices)[0] == pytest.approx(
        [max_value(capacity) for capacity in range(13)]
    )


@settings(deadline=None, max_examples=12)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**4, 10**10]), min_size=1, max_size=16)
)
def test_plan_matches_demand_exactly(counts):
    demand = np.array([0, *counts])
    assert_plan_matches_demand(plan_sequences(demand), demand)


def test_linear_program_beats_best_fit_decreasing():
    """Check a classic hard case: the optimum is 9,000 sequences; best-fit decreasing uses 11,000."""
    demand = np.zeros(101, int)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert round_relaxed_solution({}, demand).total() == 11_000
    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=1e-3)
    assert plan_sequences(demand).total() <= 9003


def test_plan_is_near_optimal_on_triplet_instances():
    piece_lengths = np.random.default_rng(2).integers(65, 96, (200_000, 2))
    demand = np.bincount(
        np.append(piece_lengths, 256 - piece_lengths.sum(axis=1)), minlength=257
    )
    plan = plan_sequences(demand)
    assert_plan_matches_demand(plan, demand)
    assert plan.total() <= 200_000 * 1.002 < round_relaxed_solution({}, demand).total()


def test_plan_is_near_lower_bound_and_beats_best_fit_on_typical_lengths():
    lengths = (
        np.random.default_rng(4).lognormal(4.5, 0.5, 50_000).clip(1, 256).astype(int)
    )
    demand = np.bincount(lengths, minlength=257)
    n_sequences = plan_sequences(demand).total()
    assert n_sequences <= 1.002 * lengths.sum() / 256
    assert n_sequences < round_relaxed_solution({}, demand).total()


def test_every_token_is_packed_once_and_can_be_read_back(
    spark_at_scale, subwords, plain_ids
):
    rng, capacity = random.Random(3), 64
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 5000),
        *["hot copy"] * 150,
    ]
    rows = list(
        enumerate(
            [*texts, *(generate_text(rng, rng.randint(1, 90)) for _ in range(300))]
        )
    )
    docs = create_documents_df(spark_at_scale, [*rows, rows[-1], (None, "no id")])
    packed_df = pack_pieces(split_into_pieces(docs, subwords, capacity), capacity)
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in [*rows, rows[-1]]:
        ids = plain_ids(text)
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            crc = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected.append((doc_id, piece, start, stop - start, crc, ids[start:stop]))
    assert_same_rows([piece[:6] for piece in pieces], expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= 1.01 * sum(piece.length for piece in pieces) / capacity
    assembled = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.ids for row in assembled} == sequences
    length_counts = Counter(length for row in assembled for length in row.piece_lengths)
    assert length_counts == Counter(piece.length for piece in pieces)


def test_empty_input_produces_no_sequences(spark, subwords):
    assert pack_pieces(
        split_into_pieces(create_documents_df(spark, []), subwords)
    ).isEmpty()


def test_rejects_pieces_exceeding_capacity(spark, subwords):
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_pieces(
            split_into_pieces(create_documents_df(spark, [(1, "a b c")]), subwords),
            capacity=2,
        )
