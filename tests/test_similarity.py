"""Tests for the similarity searches against a brute-force, all-pairs reference in plain Python."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

import pytest

from starcast.models.neighbors import predict_from_neighbors
from starcast.operators import search
from starcast.operators.similarity import threshold as threshold_search
from starcast.operators.similarity.graph import find_similar_groups, sweep_thresholds
from starcast.operators.similarity.index import build_index, build_memberships
from starcast.operators.similarity.minhash import find_approximate_pairs
from starcast.operators.similarity.nearest import find_nearest_sets
from starcast.operators.similarity.threshold import Threshold, similar_pairs
from starcast.plans import similarity, similarity_sql
from starcast.sources.tables import create_literal_df
from tests.helpers import assert_same_rows, with_line_numbers, run_sql


def make_sets() -> dict[str, frozenset[str]]:
    """Generate small sets skewed toward popular members, plus clusters of large overlapping sets."""
    rng = random.Random(11)
    members = [f"m{n}" for n in range(150)]
    popularity = [1 / (n + 1) for n in range(150)]
    sets = [rng.choices(members, popularity, k=rng.randint(1, 7)) for _ in range(110)]
    for size in (12, 30, 60):
        core_members = rng.sample(members, size)
        for _ in range(8):
            sets.append(
                rng.sample(core_members, rng.randint(size // 2, size))
                + rng.sample(members, 2)
            )
    return {
        f"s{n}": frozenset(set_members)
        for n, set_members in enumerate(sets + sets[-2:])
    }


SETS = make_sets()
INTERSECTION_SIZES = {
    (a, b): len(SETS[a] & SETS[b])
    for a, b in permutations(SETS, 2)
    if SETS[a] & SETS[b]
}
JACCARD_SIMILARITIES = {
    (a, b): Fraction(n, len(SETS[a] | SETS[b]))
    for (a, b), n in INTERSECTION_SIZES.items()
}

# Thresholds at which nearly all, some and none of the members are hubs, respectively.
HUB_SIZES = (3, 12, 10_000)


def get_expected_pairs(threshold: Threshold) -> list[tuple]:
    return [
        (a, b, INTERSECTION_SIZES[a, b], float(jaccard))
        for (a, b), jaccard in JACCARD_SIMILARITIES.items()
        if a < b
        and jaccard >= threshold.similarity
        and INTERSECTION_SIZES[a, b] >= threshold.min_shared
    ]


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (set_id, member)
        for set_id, set_members in SETS.items()
        for member in set_members
    ]
    return build_memberships(
        create_literal_df(spark, rows * 2, "name string, item string"), "name", "item"
    )


@pytest.fixture(scope="module", params=HUB_SIZES)
def index(members, request):
    return build_index(members, hub_size=request.param)


@pytest.mark.parametrize(
    "threshold",
    [
        Threshold(),
        Threshold(min_shared=3),
        Threshold(Fraction(3, 10)),
        Threshold(Fraction(1)),
    ],
    ids=lambda threshold: f"{threshold.similarity}-{threshold.min_shared}",
)
def test_similar_pairs(members, threshold):
    assert_same_rows(
        similar_pairs(build_index(members), threshold), get_expected_pairs(threshold)
    )


@pytest.mark.parametrize("value", [0.5, Fraction(0), Fraction(3, 2)])
def test_threshold_rejects_float_or_out_of_range_value(value):
    with pytest.raises(ValueError, match="Fraction"):
        Threshold(value)


def test_nearest_sets(index, monkeypatch):
    monkeypatch.setattr("starcast.operators.search.BLOCK_ROWS", 48)
    expected = []
    for set_id in SETS:
        ranked = sorted(
            (-jaccard, b)
            for (a, b), jaccard in JACCARD_SIMILARITIES.items()
            if a == set_id
        )
        for rank, (neg_jaccard, neighbor_id) in enumerate(ranked[:4], 1):
            expected.append(
                (
                    set_id,
                    rank,
                    neighbor_id,
                    INTERSECTION_SIZES[set_id, neighbor_id],
                    float(-neg_jaccard),
                )
            )
    assert_same_rows(find_nearest_sets(index, 4), expected)


def test_nearest_sets_unchanged_when_hub_lists_exceed_broadcast_limit(
    members, monkeypatch
):
    index = build_index(members, hub_size=12)
    broadcast_result = find_nearest_sets(index, 4).collect()
    monkeypatch.setattr(
        "starcast.operators.similarity.index.fits_broadcast", lambda df: False
    )
    monkeypatch.setattr("starcast.operators.joins.fits_broadcast", lambda df: False)
    assert_same_rows(find_nearest_sets(index, 4), broadcast_result)


def test_threshold_sweep(index):
    expected = []
    for step in range(1, 11):
        matching_pairs = [
            pair
            for pair, jaccard in JACCARD_SIMILARITIES.items()
            if jaccard >= Fraction(step, 10)
        ]
        n_at_threshold = sum(
            JACCARD_SIMILARITIES[pair] == Fraction(step, 10) for pair in matching_pairs
        )
        expected.append(
            (
                step,
                len(matching_pairs) // 2,
                n_at_threshold // 2,
                len({a for a, _ in matching_pairs}),
            )
        )
    assert_same_rows(sweep_thresholds(index), expected)


def test_similar_groups(index):
    edges = [
        pair
        for pair, jaccard in JACCARD_SIMILARITIES.items()
        if jaccard >= Fraction(1, 2)
    ]
    components = {set_id: {set_id} for set_id, _ in edges}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (set_id, min(component), len(component), sum(a == set_id for a, _ in edges))
        for set_id, component in components.items()
    ]
    assert_same_rows(find_similar_groups(index), expected)


@pytest.mark.parametrize("hub_size", HUB_SIZES)
def test_neighbor_predictions(spark, hub_size):
    rng = random.Random(5)
    stars = {
        (user, business): float(rng.randint(1, 5))
        for business in SETS
        for user in sorted(SETS[business])
    }
    query_pairs = [
        (f"m{int(rng.paretovariate(0.4)) - 1}", f"s{rng.randrange(140)}")
        for _ in range(400)
    ]

    def predict(user, business):
        weights = {
            b: JACCARD_SIMILARITIES[business, b]
            for b in SETS
            if (user, b) in stars and (business, b) in JACCARD_SIMILARITIES
        }
        if not weights:
            return 0, sum(stars.values()) / len(stars)
        weighted_sum = sum(
            weight * stars[user, neighbor] for neighbor, weight in weights.items()
        )
        return len(weights), weighted_sum / sum(weights.values())

    schema = "line_no int, user_id string, business_id string"
    ratings = with_line_numbers((*pair, rating) for pair, rating in stars.items())
    predictions_df = predict_from_neighbors(
        create_literal_df(spark, with_line_numbers(query_pairs), schema),
        create_literal_df(spark, ratings, f"{schema}, stars double"),
        hub_size,
    )
    assert_same_rows(
        predictions_df,
        with_line_numbers((*pair, *predict(*pair)) for pair in query_pairs),
    )


@pytest.mark.parametrize("crowded_at", [4, 200])
def test_minhash_has_no_false_positives_and_high_recall(members, crowded_at):
    actual = find_approximate_pairs(members, crowded_at=crowded_at).collect()
    expected = set(get_expected_pairs(Threshold()))
    false_negatives = expected - set(actual)
    assert len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_similar_pairs_approx_agrees_with_exact_search(spark, medium_data):
    approx_pairs = similarity.similar_pairs_approx(spark, medium_data).collect()
    _, exact_pairs = run_sql(similarity_sql.SIMILAR_BUSINESSES, medium_data)
    assert set(approx_pairs) <= set(exact_pairs)
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.95 * len(exact_pairs)


def test_hub_in_every_set_does_not_cause_pair_explosion(spark):
    """Enumerating all 800 million pairs of these sets would keep this test from finishing."""
    n = 40_000
    df = spark.range(n).selectExpr(
        "format_string('s%05d', id) AS name",
        "explode(if(id % 2 = 0, array('hub'), array('hub', string(id)))) AS item",
    )
    index = build_index(build_memberships(df, "name", "item"))

    pairs_by_step = {row.step: row.n_pairs for row in sweep_thresholds(index).collect()}
    n_pairs_per_half = (n // 2) * (n // 2 - 1) // 2
    assert pairs_by_step[3] == n * (n - 1) // 2
    assert (pairs_by_step[5], pairs_by_step[10]) == (
        pairs_by_step[3] - n_pairs_per_half,
        n_pairs_per_half,
    )
    group_counts_df = (
        find_similar_groups(index).groupBy("group_id", "group_size", "n_links").count()
    )
    assert_same_rows(
        group_counts_df, [("s00000", n, n - 1, n // 2), ("s00000", n, n // 2, n // 2)]
    )
    neighbor_counts_df = find_nearest_sets(index, 1).groupBy("neighbor_id").count()
    assert_same_rows(neighbor_counts_df, [("s00000", n - 1), ("s00002", 1)])


def test_intermediate_rows_grow_subquadratically_with_overlapping_hubs(
    spark, monkeypatch
):
    """Thirty hubs each appear in 30% of the sets, so nearly every set has a unique combination."""
    row_counts = []

    def with_row_count(transform):
        def wrapper(*args):
            df = transform(*args)
            row_counts.append(df.count())
            return df

        return wrapper

    def count_intermediate_rows(n_sets):
        hubs_expr = (
            "filter(sequence(-30L, -1L), hub -> pmod(xxhash64(id, hub), 10) < 3)"
        )
        items_expr = (
            f"explode(concat({hubs_expr}, sequence(20 * id, 20 * id + 19))) AS item"
        )
        df = spark.range(n_sets).selectExpr("string(id) AS name", items_expr)
        index = build_index(build_memberships(df, "name", "item"))
        row_counts.clear()
        assert find_similar_groups(index).isEmpty()
        assert find_nearest_sets(index, 10).count() == 10 * n_sets
        return sum(row_counts)

    monkeypatch.setattr(
        threshold_search, "tiled_join", with_row_count(threshold_search.tiled_join)
    )
    monkeypatch.setattr(search, "map_batches", with_row_count(search.map_batches))
    small_count = count_intermediate_rows(1500)
    large_count = count_intermediate_rows(3000)
    assert large_count < 3 * small_count and large_count < 60 * 3000
