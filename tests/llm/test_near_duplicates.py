"""Test SimHash and embedding clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
import xxhash

from starcast.llm import jobs, simhash
from starcast.llm.embedding_dedup import cluster_by_embedding
from starcast.llm.pigeonhole import (
    allocate_thresholds,
    unpack_bits,
    group_correlated_bits,
    plan_search,
)
from starcast.llm.product_code import ProductCode, unit_rows
from starcast.sources.tables import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_rows_by_id,
    write_corpus_tables,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def find_component_roots(adjacency):
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = np.minimum(min_roots, roots)
    return roots.tolist()


def find_hamming_component_roots(values, max_distance=3):
    values = np.array(values, np.uint64)
    return find_component_roots(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def skewed_fingerprints(spark_at_scale):
    """Generate fingerprints from random walks that flip a few bits per step.

    Half of the walks share their lowest 16 bits, which skews the distribution.
    """
    rng, values = random.Random(1), set()
    for walk in range(120):
        value = rng.getrandbits(64)
        n_fixed_bits = 16 * (walk % 2)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value >> n_fixed_bits << n_fixed_bits)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    nodes = create_literal_df(
        spark_at_scale, list(enumerate(signed)), "node long, fingerprint long"
    )
    return sorted(values), nodes, plan_search(nodes, 3)


def test_threshold_allocation_is_optimal():
    costs = np.random.default_rng(2).random((4, 5, 50)).cumsum(axis=1)
    allocations = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    best = np.argmin(
        [costs[range(4), units].sum(axis=0) for units in allocations], axis=0
    )
    assert (allocate_thresholds(costs).T + 1).tolist() == [
        list(allocations[n]) for n in best
    ]


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2, (2000, 4))[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.2
    )
    groups = group_correlated_bits(bits.T @ bits, 2000)
    assert sorted(map(sorted, groups.tolist())) == [
        list(range(n, 64, 4)) for n in range(4)
    ]
    assert unpack_bits(np.array([-2])).tolist() == [[0] + [1] * 63]


@pytest.mark.parametrize(("n_parts", "n_values"), [(4, 3000), (4, 10**9), (2, 10**13)])
def test_unequal_thresholds_and_tiling_preserve_components(
    skewed_fingerprints, n_parts, n_values
):
    values, nodes, plan = skewed_fingerprints
    plan = replace(plan, n_parts=n_parts, n_values=n_values)
    thresholds = plan.thresholds(np.array(values, np.uint64))
    assert set(thresholds.sum(axis=0)) == {3 - n_parts + 1}
    assert np.unique(thresholds, axis=1).shape[1] > 1
    components = dict(
        simhash.find_fingerprint_components(nodes, plan, tile_rows=5).collect()
    )
    assert [
        components.get(n, n) for n in range(len(values))
    ] == find_hamming_component_roots(values)


def test_wide_parts_are_cheaper_only_for_very_large_tables(skewed_fingerprints):
    def cost(n_parts, n_values):
        return replace(
            skewed_fingerprints[2], n_parts=n_parts, n_values=n_values
        ).typical_cost()

    assert cost(4, 10**7) < cost(2, 10**7) and cost(2, 10**9) < cost(4, 10**9)


def test_simhash_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    originals = [generate_text(rng, rng.choice([5, 80, 300])) for _ in range(12)] + [
        generate_text(rng, 20_000)
    ]
    near_duplicates = [
        f"{rng.choice(originals[:12])} {generate_text(rng, rng.randint(0, 6))}"
        for _ in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bB",
        "É b",
        *originals,
        *near_duplicates,
        originals[0].upper(),
    ]
    values = list(map(plain_fingerprint, texts))
    roots = find_hamming_component_roots(values)
    assert len(set(roots)) < len(set(values))
    expected = [
        (f"{value:016x}", n, roots[n], roots[n] == n) for n, value in enumerate(values)
    ]
    data_dir = write_corpus_tables(
        tmp_path, documents=create_documents_df(spark, [*enumerate(texts), (None, "a")])
    )
    actual = jobs.simhash_duplicates(spark, data_dir)
    assert_same_rows(
        actual.select("fingerprint", "doc_id", "component_id", "kept"), expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    docs = create_documents_df(
        spark,
        [(3, "a b c"), (1, "A b  c"), (1, "A b  c"), (2, None), (4, ""), (5, "x")],
    )
    deduplicated_df = simhash.keep_representatives(
        docs, simhash.cluster_by_simhash(docs)
    )
    assert_same_rows(
        deduplicated_df,
        create_documents_df(spark, [(1, "A b  c"), (2, None), (5, "x")]),
    )


def test_simhash_clustering_handles_empty_input(spark):
    assert simhash.cluster_by_simhash(create_documents_df(spark, [])).isEmpty()


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, list(rows), "vec_id long, embedding array<double>")
    )


def test_list_decoding_returns_best_filter_and_all_filters_above_cap():
    rng = np.random.default_rng(5)
    codewords = unit_rows(rng.normal(size=(36, 16))).reshape(3, 12, 16).mT / math.sqrt(
        3
    )
    code = ProductCode(np.eye(48), codewords, cap=0.33)
    unit_vectors = unit_rows(rng.normal(size=(60, 48)))
    directions = [np.concatenate(choice) for choice in product(*codewords.mT)]
    filters, counts = code.decode(unit_vectors)
    for scores, decoded in zip(
        unit_vectors @ np.transpose(directions), np.split(filters, counts.cumsum())
    ):
        assert decoded[0] == scores.argmax()
        assert sorted(decoded) == sorted(
            {scores.argmax(), *np.flatnonzero(scores >= code.cap)}
        )
    assert counts.min() == 1 and counts.max() > 20


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(6)
    anchors = unit_rows(rng.normal(size=(600, 64)))
    noise = rng.normal(size=(600, 64))
    orthogonal = unit_rows(noise - anchors * np.vecdot(anchors, noise)[:, None])
    cosines = np.where(np.arange(600) < 400, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    vectors = np.vstack(
        (anchors, 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal))
    )
    rows_by_id = index_rows_by_id(
        cluster_by_embedding(create_embeddings_df(spark, enumerate(vectors.tolist())))
    )
    assert np.mean([rows_by_id[600 + n].component_id == n for n in range(400)]) >= 0.93
    assert all(
        rows_by_id[n].n_links == 0 and rows_by_id[600 + n].kept for n in range(400, 600)
    )


def test_links_in_dense_clusters_are_counted_once(spark_at_scale, monkeypatch):
    monkeypatch.setattr("starcast.llm.embedding_dedup.TILE_ROWS", 16)
    rng = np.random.default_rng(7)
    clusters = [(300, 0.03), (150, 0.3), (60, 0.0), (40, 0.15), *[(1, 0.0)] * 100]
    vectors = np.vstack(
        [rng.normal(rng.normal(size=32), sd, (n, 32)) for n, sd in clusters]
    )
    vectors = rng.permutation(np.vstack((vectors, vectors[290:320])))
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.9
    rows_by_id = index_rows_by_id(
        cluster_by_embedding(
            create_embeddings_df(spark_at_scale, enumerate(vectors.tolist()))
        )
    )
    degrees = np.array([rows_by_id[n].n_links for n in range(len(vectors))])
    exact_degrees = adjacency.sum(axis=1) - 1
    assert (
        np.all(degrees <= exact_degrees)
        and degrees.sum() >= 0.998 * exact_degrees.sum()
    )
    assert np.array_equal(
        degrees[exact_degrees >= 300], exact_degrees[exact_degrees >= 300]
    )
    roots = find_component_roots(adjacency)
    assert (
        np.mean([rows_by_id[n].component_id == root for n, root in enumerate(roots)])
        > 0.99
    )


def test_embedding_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e299]),
        (21, [1e-320, 0.0]),
        (22, [-1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [0.0, 2.0]),
        (24, [0.0, 2.0]),
        (None, [1.0, 0.0]),
    ]
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23)]
    linked = [(20, 1, 20, True), (21, 1, 20, False), *[(24, 1, 24, True)] * 2]
    assert_same_rows(
        cluster_by_embedding(create_embeddings_df(spark, rows)), [*singletons, *linked]
    )


def test_embedding_clustering_handles_empty_input(spark):
    assert cluster_by_embedding(create_embeddings_df(spark, [])).isEmpty()
