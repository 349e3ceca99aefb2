"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Documents are first deduplicated by fingerprint. The distinct fingerprints are then indexed by the
parts of a ``HammingPlan`` and probed against that index. Skewed buckets are split into tiles, and
each task emits only a spanning forest of its verified edges rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    ranges,
    lengths_to_segment_ids,
    spanning_forest_edges,
)
from starcast.llm.pigeonhole import HammingPlan, unpack_bits, plan_search
from starcast.llm.tasks import map_texts
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.components import connected_components
from starcast.operators.joins import join_lookups
from starcast.sources.storage import materialize, release

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Target number of fingerprints per side of a tile, and of pairs compared per vectorised step.
TILE_ROWS = 1024
PAIRS_PER_STEP = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in the XXH64 hashes of more than half the shingles. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.frombuffer(b"".join(fingerprints), "<i8")]

    return map_texts(docs, fingerprint_batch, "fingerprint long")


def _bucket_entries(nodes: DataFrame, plan: HammingPlan) -> DataFrame:
    """Explode each fingerprint into the buckets that index it and the buckets that it probes."""
    broadcast_plan = nodes.sparkSession.sparkContext.broadcast(plan)

    def assign_buckets(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for rows, buckets, is_member, is_probe in broadcast_plan.value.visits(
                fingerprints
            ):
                yield [buckets, node_ids[rows], fingerprints[rows], is_member, is_probe]

    schema = (
        "bucket long, node long, fingerprint long, is_member boolean, is_probe boolean"
    )
    return map_batches(nodes, assign_buckets, schema)


def _build_tiles(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Group each bucket's entries into tiles, one per pair of probe strip and member strip."""

    def tile_ids_sql(side: str, other_side: str) -> str:
        strip_sql = {side: f"int(pmod(xxhash64(node), {side}_strips))", other_side: "n"}
        tile_sql = f"{strip_sql['probe']} * member_strips + {strip_sql['member']}"
        return f"if(is_{side}, transform(sequence(0, {other_side}_strips - 1), n -> {tile_sql}), array())"

    all_tiles_sql = f"array_union({tile_ids_sql('probe', 'member')}, {tile_ids_sql('member', 'probe')})"
    tile_ids = F.expr(f"if(probe_strips IS NULL, array(0), {all_tiles_sql})")
    entry = F.struct("node", "fingerprint")
    return (
        join_lookups(entries, {"bucket": skewed_buckets})
        .withColumn("tile", F.explode(tile_ids))
        .groupBy("bucket", "tile")
        .agg(
            F.collect_list(F.when(F.col("is_probe"), entry)).alias("probes"),
            F.collect_list(F.when(F.col("is_member"), entry)).alias("members"),
        )
        .where(F.array_min("members.node") < F.array_max("probes.node"))
        .select("probes", "members")
    )


def _verify_tiles(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in batches:
        n_probes, n_members = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        probe_ids, probes = (
            field.to_numpy() for field in batch["probes"].flatten().flatten()
        )
        member_ids, members = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        tile_indices = lengths_to_segment_ids(n_probes)
        member_starts = lengths_to_offsets(n_members)[tile_indices]
        member_counts = n_members[tile_indices]
        for start, stop in chunk_ranges_by_size(member_counts, PAIRS_PER_STEP):
            left = start + lengths_to_segment_ids(member_counts[start:stop])
            right = ranges(member_starts[start:stop], member_counts[start:stop])
            is_match = (
                np.bitwise_count((probes[left] ^ members[right]).view("u8"))
                <= max_distance
            )
            yield spanning_forest_edges(
                probe_ids[left[is_match]], member_ids[right[is_match]]
            )


def find_fingerprint_components(
    nodes: DataFrame, plan: HammingPlan, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(node, component)`` for each ``(node, fingerprint)`` row with a near-duplicate."""
    entries = materialize(_bucket_entries(nodes, plan))
    strip_counts = [
        F.greatest(F.ceil(F.count_if(f"is_{side}") / tile_rows), F.lit(1)).alias(
            f"{side}_strips"
        )
        for side in ("probe", "member")
    ]
    bucket_sizes = entries.groupBy("bucket").agg(*strip_counts)
    skewed_buckets = materialize(
        bucket_sizes.where("probe_strips > 1 OR member_strips > 1")
    )
    max_distance = plan.max_distance
    edges = map_batches(
        _build_tiles(entries, skewed_buckets),
        lambda batches: _verify_tiles(batches, max_distance),
        "node long, other long",
    )
    components = connected_components(edges)
    release(entries, skewed_buckets)
    return components


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (whether this document has that id). The search is exact, so no edge is missed. Null,
    empty and whitespace-only texts have fingerprint 0 and so form one cluster. Duplicate rows are
    preserved.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = find_fingerprint_components(nodes, plan_search(nodes, max_distance))
    component_lookup = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    clustered = join_lookups(fingerprints, {"fingerprint": component_lookup})
    return clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each id that ``cluster_by_simhash`` marked as ``kept``.

    If several rows share an id, the one with the lexicographically smallest text is kept.
    """
    kept_id_counts = materialize(clusters.where("kept").groupBy("doc_id").count())

    def filter_docs(ids: DataFrame) -> DataFrame:
        # The id set grows with the corpus, so always use a shuffle join rather than a broadcast.
        return docs.join(
            ids.hint("shuffle_hash"), docs["doc_id"] == ids["doc_id"], "left_semi"
        )

    unique_ids = kept_id_counts.where("count = 1")
    duplicate_ids = kept_id_counts.where("count > 1")
    if duplicate_ids.isEmpty():
        return filter_docs(unique_ids)
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("first")
    return filter_docs(unique_ids).union(
        filter_docs(duplicate_ids).groupBy("doc_id").agg(first_row).select("first.*")
    )
