"""Detect near-duplicate embeddings using spherical-cap filters.

Identical vectors are first deduplicated into one weighted node. Each node is decoded to its filters
in a ``FilterFamily``, and nodes with the same nearest filter form a cell. The self-join on filters
pairs cells rather than vectors, so it stays small regardless of the number of near-duplicates.
Each vector pair in a candidate cell pair is then verified exactly once: in bulk if the cells'
bounding cones prove that all pairs or no pairs meet the threshold, and otherwise by matrix
multiplication in fixed-size tiles. Only per-node link counts and a spanning forest are emitted,
never the full set of vector pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    spanning_forest_edges,
    to_list_array,
)
from starcast.llm.product_code import FilterFamily, calibrate_filters, unit_rows
from starcast.llm.tasks import repartition_if_small
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.components import connected_components
from starcast.operators.joins import join_lookups, get_shuffle_partitions, tiled_join
from starcast.sources.storage import materialize, release

MIN_COSINE = 0.9
RECALL_AT_THRESHOLD = 0.98
TILE_ROWS = 512
DECODE_BATCH_ROWS = 256

# Angular safety margin for cone bounds; floating-point rounding errors are far smaller.
_ANGLE_MARGIN = 1e-6


def _angle(left_col: str, right_col: str) -> Column:
    """Return the angle between two unit-vector columns."""
    cosine = F.expr(
        f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> x * y), 0D, (sum, z) -> sum + z)"
    )
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _assign_filters(nodes_df: DataFrame, family: FilterFamily) -> DataFrame:
    """Normalise each vector to unit length, and add its filters and nearest filter (``home``)."""
    broadcast_family = nodes_df.sparkSession.sparkContext.broadcast(family)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                chunk = batch.slice(start, DECODE_BATCH_ROWS)
                values, sizes = from_list_array(chunk["embedding"])
                is_component = (
                    np.arange(broadcast_family.value.dimensions) < sizes[:, None]
                )
                padded = np.zeros(is_component.shape)
                padded[is_component] = values
                unit_vectors = unit_rows(padded)
                filters, counts = broadcast_family.value.decode(unit_vectors)
                # Cosine is undefined across different dimensions, so include the size in the join key.
                filters = filters * (unit_vectors.shape[1] + 1) + np.repeat(
                    sizes, counts
                )
                list_columns = to_list_array(
                    unit_vectors[is_component], sizes
                ), to_list_array(filters, counts)
                yield [
                    chunk["node"],
                    chunk["weight"],
                    filters[lengths_to_offsets(counts)[:-1]],
                    *list_columns,
                ]

    schema = (
        "node long, weight long, home long, unit array<double>, filters array<long>"
    )
    return map_batches(
        repartition_if_small(nodes_df.select("node", "weight", "embedding")),
        decode_batches,
        schema,
    )


def _candidate_cell_pairs(points_df: DataFrame) -> DataFrame:
    """Return pairs of cells that share a filter, plus a self-pair for each multi-node cell."""
    exploded_df = points_df.select("home", F.explode("filters").alias("filter"))
    bounds_df = exploded_df.groupBy("filter").agg(
        F.min("home").alias("low"), F.max("home").alias("high")
    )
    shared_filters_df = materialize(bounds_df.where("low < high").select("filter"))
    cell_filters_df = materialize(
        exploded_df.join(shared_filters_df, "filter", "left_semi").distinct()
    )
    left_df, right_df = (
        cell_filters_df.withColumnRenamed("home", f"home_{side}") for side in "ab"
    )
    cross_pairs_df = (
        tiled_join(left_df, right_df, "filter")
        .where("home_a < home_b")
        .select("home_a", "home_b")
    )
    self_pairs_df = (
        points_df.groupBy("home").count().where("count > 1").select("home", "home")
    )
    pairs_df = materialize(cross_pairs_df.distinct().union(self_pairs_df))
    release(shared_filters_df, cell_filters_df)
    return pairs_df


def _assign_cones(points_df: DataFrame, max_angle: float) -> DataFrame:
    """Assign each node to its cell's tight or outlier cone by its angle to the mean direction."""
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("unit"))))
    axes_df = (
        points_df.groupBy("home")
        .agg(vector_sum.alias("total"))
        .selectExpr("*", "sqrt(aggregate(total, 0D, (sum, x) -> sum + x * x)) AS norm")
        .selectExpr("home", "transform(total, x -> if(norm > 0, x / norm, 0D)) AS axis")
    )
    angles_df = join_lookups(points_df, {"home": axes_df}).withColumn(
        "angle", _angle("unit", "axis")
    )
    is_tight = F.col("angle") < max_angle / 2
    return angles_df.withColumn("cone", F.struct("home", is_tight.alias("tight")))


def _prune_cone_pairs(
    cell_pairs_df: DataFrame, members_df: DataFrame, max_angle: float
) -> DataFrame:
    """Expand cell pairs into cone pairs, and prune those ruled out by the triangle inequality."""
    cones_df = materialize(
        members_df.groupBy("home", "cone").agg(
            F.any_value("axis").alias("axis"),
            F.max("angle").alias("radius"),
            F.min("node").alias("leader"),
            F.sum("weight").alias("weight"),
            F.ceil(F.count("*") / TILE_ROWS).alias("strips"),
        )
    )
    lookups = {
        f"home_{s}": cones_df.toDF(*(f"{name}_{s}" for name in cones_df.columns))
        for s in "ab"
    }
    combined_radius = F.col("radius_a") + F.col("radius_b") + _ANGLE_MARGIN
    cone_pairs_df = materialize(
        join_lookups(cell_pairs_df, lookups, "inner")
        .where("cone_a <= cone_b")
        .withColumn("gap", _angle("axis_a", "axis_b"))
        .where(F.col("gap") - combined_radius <= max_angle)
        .withColumn("all_link", F.col("gap") + combined_radius <= max_angle)
        .drop("axis_a", "axis_b")
    )
    release(cones_df)
    return cone_pairs_df


def _guaranteed_edges(cone_pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return ``(node, n_links, other)`` for cone pairs whose vector pairs all meet the threshold."""
    fully_linked_df = cone_pairs_df.where("all_link")
    cone_counts_df = (
        fully_linked_df.selectExpr(
            "cone_a AS cone", "weight_b AS gain", "leader_a", "cone_a = cone_b AS own"
        )
        .union(
            fully_linked_df.where("cone_a < cone_b").selectExpr(
                "cone_b", "weight_a", "leader_b", "false"
            )
        )
        .groupBy("cone")
        .agg(
            F.sum("gain").alias("gain"),
            F.min("leader_a").alias("other"),
            F.max("own").alias("own"),
        )
    )
    joined_df = join_lookups(
        members_df.select("cone", "node", "weight"), {"cone": cone_counts_df}, "inner"
    )
    node_counts_df = joined_df.selectExpr(
        "node", "gain - if(own, weight, 0) AS n_links", "other"
    )
    return node_counts_df.union(
        fully_linked_df.selectExpr("leader_a", "0L", "leader_b")
    )


def _unpack_strips(column: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the node ids, weights and unit-vector matrix of each strip (one side of a tile)."""
    nodes, weights, unit_vectors = column.flatten().flatten()
    nodes, weights, (values, sizes) = (
        nodes.to_numpy(),
        weights.to_numpy(),
        from_list_array(unit_vectors),
    )
    offsets = lengths_to_offsets(column.value_lengths().to_numpy())
    value_offsets = lengths_to_offsets(sizes)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        matrix = values[value_offsets[start] : value_offsets[stop]].reshape(
            stop - start, -1
        )
        yield nodes[start:stop], weights[start:stop], matrix


def _verify_tiles(batches: Batches, min_cosine: float) -> Iterator[Columns]:
    for batch in batches:
        link_counts, forest_edges = [], []
        strips = map(_unpack_strips, (batch["strip_a"], batch["strip_b"]))
        for (nodes_a, weights_a, vectors_a), (nodes_b, weights_b, vectors_b) in zip(
            *strips
        ):
            adjacency = vectors_a @ vectors_b.T >= min_cosine
            if nodes_a[0] in nodes_b:
                adjacency &= nodes_a[:, None] < nodes_b
            if adjacency.any():
                link_counts += [
                    (nodes_a, adjacency @ weights_b),
                    (nodes_b, weights_a @ adjacency),
                ]
                rows, columns = np.nonzero(adjacency)
                forest_edges.append(
                    spanning_forest_edges(nodes_a[rows], nodes_b[columns])
                )
        if forest_edges:
            nodes, n_links = np.hstack(link_counts)
            yield [nodes, n_links, nodes]
            nodes, neighbours = spanning_forest_edges(*np.hstack(forest_edges))
            yield [nodes, np.zeros(len(nodes), np.int64), neighbours]


def _verified_edges(
    cone_pairs_df: DataFrame, members_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``(node, n_links, other)`` for cone pairs that need pairwise cosine verification."""
    unverified_df = cone_pairs_df.where("NOT all_link")
    cones_df = unverified_df.select("cone_a", "strips_a").union(
        unverified_df.select("cone_b", "strips_b")
    )
    vectors_df = members_df.select("cone", "node", "weight", "unit")
    strips_df = materialize(
        join_lookups(
            vectors_df, {"cone": cones_df.toDF("cone", "strips").distinct()}, "inner"
        )
        .groupBy("cone", F.expr("pmod(xxhash64(node), strips) AS number"))
        .agg(F.collect_list(F.struct("node", "weight", "unit")))
    )
    tiles_df = unverified_df.select("cone_a", "cone_b", "strips_a", "strips_b")
    for side in "ab":
        strip_index = F.expr(f"explode(sequence(0, strips_{side} - 1))")
        tiles_df = tiles_df.withColumn(f"number_{side}", strip_index)
        join_keys = [f"cone_{side}", f"number_{side}"]
        tiles_df = tiles_df.join(strips_df.toDF(*join_keys, f"strip_{side}"), join_keys)
    tiles_df = tiles_df.where("cone_a < cone_b OR number_a <= number_b").repartition(
        get_shuffle_partitions(cone_pairs_df.sparkSession),
        "cone_a",
        "number_a",
        "cone_b",
        "number_b",
    )
    return map_batches(
        tiles_df.select("strip_a", "strip_b"),
        lambda batches: _verify_tiles(batches, min_cosine),
        "node long, n_links long, other long",
    )


def _build_similarity_edges(
    nodes_df: DataFrame, family: FilterFamily, min_cosine: float
) -> DataFrame:
    """Return ``(node, n_links, other)``: partial link counts and edges spanning each component."""
    max_angle = math.acos(min_cosine)
    points_df = materialize(_assign_filters(nodes_df, family))
    cell_pairs_df = _candidate_cell_pairs(points_df)
    cells_df = cell_pairs_df.select(
        F.explode(F.array("home_a", "home_b")).alias("home")
    ).distinct()
    candidates_df = join_lookups(
        points_df.drop("filters"), {"home": cells_df}, "left_semi"
    )
    members_df = materialize(_assign_cones(candidates_df, max_angle))
    cone_pairs_df = _prune_cone_pairs(cell_pairs_df, members_df, max_angle)
    edges_df = _guaranteed_edges(cone_pairs_df, members_df).union(
        _verified_edges(cone_pairs_df, members_df, min_cosine)
    )
    materialized_df = materialize(edges_df)
    release(points_df, cell_pairs_df, members_df, cone_pairs_df)
    return materialized_df


def cluster_by_embedding(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL_AT_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, linking pairs with cosine at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether this row has that id). There are
    no false positives. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, nor are pairs with different dimensions. Duplicate rows link to each other. Rows with a
    null id are dropped, other columns are ignored, and empty input produces an empty result.
    """
    is_finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')"
    is_valid = F.expr(
        f"forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0)"
    )
    # Identify vectors by two 64-bit hashes to avoid carrying embeddings through every join.
    digest = F.array(
        F.xxhash64("embedding"), F.xxhash64(F.size("embedding"), "embedding")
    )
    hashed_df = embeddings_df.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    nodes_df = materialize(
        hashed_df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    n_nodes, dimensions = nodes_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    family = calibrate_filters(n_nodes, dimensions or 1, min_cosine, recall, seed)
    edges_df = _build_similarity_edges(nodes_df, family, min_cosine)
    clusters_df = (
        nodes_df.join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("gained")),
            "node",
            "left",
        )
        .join(connected_components(edges_df.select("node", "other")), "node", "left")
        .selectExpr(
            "digest",
            "weight - 1 + ifnull(gained, 0) AS n_links",
            "ifnull(component, node) AS root",
        )
    )
    return join_lookups(
        hashed_df.drop("embedding"), {"digest": clusters_df}
    ).selectExpr(
        "vec_id",
        "ifnull(n_links, 0) AS n_links",
        "ifnull(root, vec_id) AS component_id",
        "ifnull(root, vec_id) = vec_id AS kept",
    )
