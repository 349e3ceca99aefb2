"""Compute each set's overlap with all other sets locally within a partition.

Pairs of overlapping sets far outnumber the input rows, so the pairs are never shuffled. Instead,
sets get integer codes and are partitioned into blocks, and each member's posting list is sent once
to every block it references. A task then processes one set at a time and emits only its results.

This applies to *plain* sets. Sets with hubs (high-frequency members) or with very many members are
counted with a ``groupBy``, which distributes a single set across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.joins import join_lookups, get_shuffle_partitions
from starcast.operators.ordering import add_row_numbers
from starcast.operators.similarity.index import SetIndex, select_join_side
from starcast.operators.similarity.threshold import PAIR_COLUMNS
from starcast.sources.storage import materialize

MAX_PLAIN_SIZE = 20_000

# Target number of posting list entries per task, at four bytes each.
BLOCK_ENTRIES = 16_000_000


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, first_indices = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, first_indices[1:])))


@dataclass(frozen=True)
class SetBlock:
    """A partition of plain sets. ``members`` maps a set code to its members' indices in ``lists``.

    Codes form contiguous runs of equal-sized sets and are ordered by set id within each run.
    """

    lists: pa.ListArray
    members: dict[int, np.ndarray]
    run_starts: np.ndarray
    run_sizes: np.ndarray

    def runs(self, codes: np.ndarray | int) -> np.ndarray:
        """Return the run index of each code."""
        return self.run_starts.searchsorted(codes, "right") - 1

    def overlaps(self, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted codes of overlapping sets, overlap counts and Jaccard similarities."""
        postings = self.lists.take(self.members[code]).values.to_numpy()
        neighbours, n_shared = np.unique(postings[postings != code], return_counts=True)
        size_sums = (
            self.run_sizes[self.runs(code)] + self.run_sizes[self.runs(neighbours)]
        )
        return neighbours, n_shared, n_shared / (size_sums - n_shared)


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index from members to the codes of the sets that contain them.

    ``sets`` holds ``(code, set_id, size, hub_key, is_plain)``, with plain sets numbered first.
    ``lists`` holds the ``(member, codes)`` posting lists. Hubs are excluded to bound their length.
    """

    index: SetIndex
    sets: DataFrame
    lists: DataFrame

    @classmethod
    def of(cls, index: SetIndex, entries: DataFrame) -> InvertedIndex:
        """Build the index from non-hub ``(set_id, member)`` rows. Extra columns become arrays."""
        is_plain = f"n_hubs = 0 AND size <= {MAX_PLAIN_SIZE} AS is_plain"
        sets = index.entries.selectExpr(
            "set_id", "size", "hub_key", is_plain
        ).distinct()
        sets = add_row_numbers(sets, F.desc("is_plain"), "size", "set_id", name="code")
        sets = materialize(sets.withColumn("code", F.col("code").cast("int")))
        extra_columns = entries.drop("set_id", "member").columns
        posting_lists = (
            join_lookups(entries, {"set_id": sets.select("set_id", "code")}, "inner")
            .repartition("member")
            .groupBy("member")
            .agg(
                F.sort_array(F.collect_list(F.struct("code", *extra_columns))).alias(
                    "items"
                )
            )
            .selectExpr(
                "member",
                "items.code AS codes",
                *(f"items.{name}" for name in extra_columns),
            )
        )
        return cls(index, sets, materialize(posting_lists))

    def counted(self, query_sets: DataFrame) -> DataFrame:
        """Return ``(code_a, code_b, shared_others)`` overlaps for each ``code`` in ``query_sets``.

        The caller must handle pairs that share only hubs.
        """
        lookups = {
            "code_a": materialize(query_sets.selectExpr("code AS code_a").distinct())
        }
        return (
            join_lookups(
                self.lists.selectExpr("explode(codes) AS code_a", "codes"),
                lookups,
                "left_semi",
            )
            .selectExpr("code_a", "explode(codes) AS code_b")
            .where("code_a != code_b")
            .groupBy("code_a", "code_b")
            .agg(F.count("*").alias("shared_others"))
        )

    def described(self, overlap_counts: DataFrame) -> DataFrame:
        """Enrich overlap counts with set ids, sizes, ``n_shared`` and its ``shared_hubs`` part."""
        columns = ("code", "set_id", "size", "hub_key")
        lookups = {
            f"code_{side}": select_join_side(self.sets, side, *columns) for side in "ba"
        }
        pairs = self.index.with_shared_hubs(
            join_lookups(materialize(overlap_counts), lookups, "inner")
        )
        return pairs.selectExpr(
            "code_a",
            "code_b",
            *PAIR_COLUMNS,
            "shared_others + shared_hubs AS n_shared",
            "shared_hubs",
        )

    def map_blocks(
        self,
        func: Callable[[SetBlock, pa.Table], Iterable[Columns]],
        schema: str,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block of plain sets and its ``requests``, routed by ``code``."""
        # Safe to collect: distinct sizes sum to at most the row count, so there are O(sqrt(n)) runs.
        runs = self.sets.groupBy("is_plain", "size").agg(
            F.min("code").alias("start"), F.count("*")
        )
        runs = sorted(runs.collect(), key=lambda run: run.start)
        starts, sizes = (
            np.array([run[name] for run in runs]) for name in ("start", "size")
        )
        n_plain = sum(n_sets for is_plain, *_, n_sets in runs if is_plain)
        shared_lists = self.lists.where("size(codes) > 1")
        n_entries = shared_lists.selectExpr(
            "ifnull(sum(pow(size(codes), 2)), 0)"
        ).first()[0]
        n_blocks = max(
            get_shuffle_partitions(shared_lists.sparkSession),
            math.ceil(n_entries / BLOCK_ENTRIES),
        )

        block_ids_expr = f"transform(filter(codes, code -> code <= {n_plain}), code -> code % {n_blocks})"
        block_rows = shared_lists.selectExpr(
            f"explode(array_distinct({block_ids_expr})) AS block",
            "int(NULL) AS code",
            "codes AS list",
        )
        if requests is not None:
            routed_requests = requests.withColumn("block", F.col("code") % n_blocks)
            block_rows = block_rows.unionByName(
                routed_requests, allowMissingColumns=True
            )

        def process_block(batches: Batches) -> Iterator[Columns]:
            posting_lists, request_batches = [], []
            for batch in batches:
                block_id = batch["block"][0].as_py()
                posting_lists.append(batch["list"].drop_null())
                request_batches.append(batch.filter(batch["code"].is_valid()))
            if not posting_lists:
                return
            posting_lists = pa.concat_arrays(posting_lists)
            codes = posting_lists.flatten().to_numpy()
            local_indices = np.flatnonzero(
                (codes % n_blocks == block_id) & (codes <= n_plain)
            )
            list_indices = (
                posting_lists.offsets.to_numpy().searchsorted(local_indices, "right")
                - 1
            )
            members = {
                code: list_indices[idx]
                for code, idx in positions_by_value(codes[local_indices]).items()
            }
            yield from func(
                SetBlock(posting_lists, members, starts, sizes),
                pa.Table.from_batches(request_batches),
            )

        return map_batches(
            block_rows.repartitionById(n_blocks, "block"), process_block, schema
        )
