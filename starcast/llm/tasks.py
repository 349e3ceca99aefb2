"""Helpers for processing a corpus inside Spark tasks, in size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import chunk_ranges_by_size
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.joins import estimate_size_bytes

# Maximum bytes of text per slice. Intermediate arrays are roughly a dozen times larger.
MAX_SLICE_BYTES = 1 << 19

# A table with fewer bytes per core than this has too few file splits to keep every core busy.
SPLIT_BYTES = 4 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Large tables are returned without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * SPLIT_BYTES
        else df
    )


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and text of rows with a non-null id, replacing null text with an empty string."""
    return docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text, used to distinguish rows that share an id."""
    hashes = map(xxhash.xxh3_64_intdigest, texts.cast(pa.binary()).to_pylist())
    return np.fromiter(hashes, np.uint64, len(texts)).view(np.int64)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes``, or a single oversized value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame, map_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return each document's ``doc_id`` and the columns that ``map_fn`` computes from its text."""

    def map_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield [batch["doc_id"], *map_fn(batch["text"])]

    return map_batches(
        select_id_and_text(repartition_if_small(docs)),
        map_partition,
        f"doc_id long, {schema}",
    )


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum per-batch count arrays of length ``size``. Only the totals are collected to the driver."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += count_fn(batch)
        yield [np.flatnonzero(totals), totals[totals != 0]]

    partial_counts = map_batches(df, sum_partition, "cell int, n long")
    indices, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    totals = np.zeros(size, np.int64)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals
