"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import gc
import io
import pickle
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.storage import new_scratch_path, write_bytes

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | Sequence]

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make Starcast importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If this is not a directory, the package is in an archive that spark-submit already shipped.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Exclude the loaded modules from the garbage collection that runs after every task.

    Scanning them often takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's batches. It must yield column lists in schema order."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        settle_worker()

    return rows.mapInArrow(process_partition, spark_schema)


def to_arrow_tables(rows: DataFrame) -> RDD[pa.Table]:
    """Convert each partition, including empty ones, to a single Arrow table."""
    arrow_schema = to_arrow_schema(rows.schema)

    def serialize(batches: Batches) -> Iterator[Columns]:
        return ([[pickle.dumps(batch.cast(arrow_schema))]] for batch in batches)

    return map_batches(rows, serialize, "batch binary").rdd.mapPartitions(
        lambda partition: [
            pa.Table.from_batches(
                [pickle.loads(row.batch) for row in partition], arrow_schema
            )
        ]
    )


def from_arrow_tables(
    spark: SparkSession, tables: RDD[pa.Table], schema: str
) -> DataFrame:
    """Convert an RDD of Arrow tables, with columns in schema order, to a DataFrame."""
    serialized = tables.flatMap(
        lambda table: [(pickle.dumps(batch),) for batch in table.to_batches()]
    )

    def deserialize(batches: Batches) -> Iterator[Columns]:
        return (
            pickle.loads(payload.as_py()).columns
            for batch in batches
            for payload in batch["batch"]
        )

    return map_batches(
        spark.createDataFrame(serialized, "batch binary"), deserialize, schema
    )
