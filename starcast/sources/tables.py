"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources import storage
from starcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a file stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    if not storage.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that Spark can plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
