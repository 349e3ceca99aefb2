"""Shared storage utilities for job directories, intermediate tables and resumable outputs.

All file access goes through the Hadoop FileSystem API, so any path can point to local disk,
HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import weakref
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_FOLDER = f"starcast-scratch-{uuid.uuid4().hex}"
_SCRATCH_TABLES: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash file paths, sizes and modification times without reading the file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return content_digest(files.select("path", "length", "modificationTime"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors and set it as the checkpoint directory.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only a local session
    without that setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starcast-")
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    root = fs.makeQualified(hadoop_path).toString()
    if not f"{checkpoint_dir}/".startswith(f"{root}/"):
        sc.setCheckpointDir(root)
    return root


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    return (
        output_dir or f"{ensure_shared_root(spark)}/starcast-output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage that is deleted on process exit."""
    scratch_dir = f"{ensure_shared_root(spark)}/{_SCRATCH_FOLDER}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in shared storage and read it back.

    The result survives executor loss, has its lineage truncated and gives the optimizer size
    statistics. It remains available until it is released or the process exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_TABLES.pop(df, None):
            fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the state it was derived from."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Store the rows unless an earlier run finished this table, and return the stored copy."""
    spark = rows.sparkSession
    if not is_finished(spark, path, "once"):
        write_table(rows, path)
        mark_finished(spark, path, "once")
    return spark.read.schema(rows.schema).parquet(path)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def content_digest(rows: DataFrame) -> str:
    """Hash a table's content, independent of row order, file names and modification times."""
    hash_sum = F.sum(row_hash(rows.columns).cast("decimal(38,0)"))
    return compute_signature(*rows.agg(F.count("*"), hash_sum).first())


def compute_signature(*parts: object) -> str:
    """Return a short hash of the inputs and settings that an output depends on."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def mark_finished(spark: SparkSession, output_dir: str, signature: str) -> None:
    """Write a completion marker for the given signature to an output directory.

    Overwriting the directory deletes the marker, so a partially written output never has one.
    """
    touch(spark, f"{output_dir}/_FINISHED_{signature}")


def is_finished(spark: SparkSession, output_dir: str, signature: str) -> bool:
    """Tell whether an earlier run completed this output from the same inputs and settings."""
    return exists(spark, f"{output_dir}/_FINISHED_{signature}")
