"""Test helpers for building data directories, running reference SQL and comparing results."""

from __future__ import annotations

import csv
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.sources.schemas import TABLE_SCHEMAS


def add_rows(data_dir: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Append a Parquet file to a table. Each row is a full sequence or a partial column mapping."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)


def create_data_dir(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Create a data directory with the given rows; all other tables are empty."""
    for table in TABLE_SCHEMAS:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def with_line_numbers(rows: Iterable[Sequence | str]) -> list[tuple]:
    """Prepend a 1-based line number to each row or raw line."""
    return [
        (n, row) if isinstance(row, str) else (n, *row) for n, row in enumerate(rows, 1)
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two results contain the same rows, ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in value_pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a job's columns and rows match those of its reference query."""
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def read_export(
    export_dir: Path, delimiter: str = ","
) -> tuple[list[str], list[list[str]]]:
    """Return the common header of an export's part files and their rows in order."""
    headers, rows = [], []
    for part_file in sorted(export_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file, delimiter=delimiter)
        headers.append(header)
        rows += part_rows
    assert all(header == headers[0] for header in headers)
    return headers[0], rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def compute_rmse(errors: Iterable[float]) -> float:
    """Return the RMSE of the given errors."""
    squared_errors = [error * error for error in errors]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def collect_stage_metrics(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> list:
    """Run a job and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job(spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for j in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(j).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def get_shuffle_write_counts(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> list[int]:
    """Run a job and return the number of shuffle records written by each stage."""
    return [
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, job, data_dir)
    ]
