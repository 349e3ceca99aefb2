"""Tests for shared storage, exports and keyed tables."""

from __future__ import annotations

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starcast.sources import storage
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.tables import create_literal_df
from tests.awkward import EDGE_CASE_IDS
from tests.helpers import assert_same_rows

ADVERSARIAL_IDS = [
    *EDGE_CASE_IDS,
    "back\\slash",
    '"',
    "null",
    "\ttab",
    "carriage\rreturn",
    "both\r\nbreaks",
]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_materialize_and_release_deletes_only_superseded_scratch_tables(
    spark, tmp_path
):
    source_df = storage.write_table(spark.range(3), str(tmp_path))
    first_df = storage.materialize_and_release(
        source_df, source_df.selectExpr("id + 1 AS id")
    )
    file, *_ = first_df.inputFiles()
    second_df = storage.materialize_and_release(
        first_df, first_df.selectExpr("id + 1 AS id")
    )
    assert not storage.exists(spark, file)
    assert_same_rows(source_df.union(second_df), [(0,), (1,), (2,), (2,), (3,), (4,)])


def test_ensure_shared_root_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_shared_root(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_digest_depends_on_content_but_not_row_order(spark):
    def compute_digest(*rows):
        return storage.content_digest(create_literal_df(spark, rows, "a int, b int"))

    assert compute_digest((1, 2), (3, 4)) == compute_digest((3, 4), (1, 2))
    tables = [[], [(1, 2)], [(1, 2), (1, 2)], [(1, None)], [(None, 1)]]
    digests = [compute_digest(*rows) for rows in tables]
    assert len(set(digests)) == len(digests)


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_literal_df(spark, values, "id string, value int")

    @pytest.fixture
    def table(self, spark, rows, tmp_path):
        table = KeyedTable(spark, str(tmp_path / "table"), ["id"], fan_in=3)
        table.create(rows(("a", 1), ("b", 2)))
        return table

    def test_merge_upserts_and_deletes(self, table, rows):
        table.merge("first", rows(("a", None), ("c", 3)), deletes=rows(("b", 0)))
        assert_same_rows(table.read(), [("a", None), ("c", 3)])
        assert_same_rows(table.read(before="first"), [("a", 1), ("b", 2)])

    def test_writes_are_idempotent_per_label(self, table, rows):
        for value in (5, 6):
            table.create(rows(("z", value)))
            table.append("added", rows(("c", value)))
            table.merge("changed", rows(("a", value)))
        assert_same_rows(table.read(), [("a", 5), ("b", 2), ("c", 5)])

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, spark, table, rows
    ):
        failing_col = (
            F.when(F.col("id") < 3, 9)
            .otherwise(F.raise_error("stopped"))
            .alias("value")
        )
        with pytest.raises(Exception, match="stopped"):
            table.merge(
                "batch", spark.range(4).select(F.col("id").cast("string"), failing_col)
            )
        assert_same_rows(table.read(), [("a", 1), ("b", 2)])
        table.merge("batch", rows(("a", 9)))
        assert_same_rows(table.read(), [("a", 9), ("b", 2)])

    def test_compaction_preserves_all_changes_and_labels(self, table, rows):
        table.merge("removal", rows(), deletes=rows(("b", 0)))
        table.append("addition", rows(("c", 7)))
        for value in range(8):
            table.merge(f"batch-{value}", rows(("a", value)))
        table.merge("batch-0", rows(("a", -1)))
        assert_same_rows(table.read(), [("a", 7), ("c", 7)])
        assert_same_rows(table.read(before="batch-2"), [("a", 1), ("c", 7)])
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3

    def test_merge_keeps_highest_version_regardless_of_arrival_order(self, table, rows):
        for value in (5, 9, -4, 7):
            table.merge(
                f"batch{value}", rows(("a", value), ("b", -abs(value))), version="value"
            )
        assert_same_rows(table.read(), [("a", 9), ("b", -4)])

    def test_compaction_bounds_file_count_without_reading_base_snapshot(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), ["id"])
        increments_df = spark.range(1, numPartitions=1).selectExpr("id", "1L AS total")
        table.create(increments_df)
        (base_file,) = tmp_path.rglob("part-*")
        original_bytes = base_file.read_bytes()
        base_file.write_bytes(b"unreadable on purpose")
        for batch_id in range(100):
            table.add(f"stream-{batch_id}", increments_df)
        base_file.write_bytes(original_bytes)
        assert_same_rows(table.read(), [(0, 101)])
        assert len(table.read().inputFiles()) == 10
