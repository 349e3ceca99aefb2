"""A Parquet table with atomic, idempotent batch writes."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ordering import latest_per_key
from starcast.sources import storage

_APPEND, _MERGE, _ADD = "append", "merge", "add"


class _ChangeSet(NamedTuple):
    """The changes from batch ``first`` through the batch that names the parent directory."""

    first: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as initial rows plus numbered batches.

    A batch writes only its own rows and is committed once Spark writes its ``_SUCCESS`` marker, so
    a failure never leaves it partially applied. Each batch has a label that acts as an idempotency
    key: a batch whose label is already committed is skipped.

    Compaction is tiered: every ``fan_in`` change sets of one tier are compacted into one of the
    next. Read and write amplification therefore grow only logarithmically with the number of
    batches. Files are never overwritten. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    fan_in: int = 8

    def create(self, df: DataFrame) -> None:
        """Write the initial rows unless the table already exists."""
        if not self.exists():
            self.append("start", df)

    def exists(self) -> bool:
        """Return whether the initial rows have been committed."""
        return bool(self._folders(0))

    def holds(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return self._number_of(label) is not None

    def is_latest(self, label: str) -> bool:
        """Return whether the batch with this label is the most recently committed one."""
        return self._number_of(label) == self._n_batches() - 1

    def append(self, label: str, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._apply(_APPEND, label, df)

    def merge(
        self,
        label: str,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: str | None = None,
    ) -> None:
        """Upsert the full rows in ``upserts`` and delete the keys in ``deletes``.

        The latest batch wins. If a ``version`` column is given, its highest value wins instead.
        """
        self._apply(_MERGE, label, upserts, deletes, version)

    def add(self, label: str, increments: DataFrame) -> None:
        """Increment each key's totals. The table must hold only totals and take no merges."""
        self._apply(_ADD, label, increments)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, or the snapshot just before the batch labelled ``before``."""
        stop = self._number_of(before) if before else None
        change_sets = self._live(self._n_batches() if stop is None else stop)
        if not change_sets:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        # No row is replaced before the first merge, so the bulk of the table skips deduplication.
        base_sets = (
            list(takewhile(lambda change_set: change_set.kind != _MERGE, change_sets))
            or change_sets[:1]
        )
        df = self._folded(base_sets)
        if delta_sets := change_sets[len(base_sets) :]:
            changes = self._folded(delta_sets)
            df = df.join(changes, list(self.key), "left_anti").unionByName(changes)
        return df.where("NOT _deleted").drop("_version", "_deleted")

    def _folders(self, batch_no: int) -> list[_ChangeSet]:
        """List a batch's committed change sets: its own and any compaction that ends at it."""
        markers = storage.glob_paths(
            self.spark, f"{self.path}/{batch_no:09d}/*/_SUCCESS"
        )
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        name_parts = (path.rsplit("/", 1)[1].split(".") for path in paths)
        return [
            _ChangeSet(int(parts[0]), *parts[1:3], path)
            for parts, path in zip(name_parts, paths)
        ]

    def _n_batches(self) -> int:
        """Count batches by exponential search. Their numbers are contiguous, so none is missed."""
        upper_bound = 1
        while self._folders(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._folders(n),
        )

    def _number_of(self, label: str) -> int | None:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"a label holds only letters, digits and dashes, not {label!r}"
            )
        attempts = storage.glob_paths(self.spark, f"{self.path}/labels/{label}/*")
        batch_numbers = (int(attempt.rsplit("/", 1)[1]) for attempt in attempts)
        return next(
            (n for n in batch_numbers if label in (c.label for c in self._folders(n))),
            None,
        )

    def _live(self, stop: int, start: int = 0) -> list[_ChangeSet]:
        """Return the fewest change sets that cover batches ``[start, stop)``, oldest first."""
        change_sets: list[_ChangeSet] = []
        while stop > start:
            change_sets.insert(0, min(self._folders(stop - 1)))
            stop = change_sets[0].first
        return change_sets

    def _folded(self, change_sets: Sequence[_ChangeSet]) -> DataFrame:
        """Compact change sets into one net change per key, equivalent to applying them in order."""
        df = self.spark.read.parquet(*(change_set.path for change_set in change_sets))
        if len(change_sets) == 1 or _resolve_change_kind(change_sets) == _APPEND:
            return df
        if _resolve_change_kind(change_sets) == _MERGE:
            return latest_per_key(df, *self.key, order="_version")
        agg_funcs = {"_version": F.max, "_deleted": F.max}
        value_cols = (name for name in df.columns if name not in self.key)
        return df.groupBy(*self.key).agg(
            *(agg_funcs.get(c, F.sum)(c).alias(c) for c in value_cols)
        )

    def _apply(
        self,
        kind: str,
        label: str,
        df: DataFrame,
        deletes: DataFrame | None = None,
        version: str | None = None,
    ) -> None:
        if self.holds(label):
            return
        value_cols = [name for name in df.columns if name not in self.key]
        changes = df.select(*self.key, *value_cols, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        batch_no = self._n_batches()
        version_col = F.col(version) if version else F.lit(batch_no)
        storage.touch(self.spark, f"{self.path}/labels/{label}/{batch_no}")
        self._write(
            changes.withColumn("_version", version_col.cast("long")),
            batch_no,
            batch_no,
            kind,
            label,
        )

        compaction_span = 1
        while batch_no and batch_no % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        if compaction_span > 1:
            first_batch = batch_no + 1 - compaction_span
            change_sets = self._live(batch_no + 1, first_batch)
            self._write(
                self._folded(change_sets),
                first_batch,
                batch_no,
                _resolve_change_kind(change_sets),
                label,
            )

    def _write(
        self,
        changes: DataFrame,
        first_batch: int,
        last_batch: int,
        kind: str,
        label: str,
    ) -> None:
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{last_batch:09d}/{first_batch}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        )


def _resolve_change_kind(change_sets: Sequence[_ChangeSet]) -> str:
    return next(
        (change_set.kind for change_set in change_sets if change_set.kind != _APPEND),
        _APPEND,
    )
