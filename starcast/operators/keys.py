"""Compact surrogate keys for long string ids, which otherwise dominate a job's shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import join_lookups
from starcast.operators.ordering import add_row_numbers
from starcast.sources.storage import materialize


def _hash(id_col: str) -> Column:
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))


@dataclass(frozen=True)
class HashKeys:
    """Hash-based surrogate keys that fall back to the original ids if any two hashes collide.

    ``table`` maps each ``id`` to its ``key``. Keys are equal if and only if their ids are, and a
    row's key can be computed without a join.
    """

    table: DataFrame
    is_hashed: bool

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> HashKeys:
        """Build keys for the distinct ids in ``id_col``."""
        ids = materialize(df.select(F.col(id_col).alias("id")).distinct())
        is_hashed = ids.groupBy(_hash("id")).count().where("count > 1").isEmpty()
        return cls(
            ids.withColumn("key", _hash("id") if is_hashed else F.col("id")), is_hashed
        )

    def key(self, id_col: str) -> Column:
        """Return the key expression for a column containing these ids."""
        return _hash(id_col) if self.is_hashed else F.col(id_col)


def build_ordered_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return ``(id, key)`` for each distinct id, with short string keys that preserve sort order."""
    ids = add_row_numbers(
        df.select(F.col(id_col).alias("id")).distinct(), "id", name="place"
    )
    n_digits = len(f"{ids.count():x}")
    return materialize(
        ids.selectExpr("id", f"lpad(hex(place), {n_digits}, '0') AS key")
    )


def restore_ids(df: DataFrame, **key_tables: DataFrame) -> DataFrame:
    """Replace the keys in each named column with the original ids from its ``(id, key)`` table."""
    lookups = {
        name: keys.selectExpr(f"key {name}", f"id _{name}")
        for name, keys in key_tables.items()
    }
    columns = (
        f"_{name} AS {name}" if name in key_tables else name for name in df.columns
    )
    return join_lookups(materialize(df), lookups, "inner").selectExpr(*columns)
