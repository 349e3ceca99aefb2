"""The set index used by all exact similarity searches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import join_lookups, fits_broadcast
from starcast.sources.storage import materialize, release

# Members are ordered by tier: a log-scale frequency bucket, subdivided by a hash of the member.
_STEPS_PER_DOUBLING = 4
_TIERS_PER_STEP = 256

# Sets larger than this are never sorted in a single task.
MAX_SORTED_SET = 100_000

HUB_KEYS = ("hub_key_a", "hub_key_b")


def build_memberships(df: DataFrame, set_key: str, member_key: str) -> DataFrame:
    """Materialize the distinct ``(set_id, member)`` rows, such as businesses and their raters."""
    return materialize(
        df.select(set_key, member_key).toDF("set_id", "member").distinct()
    )


def select_join_side(
    df: DataFrame, side: str, *columns: str, keep: str | None = None
) -> DataFrame:
    """Select columns for one side of a self-join: ``size`` becomes ``size_a`` or ``size_b``."""
    renamed = [f"{name} AS {name}_{side}" for name in columns]
    return df.selectExpr(*renamed, *([keep] if keep else []))


@dataclass(frozen=True)
class SetIndex:
    """Sets with their members ordered by ascending frequency.

    A *hub* is a member of so many sets that enumerating their pairs is infeasible, such as an
    account that rated every business. Sets with the same hubs share a ``hub_key``, so the hubs'
    contribution to a similarity can be computed per key instead of per set.

    ``entries`` has one row per set and member, with these additional columns:

    - ``is_hub``: whether the member is a hub. Hubs sort last in every set.
    - ``tail``: the suffix length, i.e. the number of the set's members in this tier or a later one.
    - ``size``, ``n_hubs`` and ``hub_key``: set-level attributes. The key is null without hubs.
    """

    entries: DataFrame

    @cached_property
    def has_hubs(self) -> bool:
        """Whether any member is a hub."""
        return not self.entries.where("is_hub").isEmpty()

    @property
    def hub_entries(self) -> DataFrame:
        """The entries of hub members. If there are none, Spark prunes every join that uses them."""
        return self.entries.where(F.col("is_hub") & F.lit(self.has_hubs))

    @property
    def ordinary_entries(self) -> DataFrame:
        """The entries of non-hub members."""
        return self.entries.where("NOT is_hub")

    @cached_property
    def sets_with_hubs(self) -> DataFrame:
        """``(set_id, size, n_hubs, hub_key)`` for every set that contains a hub."""
        return self.hub_entries.select("set_id", "size", "n_hubs", "hub_key").distinct()

    @cached_property
    def hub_lists(self) -> DataFrame:
        """``(hub_key, hubs)``. The arrays are small: there are at most row count / hub size hubs."""
        hubs = F.collect_set(F.xxhash64("member")).alias("hubs")
        return materialize(self.hub_entries.groupBy("hub_key").agg(hubs))

    def with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add the ``shared_hubs`` count to rows that have ``hub_key_a`` and ``hub_key_b``."""
        if not self.has_hubs:
            return pairs.withColumn("shared_hubs", F.lit(0).cast("bigint"))
        lookups = {
            f"hub_key_{s}": select_join_side(self.hub_lists, s, "hub_key", "hubs")
            for s in "ab"
        }
        joined = join_lookups(
            pairs if fits_broadcast(self.hub_lists) else materialize(pairs), lookups
        )
        shared_hubs_expr = "bigint(ifnull(array_size(array_intersect(hubs_a, hubs_b)), 0)) AS shared_hubs"
        return joined.selectExpr(*pairs.columns, shared_hubs_expr)


def _frequency_tier(n_sets: Column) -> Column:
    step = F.floor(_STEPS_PER_DOUBLING * F.log2(n_sets))
    return step * _TIERS_PER_STEP + F.pmod(F.xxhash64("member"), _TIERS_PER_STEP)


def order_members(memberships: DataFrame, hub_size: int | None = None) -> DataFrame:
    """Return ``(member, tier, is_hub)`` for the output of :func:`build_memberships`.

    A member of roughly ``hub_size`` or more sets is a hub. The default is the square root of the
    row count, so no non-hub member generates many more pairs of sets than the input has rows.
    """
    hub_size = hub_size or max(2, math.isqrt(memberships.count()))
    first_hub_tier = (
        math.ceil(_STEPS_PER_DOUBLING * math.log2(hub_size)) * _TIERS_PER_STEP
    )
    tiers = memberships.groupBy("member").agg(
        _frequency_tier(F.count("*")).alias("tier")
    )
    return tiers.withColumn("is_hub", F.col("tier") >= first_hub_tier)


def build_index(memberships: DataFrame, hub_size: int | None = None) -> SetIndex:
    """Index the output of :func:`build_memberships`, ordering members by their frequency in it."""
    return build_index_with_order(memberships, order_members(memberships, hub_size))


def build_index_with_order(memberships: DataFrame, member_order: DataFrame) -> SetIndex:
    """Index sets using the output of :func:`order_members`, treating unknown members as rare.

    Searches are exact under any order shared by all sets, so sets can be reindexed incrementally.
    Positions within a set come from a cumulative sum by tier. A set too large for a single task is
    first aggregated to per-tier counts, which leaves at most a few tens of thousands of rows.
    """
    is_hub = F.col("is_hub")
    member_hash = F.xxhash64("member")
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("tier"))
    set_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def add_tiers(df: DataFrame) -> DataFrame:
        return join_lookups(df, {"member": member_order}).withColumns(
            {
                "tier": F.coalesce("tier", _frequency_tier(F.lit(1))),
                "is_hub": is_hub.eqNullSafe(True),
            }
        )

    def add_set_stats(counts: DataFrame) -> DataFrame:
        return counts.select(
            *counts.drop("n", "fingerprint").columns,
            F.sum("n").over(suffix_window).alias("tail"),
            F.sum("n").over(set_window).alias("size"),
            F.sum(F.when(is_hub, F.col("n")).otherwise(0))
            .over(set_window)
            .alias("n_hubs"),
            F.bit_xor(F.when(is_hub, F.col("fingerprint")))
            .over(set_window)
            .alias("hub_key"),
        )

    def index_small_sets(df: DataFrame) -> DataFrame:
        return add_set_stats(
            add_tiers(df).withColumns({"n": F.lit(1), "fingerprint": member_hash})
        )

    set_hash = F.xxhash64("set_id")
    large_set_sizes = (
        memberships.groupBy(set_hash).count().where(F.col("count") > MAX_SORTED_SET)
    )
    large_set_hashes = [hash_value for hash_value, _ in large_set_sizes.collect()]
    if not large_set_hashes:
        return SetIndex(materialize(index_small_sets(memberships).drop("tier")))
    member_order = materialize(member_order)
    large_set_members = materialize(
        add_tiers(memberships.where(set_hash.isin(large_set_hashes)))
    )
    tier_counts = large_set_members.groupBy("set_id", "tier", "is_hub").agg(
        F.count("*").alias("n"), F.bit_xor(member_hash).alias("fingerprint")
    )
    entries = index_small_sets(
        memberships.where(~set_hash.isin(large_set_hashes))
    ).unionByName(
        large_set_members.join(
            add_set_stats(tier_counts).drop("is_hub"), ["set_id", "tier"]
        )
    )
    index = SetIndex(materialize(entries.drop("tier")))
    release(member_order, large_set_members)
    return index
