"""Exact set similarity join: find all pairs whose Jaccard similarity meets a threshold.

If two sets must share ``min_overlap`` members, their j-th shared member is followed by at least
``min_overlap - j`` others in both. So only each set's prefix of rare members is joined, and
frequent members are pruned (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006; Xiao et al.,
WWW 2008). Requiring several matches in a slightly longer prefix removes most false positives
(Wang, Li and Feng, SIGMOD 2012). The remaining candidates are verified against the full sets.

Thresholds are fractions and all bounds are integers, so a pair exactly on a threshold is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import tiled_join
from starcast.operators.similarity.index import SetIndex, select_join_side
from starcast.sources.storage import materialize

PAIR_COLUMNS = ("set_id_a", "set_id_b", "size_a", "size_b")

# Require one extra prefix match for every N members of required overlap. Prefixes can be longer
# when hubs are excluded, since no remaining member is too frequent to use as a join key.
_SHARED_PER_EXTRA_MATCH = 4
_SHARED_PER_EXTRA_MATCH_WITHOUT_HUBS = 2


def _ceil_multiply_expr(value: str, factor: Fraction) -> str:
    return f"(({value}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator}"


@dataclass(frozen=True)
class Threshold:
    """The minimum Jaccard similarity and minimum overlap for two sets to count as similar."""

    similarity: Fraction = Fraction(1, 2)
    min_shared: int = 1

    def __post_init__(self) -> None:
        if not (isinstance(self.similarity, Fraction) and 0 < self.similarity <= 1):
            raise ValueError(
                f"similarity must be a Fraction in (0, 1], not {self.similarity!r}"
            )

    def needed(self, size_sum: str = "size_a + size_b") -> str:
        """Return SQL for the minimum overlap of two sets with the given combined size."""
        overlap_ratio = self.similarity / (1 + self.similarity)
        return f"greatest({_ceil_multiply_expr(size_sum, overlap_ratio)}, {self.min_shared})"

    def needed_with_any(self, size: str = "size") -> str:
        """Return SQL for the minimum overlap of a set with its smallest possible match."""
        return (
            f"greatest({_ceil_multiply_expr(size, self.similarity)}, {self.min_shared})"
        )


DEFAULT_THRESHOLD = Threshold()


def jaccard(overlap: str = "n_shared") -> Column:
    """Compute the Jaccard similarity from ``size_a``, ``size_b`` and the given overlap."""
    return F.expr(f"{overlap} / (size_a + size_b - {overlap})")


def find_candidate_pairs(
    smaller_entries: DataFrame,
    larger_entries: DataFrame,
    threshold: Threshold,
    without_hubs: bool = False,
) -> DataFrame:
    """Generate candidate pairs by prefix filtering the smaller and larger sets' index entries.

    Set ``without_hubs`` if hub entries were excluded from the inputs. The result then covers the
    similar pairs that share at least one non-hub member.
    """
    shared_per_match = (
        _SHARED_PER_EXTRA_MATCH_WITHOUT_HUBS
        if without_hubs
        else _SHARED_PER_EXTRA_MATCH
    )

    def in_prefix(tail: str, min_overlap: str) -> str:
        return f"{tail} >= {min_overlap} - {min_overlap} DIV {shared_per_match}"

    columns = ("set_id", "size", "tail", "n_hubs")
    prefixes_a = smaller_entries.where(in_prefix("tail", threshold.needed("2 * size")))
    prefixes_b = larger_entries.where(in_prefix("tail", threshold.needed_with_any()))
    min_overlap = threshold.needed()
    max_hub_matches = "max(least(n_hubs_a, n_hubs_b))" if without_hubs else "0"
    return (
        tiled_join(
            select_join_side(prefixes_a, "a", *columns, keep="member"),
            select_join_side(prefixes_b, "b", *columns, keep="member"),
            "member",
        )
        .where("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
        .where(
            f"size_a >= {min_overlap} AND {in_prefix('least(tail_a, tail_b)', min_overlap)}"
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr(f"count(*) + {max_hub_matches}").alias("matches"))
        .where(f"matches > {min_overlap} DIV {shared_per_match}")
        .drop("matches")
    )


def join_shared_members(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Join each candidate pair to its shared members, expanding the smaller set (``a``) first."""
    members_a = members.withColumnRenamed("set_id", "set_id_a")
    members_b = select_join_side(members, "b", "set_id", keep="member")
    expanded_pairs = tiled_join(materialize(candidates), members_a, "set_id_a")
    return expanded_pairs.join(members_b, ["set_id_b", "member"])


def verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return ``(id_1, id_2, n_shared, similarity)`` for qualifying candidates, smaller id first."""
    return (
        join_shared_members(candidates, members.select("set_id", "member"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .where(f"n_shared >= {threshold.needed()}")
        .select(
            F.least("set_id_a", "set_id_b").alias("id_1"),
            F.greatest("set_id_a", "set_id_b").alias("id_2"),
            "n_shared",
            jaccard().alias("similarity"),
        )
    )


def similar_pairs(
    index: SetIndex, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(id_1, id_2, n_shared, similarity)`` once for every pair of similar sets."""
    candidates = find_candidate_pairs(index.entries, index.entries, threshold)
    return verify_candidates(candidates, index.entries, threshold)


def find_similar_pairs_involving(
    index: SetIndex, other_index: SetIndex, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Like :func:`similar_pairs`, but also return pairs between ``index`` and ``other_index``.

    Both must use the same member ordering. ``other_index`` may omit members absent from ``index``.
    """
    all_entries = index.entries.unionByName(other_index.entries)
    candidates = find_candidate_pairs(
        index.entries, all_entries, threshold
    ).unionByName(find_candidate_pairs(other_index.entries, index.entries, threshold))
    return verify_candidates(candidates, all_entries, threshold)
