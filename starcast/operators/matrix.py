"""A feature matrix represented by its unjoined source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.features import FEATURES, enrich
from starcast.operators.scaling import sum_row_counts, count_rows_per_id, scale_features
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.storage import content_digest, materialize, compute_signature


@dataclass(frozen=True)
class MatrixParts:
    """Ratings or pairs, the encoded profiles they reference, and the feature scaling ranges.

    Each feature depends on only one of a row's two ids, so per-value transformations are cheaper
    before the join, where they run once per profile instead of once per row. ``counts`` optionally
    holds the materialized ``count_rows_per_id`` result, which avoids several scans of the rows.
    """

    rows: DataFrame
    users: DataFrame
    businesses: DataFrame
    ranges: DataFrame
    counts: Mapping[str, DataFrame] | None = None

    @property
    def profiles(self) -> dict[str, DataFrame]:
        """The user and business profile tables, indexed by join key."""
        return dict(zip(PAIR_KEY, (self.users, self.businesses)))

    def count(self) -> int:
        """Return the number of rows."""
        return (
            sum_row_counts(self.counts).first()[0] if self.counts else self.rows.count()
        )

    def where(self, condition: Column | str) -> MatrixParts:
        """Filter the rows by a condition that references only their own columns."""
        return replace(self, rows=self.rows.where(condition), counts=None)

    def only(self, line_numbers: DataFrame) -> MatrixParts:
        """Filter to a small set of ``line_no`` values and the profiles those rows reference."""
        selected_rows = materialize(
            self.rows.join(F.broadcast(line_numbers), "line_no", "left_semi")
        )
        referenced_profiles = (
            materialize(table.join(F.broadcast(selected_rows), key, "left_semi"))
            for key, table in self.profiles.items()
        )
        return MatrixParts(selected_rows, *referenced_profiles, self.ranges)


Matrix = DataFrame | MatrixParts


def to_joined_matrix(matrix: Matrix) -> DataFrame:
    """Return each row with its 38 scaled features. The label column, if present, comes last."""
    if not isinstance(matrix, MatrixParts):
        return matrix
    label_cols = ["stars"] if "stars" in matrix.rows.columns else []
    leading_cols = [
        name for name in matrix.rows.columns if name not in (*PAIR_KEY, *label_cols)
    ]
    enriched = enrich(matrix.rows, matrix.users, matrix.businesses)
    return scale_features(
        enriched.select(*leading_cols, *PAIR_KEY, *FEATURES, *label_cols), matrix.ranges
    )


def fingerprint_matrix(matrix: Matrix) -> str:
    """Return a digest of the matrix content, ignoring profiles that no row references."""
    if not isinstance(matrix, MatrixParts):
        return content_digest(matrix)
    counts = matrix.counts or count_rows_per_id(matrix.rows)
    referenced_profiles = (
        table.drop("line_no").join(counts[key].select(key), key)
        for key, table in matrix.profiles.items()
    )
    bounds = matrix.ranges.select("feature", "min_value", "max_value")
    return compute_signature(
        *map(content_digest, (matrix.rows, *referenced_profiles, bounds))
    )
