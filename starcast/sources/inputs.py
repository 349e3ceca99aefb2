"""Readers for the four input formats, with validation and a quarantine for rejected lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.sources import storage
from starcast.sources.csv_lines import classify_csv
from starcast.sources.json_lines import classify_json
from starcast.sources.lines import ACCEPTED, REJECTED_OUTCOMES, read_lines
from starcast.sources.schemas import (
    BUSINESS_RECORD,
    PAIR_RECORD,
    RATING_RECORD,
    USER_RECORD,
)
from starcast.sources.tables import table_path


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


@dataclass(frozen=True)
class ValidatedLines:
    """Parsed input lines with their validation outcomes."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed records with their ``line_no``."""
        return self.rows.where(F.col("outcome") == ACCEPTED).drop("outcome", "raw_line")

    @property
    def rejected(self) -> DataFrame:
        """``(line_no, reason, raw_line)`` for every rejected line."""
        rejected = self.rows.where(F.col("outcome").isin(*REJECTED_OUTCOMES))
        return rejected.select("line_no", F.col("outcome").alias("reason"), "raw_line")


@dataclass(frozen=True)
class InputFormat:
    """An input file format: its table and file names, record schema and validation function."""

    name: str
    text_file: str
    record: StructType
    classify: Callable[[DataFrame, StructType], DataFrame]

    def path_in(self, spark: SparkSession, directory: str) -> str:
        """Return the path of the archived lines table if it exists, else that of the text file."""
        archive_path = table_path(directory, self.name)
        return (
            archive_path
            if storage.exists(spark, archive_path)
            else f"{directory}/{self.text_file}"
        )

    def renaming(self, key_mapping: Mapping[str, str]) -> InputFormat:
        """Return a copy of this JSON format that renames top-level keys when parsing."""
        return replace(self, classify=partial(self.classify, renames=key_mapping))

    def judge(self, lines: DataFrame) -> DataFrame:
        """Add the validation outcome and typed fields. Only rejected lines keep ``raw_line``."""
        rejected_text = F.when(
            F.col("outcome").isin(*REJECTED_OUTCOMES), F.col("raw_line")
        )
        return self.classify(lines, self.record).withColumn("raw_line", rejected_text)

    def check(self, lines: DataFrame) -> ValidatedLines:
        """Validate numbered lines and materialize the result so they are parsed only once."""
        return ValidatedLines(storage.materialize(self.judge(lines)))

    def load(
        self, spark: SparkSession, path: str, output_dir: str, strict: bool = False
    ) -> DataFrame:
        """Return a file's valid records and write rejected lines to ``output_dir/quarantine``.

        In strict mode, the first rejected line raises :class:`RejectedLineError`.
        """
        return self._accept(read_lines(spark, path), path, output_dir, strict)

    def receive(
        self, spark: SparkSession, path: str, output_dir: str
    ) -> tuple[DataFrame, str]:
        """Like :meth:`load`, but also return a batch label that uniquely identifies the file.

        The label hashes every raw line plus the file's name and modification time, so a new file
        is never mistaken for an earlier one, even if it contains the same records.
        """
        lines = read_lines(spark, path)
        label = storage.compute_signature(
            storage.content_digest(lines), storage.fingerprint_files(spark, [path])
        )
        return self._accept(lines, path, output_dir, strict=False), label

    def _accept(
        self, lines: DataFrame, path: str, output_dir: str, strict: bool
    ) -> DataFrame:
        validated = self.check(lines)
        rejected = storage.write_table(
            validated.rejected, f"{output_dir}/quarantine/{self.name}"
        )
        if strict and (first_rejected := rejected.orderBy("line_no").first()):
            raise RejectedLineError(
                f"{path}, line {first_rejected.line_no}: {first_rejected.reason}"
            )
        return validated.accepted


RATINGS_CSV = InputFormat("rating_lines", "ratings.csv", RATING_RECORD, classify_csv)
PAIRS_CSV = InputFormat("pair_lines", "pairs.csv", PAIR_RECORD, classify_csv)
USERS_JSON = InputFormat("user_lines", "user.json", USER_RECORD, classify_json)
BUSINESSES_JSON = InputFormat(
    "business_lines", "business.json", BUSINESS_RECORD, classify_json
)
