"""Read input files as numbered lines and define the validation outcomes of a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ordering import add_global_positions
from starcast.sources.schemas import NUMBERED_LINE

HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"

# In order of precedence: a line is assigned the first outcome that applies.
OUTCOMES = (HEADER, BLANK, MALFORMED, NO_ID, BAD_VALUE, ACCEPTED)
REJECTED_OUTCOMES = (MALFORMED, NO_ID, BAD_VALUE)


def number_in_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then position in the file."""
    # Spark pads part numbers to five digits; pad to six so part 100000 sorts after part 99999.
    sortable_path = F.regexp_replace(
        "_metadata.file_path", r"/part-(\d{5})-", "/part-0$1-"
    )
    with_sort_keys = scan_df.select(
        "*",
        sortable_path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_counter"),
    )
    return add_global_positions(
        with_sort_keys, ["_file", "_split"], "_counter", output_col
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, raw_line)`` from a UTF-8 text file, directory or glob pattern.

    A path ending in ``.parquet`` is read as an archive that already has this schema.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(NUMBERED_LINE).parquet(path)
    return number_in_file_order(
        spark.read.schema("raw_line string").text(path), "line_no"
    )
