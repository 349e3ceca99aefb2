"""Jobs that validate raw input files and write them as typed tables.

Each loader writes its table and a quarantine of rejected lines under ``output_dir``, overwriting
the previous run's output. With ``strict``, any rejected line fails the job before the table is
written. ``source`` overrides the default input file in ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.text import map_to_string
from starcast.operators.ordering import latest_per_key, add_row_numbers
from starcast.sources import storage
from starcast.sources.inputs import BUSINESSES_JSON, PAIRS_CSV, RATINGS_CSV, USERS_JSON
from starcast.sources.lines import OUTCOMES, REJECTED_OUTCOMES, read_lines
from starcast.sources.schemas import BUSINESS_RECORD, PAIR_KEY, TEXT_MAP
from starcast.sources.tables import create_literal_df


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load ratings from a CSV file, preserving both IDs verbatim and requiring 1 to 5 stars."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    path = source or RATINGS_CSV.path_in(spark, data_dir)
    ratings = RATINGS_CSV.load(spark, path, output_root, strict)
    return storage.write_table(ratings.drop("line_no"), f"{output_root}/ratings")


def load_pairs_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load pairs from a CSV file, adding row numbers so predictions can preserve input order."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    path = source or PAIRS_CSV.path_in(spark, data_dir)
    pairs = PAIRS_CSV.load(spark, path, output_root, strict).drop("stars")
    numbered_pairs = add_row_numbers(pairs, "line_no").select("row_pos", *PAIR_KEY)
    return storage.write_table(numbered_pairs, f"{output_root}/pairs")


def load_user_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the latest valid record for each user from a JSON Lines file."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    path = source or USERS_JSON.path_in(spark, data_dir)
    users = latest_per_key(USERS_JSON.load(spark, path, output_root, strict), "user_id")
    return storage.write_table(users.drop("line_no"), f"{output_root}/users")


def load_business_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the latest valid record for each business from a JSON Lines file.

    The table stores attributes and hours as maps; the returned DataFrame has them as strings.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    path = source or BUSINESSES_JSON.path_in(spark, data_dir)
    businesses = latest_per_key(
        BUSINESSES_JSON.load(spark, path, output_root, strict), "business_id"
    )
    stored_df = storage.write_table(
        businesses.drop("line_no"), f"{output_root}/businesses"
    )
    map_cols = [field.name for field in BUSINESS_RECORD if field.dataType == TEXT_MAP]
    serialized_df = stored_df.withColumns(
        {name: map_to_string(F.col(name)) for name in map_cols}
    )
    return serialized_df.withColumnsRenamed({name: f"{name}_text" for name in map_cols})


def input_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count lines by validation outcome for the four input files, and write the rejected lines."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    input_files = (RATINGS_CSV, PAIRS_CSV, USERS_JSON, BUSINESSES_JSON)
    outcome_dfs = [
        file.judge(read_lines(spark, file.path_in(spark, data_dir))).select(
            F.lit(file.name).alias("file_name"), "line_no", "outcome", "raw_line"
        )
        for file in input_files
    ]
    lines = storage.materialize(reduce(DataFrame.unionByName, outcome_dfs))
    storage.write_table(
        lines.where(F.col("outcome").isin(*REJECTED_OUTCOMES)),
        f"{output_root}/rejected_lines",
    )

    combinations = [
        (file.name, outcome) for file in input_files for outcome in OUTCOMES
    ]
    combinations_df = create_literal_df(
        spark, combinations, "file_name string, outcome string"
    )
    counts = lines.groupBy("file_name", "outcome").agg(F.count("*").alias("n_lines"))
    return combinations_df.join(counts, ["file_name", "outcome"], "left").fillna(
        0, "n_lines"
    )
