"""Read and validate the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.tables import table_path

CORPUS_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns and validate that the required ones are present."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing_columns := [
        column for column in CORPUS_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"table {name} lacks the columns {missing_columns}")
    return df
