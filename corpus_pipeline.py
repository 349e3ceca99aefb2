"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is materialized as Parquet in shared storage before the next stage reads it. All stages except the
last preserve the input columns.

Null text is treated as empty, and text is never truncated. The filtering stages drop rows with a
null id, and deduplication drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.decontamination import drop_contaminated, find_contamination
from starcast.llm.jobs import get_surrogate_key
from starcast.llm.packing import split_into_pieces, pack_pieces
from starcast.llm.simhash import keep_representatives, cluster_by_simhash
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.surrogates import replace_personal_data
from starcast.llm.tables import read_corpus_table
from starcast.llm.toxicity import drop_toxic, fit_severity_from_flags
from starcast.sources.storage import materialize_and_release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using the labelled data in ``sf_dir``."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_severity_from_flags(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return keep_representatives(docs, cluster_by_simhash(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` to match the new text."""
    return replace_personal_data(
        docs, get_surrogate_key(spark), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a 1,024-token sequence."""
    return pack_pieces(split_into_pieces(docs, SubwordTokenizer.load(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    The pieces include their token ``ids``, so ``assemble_sequences`` needs no other input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs
