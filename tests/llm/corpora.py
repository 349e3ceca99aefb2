"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.tables import create_literal_df

_SYLLABLES = """
    ba be co da el fi gu ha in jo ka lu me no or pi qua re si tu ul ve wo xi yo zen
""".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    label priority row stratum votes keep toxic grade score n word gain ids shard fingerprint node
    component_id kept count item_id edits names texts growth row_key kind entity place length rank
    piece start offset digest weight home part seq _salt
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\x00",
    "é",
    "😀 日本語　text\xa0 here ",
    "x" * 5000,
    "a b",
]


def word(rng: random.Random) -> str:
    """Generate a random pseudo-word."""
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of pseudo-words mixed with English function words."""
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word(rng)
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {c: F.lit("extra") for c in CLASHING_COLUMNS if c not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with the clashing columns added."""
    return with_clashing_columns(
        create_literal_df(spark, list(rows), "doc_id long, text string")
    )


def index_rows_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def write_corpus_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write the given tables to a data directory as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
