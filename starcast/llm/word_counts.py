"""A smoothed word-level unigram model, used as a baseline for the attention model's scores.

Texts are split on ASCII whitespace, with A to Z lowercased, and terminated by one end token. The
vocabulary grows with the corpus, so it is kept as a DataFrame. Only a bounded number of the most
frequent words is broadcast, which removes the hot keys from the join that looks up the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.tasks import (
    select_id_and_text,
    slice_batches,
    repartition_if_small,
    hash_texts,
)
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.sources.storage import materialize

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 400_000
MAX_BROADCAST_WORD_BYTES = 32

# A task flushes its partial counts once it has buffered more than this many word entries.
MAX_BUFFERED_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS word
    FROM (SELECT row_number() OVER () AS row_no, * FROM documents)
), counts AS (
    SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1)::DOUBLE / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY row_no, doc_id, n
"""


@dataclass(frozen=True)
class WordCounts:
    """A ``(word, n)`` frequency table with the total and distinct token counts."""

    table: DataFrame
    n_tokens: int
    n_distinct: int


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of the text each word came from."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), _END_TOKEN)
    return (
        word_lists.flatten().filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def _partial_counts(batches: Batches) -> Iterator[Columns]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        grouped = pa.concat_tables(tables).group_by("values", use_threads=False)
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("counts", "sum")]).columns
        ]

    buffer: list[pa.Table] = []
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        buffer.append(pa.table({"values": [_END_TOKEN], "counts": [len(batch)]}))
        buffer.append(
            pa.Table.from_struct_array(_split_words(batch["text"])[0].value_counts())
        )
        if sum(map(len, buffer)) > MAX_BUFFERED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def count_words(docs: DataFrame) -> WordCounts:
    """Count token frequencies across all documents, pre-aggregating per task before the shuffle."""
    texts = select_id_and_text(repartition_if_small(docs)).select("text")
    partial_counts = map_batches(texts, _partial_counts, "word string, n long")
    counts_df = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
    return WordCounts(counts_df, n_tokens or 0, n_distinct)


def _collect_frequent_words(counts: WordCounts, limit: int) -> pa.Table:
    """Collect the most frequent short words, plus the end token.

    The frequency cutoff is the lowest power of two that selects at most ``limit`` words.
    """
    short_words = counts.table.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    count_bits = F.length(F.bin("n"))
    min_bits, remaining = 65, limit
    for bits, n_words in sorted(
        short_words.groupBy(count_bits).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) >= 0:
            min_bits = bits
    return (
        short_words.where((count_bits >= min_bits) | (F.col("word") == _END_TOKEN))
        .toArrow()
        .combine_chunks()
    )


def score_with_unigrams(
    docs: DataFrame, counts: WordCounts, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each document by the smoothed relative frequencies of its tokens.

    Returns ``doc_id``, ``text_key``, ``n_rows``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens`` and ``base_score``, a log10 probability. A null or empty text consists of just
    the end token. Distinct texts that share an id are scored separately. Duplicate rows are
    collapsed into one, with their count in ``n_rows`` and the score of a single copy.
    ``max_broadcast_words`` affects only performance.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(counts, max_broadcast_words)
    )

    def score_frequent_words(batches: Batches) -> Iterator[Columns]:
        """Yield one summary row per document for its frequent words, and one row per rare token."""
        vocab = broadcast_counts.value["word"].combine_chunks()
        frequencies = broadcast_counts.value["n"].to_numpy()
        log_ratios = np.append(np.log10(1 + frequencies / SMOOTHING), 0.0)
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            words, word_rows = _split_words(batch["text"])
            tokens = pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(batch))])
            vocab_indices = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
            token_rows = np.append(word_rows, np.arange(len(batch)))
            n_known = np.bincount(token_rows[vocab_indices >= 0], minlength=len(batch))
            doc_totals = (
                np.bincount(token_rows),
                n_known,
                np.bincount(token_rows, log_ratios[vocab_indices]),
            )
            doc_keys = batch["doc_id"], hash_texts(batch["text"])
            yield [*doc_keys, pa.nulls(len(batch)), *doc_totals]
            rare_indices = np.flatnonzero(vocab_indices[: len(words)] < 0)
            rare_doc_keys = (key.take(word_rows[rare_indices]) for key in doc_keys)
            yield [
                *rare_doc_keys,
                words.take(rare_indices),
                *[pa.nulls(len(rare_indices))] * 3,
            ]

    schema = "doc_id long, text_key long, word string, n_tokens long, n_known long, gain double"
    partial_scores = map_batches(
        select_id_and_text(repartition_if_small(docs)), score_frequent_words, schema
    )
    # Give summary rows a per-document join key that matches no word, to avoid skew on null keys.
    synthetic_key = F.concat_ws(" ", "doc_id", "text_key")
    keyed_scores = partial_scores.withColumn("word", F.coalesce("word", synthetic_key))
    oov_log_prob = math.log10(
        SMOOTHING / (counts.n_tokens + SMOOTHING * (counts.n_distinct + 1))
    )
    log_ratio = F.coalesce("gain", F.log10(1 + F.col("n") / SMOOTHING))
    n_rows = F.count("n_tokens")
    n_tokens = F.max("n_tokens")
    return (
        keyed_scores.join(counts.table, "word", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            n_rows.alias("n_rows"),
            n_tokens.alias("n_tokens"),
            F.call_function("div", F.sum("n_known") + F.count("n"), n_rows).alias(
                "n_known"
            ),
            F.lit(counts.n_tokens).cast("long").alias("train_tokens"),
            (F.sum(log_ratio) / n_rows + n_tokens * oov_log_prob).alias("base_score"),
        )
    )
