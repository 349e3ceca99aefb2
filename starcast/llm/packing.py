"""Sequence packing: fit documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Spark counts the pieces by length,
``plan_sequences`` turns that histogram into slots, and a distributed sort assigns each piece to a
slot. Packing is global across the corpus, and planning uses only lengths, never the tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.arrays import ranges, lengths_to_segment_ids, to_list_array
from starcast.llm.configurations import Configuration, plan_sequences
from starcast.llm.subwords import SubwordTokenizer, ids_crc32
from starcast.llm.tasks import select_id_and_text, slice_batches, repartition_if_small
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.ordering import add_row_numbers
from starcast.sources.storage import materialize, release
from starcast.sources.tables import create_literal_df

MAX_SEQUENCE_LENGTH = 1024


def split_into_pieces(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, including its EOS token, and split it into ``capacity``-token pieces.

    Only the first piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start`` within
    the document, ``length``, ``ids_crc32`` and, if ``with_ids`` is set, ``ids``. A null or empty
    text yields one piece containing only the EOS token.
    """

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, max_bytes=1 << 20):
            ids, doc_lengths = tokenizer.encode(batch["text"])
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = lengths_to_segment_ids(n_pieces)
            piece_indices = ranges(0, n_pieces)
            stops = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(stops, capacity)
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices,
                stops - lengths,
                lengths,
            ]
            columns.append(ids_crc32(ids, lengths))
            yield [*columns, to_list_array(ids, lengths)] if with_ids else columns

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts_df = select_id_and_text(repartition_if_small(docs))
    return map_batches(
        texts_df, split_batches, f"{schema}, ids array<int>" if with_ids else schema
    )


def _build_slot_ranges(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Return the rank range and first slot position for each configuration and piece length."""
    slot_ranges, sequence_id = [], 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in configuration:
            slot_ranges.append(
                (length, sequence_id, offset, count, n_sequences * count)
            )
            offset += length * count
        sequence_id += n_sequences
    rows, rank = [], 1
    for *slot_range, n_slots in sorted(slot_ranges):
        rows.append((*slot_range, rank, rank + n_slots - 1))
        rank += n_slots
    return create_literal_df(
        spark,
        rows,
        "length long, first_sequence long, first_offset long, per_sequence long, "
        "first_rank long, last_rank long",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to the output of ``split_into_pieces``.

    Pieces of equal length are assigned slots in ``doc_id``, ``piece`` order, and duplicate rows
    get separate slots. The slot table is broadcast; its size depends only on ``capacity``.
    """
    materialized_df = materialize(pieces)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        materialized_df.groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
        .collect()
    ):
        if not 0 < length <= capacity:
            raise ValueError(f"pieces must hold 1 to {capacity} tokens")
        length_counts[length] = count
    slots_df = _build_slot_ranges(pieces.sparkSession, plan_sequences(length_counts))
    ranked_df = add_row_numbers(
        materialized_df, "length", "doc_id", "piece", "ids_crc32", name="rank"
    )
    release(materialized_df)
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and ``piece_lengths``.

    The input must include ``ids``. The lengths let a trainer mask cross-document attention.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .selectExpr(
            "sequence_id",
            "flatten(members.ids) AS ids",
            "members.length AS piece_lengths",
        )
    )
