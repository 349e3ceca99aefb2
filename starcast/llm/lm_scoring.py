"""Document scoring with a self-attention language model trained on the corpus itself.

Training is data-parallel with iterative parameter mixing (McDonald et al., 2010). The documents are
split into a few phases, and each phase into shards of bounded size. Every shard trains a replica of
the current model, and the averaged replicas initialise the next phase. Each training token is seen
once. Sharding depends only on the documents, so the model is independent of the cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import lengths_to_offsets, to_list_array
from starcast.llm.attention import Architecture, AttentionModel
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import map_texts, slice_batches, sum_batch_counts, hash_texts
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.sources.storage import materialize

# (Cumulative fraction of the randomly ordered documents, learning rate) per phase. The early phases
# are short, so that the replicas learn a shared representation before their parameters diverge.
TRAINING_PHASES = ((0.05, 0.02), (0.2, 0.015), (0.5, 0.01), (1.0, 0.005))
SHARD_TOKENS = 2_000_000
MIN_SHARDS = 4

# Parameters are averaged in chunks of this size, so that no task receives every replica in full.
_PARAMETER_CHUNK_SIZE = 256


def is_held_out() -> Column:
    """Return a predicate for the deterministic 10% holdout split, which no model trains on."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def _token_id_dtype(tokenizer: SubwordTokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.vocabulary_size <= 1 << 16 else "<u4")


def _unpack_token_ids(
    batch: pa.RecordBatch | pa.Table, id_dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    return (
        np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype),
        batch["n_subwords"].to_numpy(),
    )


def tokenize_documents(docs: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Tokenize and materialize as ``doc_id``, ``text_key``, ``n_subwords`` and packed ``ids``."""
    id_dtype = _token_id_dtype(tokenizer)

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, lengths = tokenizer.encode(texts)
        buffer = ids.astype(id_dtype).tobytes()
        offsets = lengths_to_offsets(lengths) * id_dtype.itemsize
        packed_ids = [buffer[start:stop] for start, stop in pairwise(offsets.tolist())]
        return [hash_texts(texts), lengths, packed_ids]

    return materialize(
        map_texts(docs, tokenize_batch, "text_key long, n_subwords long, ids binary")
    )


def _train_phase(
    model: AttentionModel,
    phase_df: DataFrame,
    id_dtype: np.dtype,
    n_shards: int,
    learning_rate: float,
) -> AttentionModel:
    broadcast_model = phase_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(batches: Batches) -> Iterator[Columns]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches).sort_by(
            [("doc_id", "ascending"), ("ids", "ascending")]
        )
        ids, lengths = _unpack_token_ids(shard, id_dtype)
        params = broadcast_model.value.learn(
            ids, lengths, learning_rate, seed=shard["shard"][0].as_py()
        )
        sizes = np.bincount(np.arange(len(params)) // _PARAMETER_CHUNK_SIZE)
        yield [
            np.arange(len(sizes)),
            to_list_array(params, sizes),
            np.full(len(sizes), len(ids)),
        ]

    sharded_df = phase_df.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    replica_params_df = map_batches(
        sharded_df.repartitionById(n_shards, "shard"),
        train_shard,
        "slab long, values array<float>, n_tokens long",
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("values")), F.col("n_tokens").cast("double")
    )
    chunks = sorted(
        replica_params_df.groupBy("slab").agg(vector_to_array(weighted_mean)).collect()
    )
    broadcast_model.destroy()
    if not chunks:
        return model
    return replace(
        model,
        parameters=np.concatenate([chunk for _, chunk in chunks], dtype=np.float32),
    )


def train_language_model(
    tokenized_df: DataFrame,
    tokenizer: SubwordTokenizer,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> AttentionModel:
    """Train for one epoch on the given rows from ``tokenize_documents``.

    Empty input returns a model that assigns all token ids the same probability.
    """
    id_dtype = _token_id_dtype(tokenizer)
    vocab_size = tokenizer.vocabulary_size

    def count_token_ids(batch: pa.RecordBatch) -> np.ndarray:
        SubwordTokenizer.unload()
        chunks = slice_batches([batch], "ids")
        return sum(
            np.bincount(_unpack_token_ids(chunk, id_dtype)[0], minlength=vocab_size)
            for chunk in chunks
        )

    counts = sum_batch_counts(tokenized_df, count_token_ids, vocab_size)
    model = AttentionModel.untrained(counts, architecture, seed)
    hash_fraction = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1000)) / 1000
    start = 0.0
    for stop, learning_rate in TRAINING_PHASES:
        n_shards = max(
            MIN_SHARDS, math.ceil(counts.sum() * (stop - start) / SHARD_TOKENS)
        )
        phase_df = tokenized_df.where((hash_fraction >= start) & (hash_fraction < stop))
        model = _train_phase(model, phase_df, id_dtype, n_shards, learning_rate)
        start = stop
    return model


def score_with_model(
    tokenized_df: DataFrame, tokenizer: SubwordTokenizer, model: AttentionModel
) -> DataFrame:
    """Score the output of ``tokenize_documents`` without a shuffle.

    Returns ``doc_id``, ``text_key``, ``score`` (the log10 probability of the whole text including
    its EOS token), ``n_subwords`` and ``perplexity`` per subword. A null or empty text is scored as
    a single EOS token.
    """
    broadcast_model = tokenized_df.sparkSession.sparkContext.broadcast(model)
    id_dtype = _token_id_dtype(tokenizer)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            ids, lengths = _unpack_token_ids(batch, id_dtype)
            token_log_probs = broadcast_model.value.token_log_probabilities(
                ids, lengths
            )
            doc_log_probs = np.add.reduceat(
                token_log_probs, lengths_to_offsets(lengths)[:-1]
            )
            metrics = (
                doc_log_probs / math.log(10),
                lengths,
                np.exp(-doc_log_probs / lengths),
            )
            yield [batch["doc_id"], batch["text_key"], *metrics]

    schema = (
        "doc_id long, text_key long, score double, n_subwords long, perplexity double"
    )
    return map_batches(tokenized_df, score_batches, schema)
