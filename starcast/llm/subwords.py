"""Subword tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import lengths_to_offsets, ranges, segment_sums
from starcast.llm.characters import mix64

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Each Python worker caches words in 2 ** 21 slots of about 50 bytes. Words that do not fit in a
# slot are not cached.
MEMORY_BITS = 21
_SLOT_BYTES = 24
_SLOT_IDS = 12

# The library's per-text overhead is about the cost of encoding one word, so uncached words are
# concatenated in groups of up to this size.
_JOINED_WORDS = 64

TOKEN_ID_DTYPE = np.dtype("<u4")

_EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def ids_crc32(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    """Return the CRC-32 of each id sequence, serialised as little-endian uint32 values."""
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    return [
        zlib.crc32(ids[start:stop])
        for start, stop in pairwise(lengths_to_offsets(lengths).tolist())
    ]


def _max_token_id(config: dict) -> int:
    """Return the largest token id. The vocabulary is a token-to-id dict or a list in id order."""
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in config["added_tokens"])))


def _encodes_words_independently(config: dict) -> bool:
    """Return whether no token can span a word and the whitespace that follows it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the model is plain byte-level BPE."""
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        model.get("type") != "BPE"
        or has_affixes
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        return None
    byte_lengths = np.zeros(_max_token_id(config) + 1, np.int32)
    byte_lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return byte_lengths


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline that follows a word, with an extra entry for the end of data."""
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= data > ord(" ")
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends. Return the segments and each text's offset into them."""
    data, offsets = _bytes_and_offsets(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class _WordCache:
    """A direct-mapped cache from words to token ids. A collision evicts the existing entry."""

    def __init__(self, id_dtype: np.dtype, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros((1 << bits, _SLOT_BYTES // 8), np.uint64)
        self.ids = np.zeros((1 << bits, _SLOT_IDS), id_dtype)
        self.lengths = np.zeros(1 << bits, np.uint8)

    def encode(
        self, words: pa.Array, encode_misses: _EncodeFn
    ) -> tuple[np.ndarray, ...]:
        """Encode distinct words. Return an id buffer and each word's start and length in it."""
        data, offsets = _bytes_and_offsets(words)
        byte_lengths = np.minimum(np.diff(offsets), _SLOT_BYTES).astype(np.uint8)
        padded = sliding_window_view(np.pad(data, (0, _SLOT_BYTES)), _SLOT_BYTES)[
            offsets[:-1]
        ]
        padded *= np.arange(_SLOT_BYTES, dtype=np.uint8) < byte_lengths[:, None]
        padded[:, -1] = byte_lengths
        keys = padded.view(np.uint64)
        slots = (
            reduce(lambda acc, part: mix64(acc + part), keys.T, 0) >> 64 - self.bits
        ).view("i8")

        misses = np.flatnonzero((self.keys.take(slots, axis=0) != keys).any(axis=1))
        miss_ids, miss_lengths = encode_misses(words.take(misses))
        id_buffer = np.append(
            self.ids.take(slots, axis=0), miss_ids.astype(self.ids.dtype)
        )
        starts = np.arange(len(words)) * _SLOT_IDS
        lengths = self.lengths[slots].astype(np.int64)
        starts[misses] = len(words) * _SLOT_IDS + lengths_to_offsets(miss_lengths)[:-1]
        lengths[misses] = miss_lengths

        cacheable = misses[
            (byte_lengths[misses] < _SLOT_BYTES) & (miss_lengths <= _SLOT_IDS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self.keys[target_slots], self.lengths[target_slots] = (
            keys[to_cache],
            lengths[to_cache],
        )
        self.ids[target_slots] = id_buffer.take(
            starts[to_cache, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        return id_buffer, starts, lengths


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _encodes_words_independently(config)
        self.token_sizes = _token_byte_lengths(config)
        self.memory = _WordCache(np.min_scalar_type(_max_token_id(config)), MEMORY_BITS)

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, np.fromiter(map(len, encodings), np.int64, len(encodings))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated groups, using token byte lengths to split the ids by word.

        Words are concatenated only where the join forms a word boundary.
        """
        if self.token_sizes is None or not len(words):
            return self._encode_each(words.cast(pa.string()).to_pylist())
        data, offsets = _bytes_and_offsets(words)
        is_group_boundary = ~_word_end_mask(data)[offsets]
        is_group_boundary[::_JOINED_WORDS] = is_group_boundary[-1] = True
        ids, _ = self._encode_each(
            _split_bytes(data, offsets[is_group_boundary]).cast(pa.string()).to_pylist()
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self.token_sizes.take(ids)), offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        segments, text_offsets = _split_at_word_ends(texts)
        words = segments.dictionary_encode()
        id_buffer, starts, lengths = self.memory.encode(
            words.dictionary, self._encode_words
        )
        word_indices = words.indices.to_numpy().astype(np.intp)
        starts = starts.take(word_indices)
        lengths = lengths.take(word_indices)
        return id_buffer.take(ranges(starts, lengths)).astype(
            TOKEN_ID_DTYPE
        ), segment_sums(lengths, text_offsets)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


@dataclass(frozen=True)
class SubwordTokenizer:
    """A broadcast tokenizer for Spark tasks. Special token strings are encoded as plain text."""

    definition: Broadcast
    vocabulary_size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ) -> SubwordTokenizer:
        """Load and broadcast a tokenizer file, by default the one in ``$TOKENIZER_DIR``."""
        tokenizer_path = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
        max_id = max(end_id, _max_token_id(json.loads(tokenizer_json)))
        return cls(spark.sparkContext.broadcast(tokenizer_json), max_id + 1, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text counts."""
        ids, lengths = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1

    @staticmethod
    def unload() -> None:
        """Free the tokenizer and word cache that this worker keeps between tasks."""
        _get_encoder.cache_clear()
