"""Test the array, character and tokenizer helpers against plain Python references."""

from __future__ import annotations

import os
import random
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm.arrays import chunk_ranges_by_size, spanning_forest_edges
from starcast.llm.characters import CharBuffer
from starcast.llm.subwords import (
    TOKENIZER_DIR_ENV_VAR,
    SubwordTokenizer,
    _CachingEncoder,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　aZé1.'😀日—",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
    | st.text(),
    max_size=5,
)


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunk_ranges_cover_all_items_within_size_limit(sizes, limit):
    ranges = list(chunk_ranges_by_size(np.array(sizes, int), limit))
    assert [n for start, stop in ranges for n in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[start:stop]) <= limit or stop == start + 1 for start, stop in ranges
    )


@given(st.lists(st.tuples(st.integers(-5, 25), st.integers(-5, 25))))
def test_spanning_forest_edges_point_to_smallest_node_in_component(edges):
    components = {node: {node} for node in chain(*edges)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    nodes, roots = spanning_forest_edges(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == {
        n: min(c) for n, c in components.items() if n != min(c)
    }


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.text(max_size=9))
def test_word_hash_is_independent_of_context(texts, leading_text):
    def hash_words(texts):
        words = CharBuffer.of(texts).words()
        expected = [(n, word) for n, text in enumerate(texts) for word in text.split()]
        assert words.owners.tolist() == [n for n, _ in expected]
        return {
            (word.rstrip("\0"), word_hash)
            for (_, word), word_hash in zip(expected, words.hashes)
        }

    pairs = hash_words(texts) | hash_words([leading_text, *texts])
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_folding_lowercases_words_and_preserves_text_boundaries():
    folded = CharBuffer.of(["  Héllo,\n«WORLD»!! 42", "", "...", "İ x"]).folded()
    text = "".join(map(chr, folded.codes))
    parts = [
        text[start:stop] for start, stop in zip(folded.offsets, folded.offsets[1:])
    ]
    assert parts == ["héllo world 42 ", "", "", "i x "]


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(subwords, plain_ids, texts):
    ids, lengths = subwords.encode(pa.array(["cut off", *texts], pa.string()).slice(1))
    assert ids.tolist() == list(chain(*map(plain_ids, texts)))
    assert lengths.tolist() == [len(plain_ids(text)) for text in texts]


def test_encoding_handles_cache_slot_collisions_and_overflow(
    subwords, plain_ids, monkeypatch
):
    monkeypatch.setattr("starcast.llm.subwords.MEMORY_BITS", 3)
    encoder = _CachingEncoder(subwords.definition.value)
    rng = random.Random(1)
    words = ["a", "a\0", "one", "two", "😀😀😀😀😀", "1a" * 10]
    words += ["x" * 21 + suffix for suffix in ("a", "bc", "bd")]
    for text in (" ".join(rng.choices(words, k=9)) for _ in range(200)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)[:-1]


def test_uncached_words_are_encoded_in_batches(subwords, plain_ids, monkeypatch):
    encoder = _CachingEncoder(subwords.definition.value)
    recorded_inputs = []
    original_encode = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: recorded_inputs.extend(texts) or original_encode(texts),
    )
    texts = [
        " ".join(f"w{n}é" for n in range(1000)),
        "ends in ",
        " starts",
        "glued",
        "on\n",
        "'s",
    ]
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [plain_ids(text)[:-1] for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )
    assert len(recorded_inputs) < 30


def test_normalising_tokenizer_encodes_whole_texts(spark):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
    text = "Mixed  CASE, and\nlines"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ids, _ = SubwordTokenizer.load(spark, path, end_id=7).encode(pa.array([text]))
    assert ids.tolist() == [*expected, 7]
