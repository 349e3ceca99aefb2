"""Round-trip tests for Simple-8b encoding and token files."""

from __future__ import annotations

import random
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.simple8b import (
    BLOCK_IDS,
    SELECTOR_COUNTS,
    SELECTOR_WIDTHS,
    EncodedIds,
    pack,
    unpack,
)
from starcast.llm.token_files import Segment, read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

BIT_WIDTH_RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 500)), max_size=8
)


def generate_run_values(runs):
    rng = np.random.default_rng(0)
    return np.array(
        [v for bits, n in runs for v in rng.integers(0, 1 << bits, n)], np.uint32
    )


def reference_bit_pack(codes):
    for start in range(0, len(codes), BLOCK_IDS):
        block = codes[start : start + BLOCK_IDS]
        while block:
            for selector, (count, width) in enumerate(
                zip(SELECTOR_COUNTS.tolist(), SELECTOR_WIDTHS.tolist())
            ):
                if count <= len(block) and max(block[:count]) < 1 << width:
                    yield selector << 60 | sum(
                        c << n * width for n, c in enumerate(block[:count])
                    )
                    block = block[count:]
                    break


@settings(deadline=None)
@given(BIT_WIDTH_RUNS_STRATEGY)
def test_vectorised_packing_matches_greedy_reference(runs):
    codes = generate_run_values(runs)
    words, _ = pack(codes)
    assert words.tolist() == list(reference_bit_pack(codes.tolist()))
    assert unpack(words).tolist() == codes.tolist()


@settings(deadline=None)
@given(BIT_WIDTH_RUNS_STRATEGY, st.integers(0, 4500), st.integers(0, 1500))
def test_any_range_of_ids_can_be_decoded(runs, start, length):
    ids = generate_run_values(runs)
    encoded = EncodedIds.encode(ids)
    assert encoded.decode().tolist() == ids.tolist()
    assert (
        encoded.decode(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_rare_ids_are_escaped_and_frequent_ids_get_short_codes():
    ids = (np.random.default_rng(1).zipf(1.2, 400_000) * 7919 % 50_257).astype(
        np.uint32
    )
    encoded = EncodedIds.encode(ids)
    serialized = Segment(np.array([5]), np.array([len(ids)]), encoded).to_bytes()
    assert len(encoded.dictionary) == 4095 and len(encoded.literals) > 0
    assert len(serialized) < 2 * len(ids)
    assert np.array_equal(Segment.from_bytes(serialized).tokens.decode(), ids)
    for corrupted in (
        serialized[:-8],
        serialized[:500] + bytes([serialized[500] ^ 1]) + serialized[501:],
        b"",
    ):
        with pytest.raises(ValueError, match="damaged"):
            Segment.from_bytes(corrupted)


def test_token_files_round_trip_all_documents_in_order(
    spark_at_scale, subwords, plain_ids, tmp_path
):
    rng = random.Random(2)
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 250_000),
        *(generate_text(rng, rng.randint(1, 99)) for _ in range(200)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [rows[-1], (rows[-1][0], "same id")]
    write_token_files(
        create_documents_df(spark_at_scale, [(1, "an earlier run")]),
        output_dir,
        subwords,
    )
    index = write_token_files(
        create_documents_df(spark_at_scale, [*rows, (None, "no id")]),
        output_dir,
        subwords,
    )

    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = plain_ids(text)
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    assert_same_rows(read_token_files(spark_at_scale, output_dir), expected)
    segments = index.orderBy("file", "byte_offset").collect()
    assert len(segments) > len({segment.file for segment in segments}) > 1
    assert all(a.start + a.n_ids == b.start for a, b in zip(segments, segments[1:]))


def test_empty_input_writes_no_token_files(spark, subwords, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), subwords)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.s8b")
    )
