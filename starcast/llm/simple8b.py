"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised over blocks.

The top four bits of each 64-bit word hold a selector, which specifies how many equal-width codes
are packed into the remaining 60 bits. A code is an id's rank in a dictionary of the most frequent
ids, so frequent ids need few bits. Code 0 is the escape code: the id is read from the next entry in
a list of literals. Each block of ids starts on a word boundary and stores its offsets into the
words and literals, so it can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector (0 to 15).
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
BLOCK_IDS = 1024
ESCAPE_CODE = 0

# All codes, including the escape code, fit in 12 bits, so a word can hold at least five.
MAX_DICTIONARY_SIZE = 4095


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(SELECTOR_COUNTS[selector]) * SELECTOR_WIDTHS[selector]).astype(
        np.uint64
    )[:, None]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes within the block."""
    sentinel_width = PAYLOAD_BITS + 1
    row_length = BLOCK_IDS + SELECTOR_COUNTS[0]
    bit_widths = np.frexp(codes)[1].astype(np.uint8)
    padded_widths = np.pad(
        bit_widths, (0, -len(bit_widths) % BLOCK_IDS), constant_values=sentinel_width
    )
    max_widths = np.full(
        (len(padded_widths) // BLOCK_IDS, row_length), sentinel_width, np.uint8
    )
    max_widths[:, :BLOCK_IDS] = padded_widths.reshape(-1, BLOCK_IDS)
    max_widths = max_widths.ravel()
    # If a selector fits, so do all sparser ones. ``max_widths`` is a sliding maximum whose window
    # grows with each iteration.
    selectors = np.full(len(max_widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths[:-step] = np.maximum(max_widths[:-step], max_widths[step:])
        selectors -= max_widths <= int(SELECTOR_WIDTHS[selector])
    return selectors.reshape(-1, row_length)[:, :BLOCK_IDS].ravel()


def pack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack codes of up to 32 bits. Return the words and each block's word offset."""
    selectors = _densest_selectors(codes)
    block_starts = np.arange(0, len(codes), BLOCK_IDS)
    is_word_start = np.zeros(len(codes), bool)
    cursors = block_starts
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(codes))]
    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.unique(word_selectors):
        word_indices = np.flatnonzero(word_selectors == selector)
        slots = codes[
            word_starts[word_indices] + np.arange(SELECTOR_COUNTS[selector])[:, None]
        ].astype(np.uint64)
        words[word_indices] |= np.bitwise_or.reduce(slots << _shifts(selector))
    return words, np.append(np.searchsorted(word_starts, block_starts), len(words))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack consecutive words into codes, decoding all words that share a selector at once."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.empty(offsets[-1], np.uint32)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        slots = (words[word_indices] >> _shifts(selector)) & np.uint64(
            (1 << SELECTOR_WIDTHS[selector]) - 1
        )
        codes[offsets[word_indices] + np.arange(SELECTOR_COUNTS[selector])[:, None]] = (
            slots
        )
    return codes


@dataclass(frozen=True)
class EncodedIds:
    """Encoded 32-bit ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    literal_offsets: np.ndarray
    literals: np.ndarray
    dictionary: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> EncodedIds:
        """Encode the ids, escaping those that occur once or are too rare for the dictionary."""
        dict_array = pa.array(ids).dictionary_encode()
        distinct_ids = dict_array.dictionary.to_numpy()
        indices = dict_array.indices.to_numpy()
        counts = np.bincount(indices)
        top_indices = np.lexsort((distinct_ids, -counts))[
            : min(MAX_DICTIONARY_SIZE, np.sum(counts > 1))
        ]
        code_lookup = np.full(len(distinct_ids), ESCAPE_CODE, np.uint16)
        code_lookup[top_indices] = np.arange(1, len(top_indices) + 1)
        codes = code_lookup[indices]
        words, word_offsets = pack(codes)
        escape_positions = np.flatnonzero(codes == ESCAPE_CODE)
        literal_offsets = np.searchsorted(
            escape_positions, np.arange(len(word_offsets)) * BLOCK_IDS
        )
        return cls(
            words,
            word_offsets,
            literal_offsets,
            ids[escape_positions],
            distinct_ids[top_indices],
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        n_blocks = len(self.word_offsets) - 1
        stop = n_blocks * BLOCK_IDS if stop is None else stop
        start_block = min(n_blocks, start // BLOCK_IDS)
        stop_block = min(n_blocks, -(-stop // BLOCK_IDS))
        codes = unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        ids = np.insert(self.dictionary, ESCAPE_CODE, 0)[codes]
        literals = self.literals[
            self.literal_offsets[start_block] : self.literal_offsets[stop_block]
        ]
        ids[codes == ESCAPE_CODE] = literals
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
