"""Text batches stored as one code point array, for vectorised character and word operations."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

from starcast.llm.arrays import lengths_to_offsets

SPACE = ord(" ")
PROSE_PUNCTUATION = ".,;:!?'\"()-‘’“”«»–—…¿¡。、，！？"

# Unicode planes from this code point up contain ideographs, which have no case.
_FIRST_IDEOGRAPH_PLANE = 0x20000

# An odd multiplier for polynomial hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes. Caseless letters and combining marks are classified as lowercase."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    PUNCTUATION = 3
    SYMBOL = 4
    BLANK = 5


def _classify_char(character: str) -> CharClass:
    if character.isspace():
        return CharClass.BLANK
    if unicodedata.category(character)[0] in "LM":
        return CharClass.UPPER if character.isupper() else CharClass.LOWER
    if character.isalnum():
        return CharClass.DIGIT
    return CharClass.PUNCTUATION if character in PROSE_PUNCTUATION else CharClass.SYMBOL


@cache
def _char_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, CharClass.LOWER, np.uint8)
    table[:_FIRST_IDEOGRAPH_PLANE] = [
        _classify_char(chr(c)) for c in range(_FIRST_IDEOGRAPH_PLANE)
    ]
    return table


@cache
def _case_fold_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() == CharClass.UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    table[_char_class_table() > CharClass.DIGIT] = SPACE
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """The start and stop offsets, text index and 64-bit hash of each word."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class CharBuffer:
    """Concatenated texts. Text ``i`` starts at ``offsets[i]``, with one whitespace terminator."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> CharBuffer:
        """Concatenate the texts unmodified, each followed by a newline."""
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(encoded, "<u4"),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def kinds(self) -> np.ndarray:
        """Return the ``CharClass`` of every character."""
        return _char_class_table().take(self.codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def folded(self) -> CharBuffer:
        """Normalize to lowercase alphanumeric words, each followed by one space."""
        codes = _case_fold_table().take(self.codes)
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        n_dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), self.offsets)
        return CharBuffer(codes[keep_mask], self.offsets - n_dropped_before)

    def words(self) -> WordSpans:
        """Return the spans and hashes of the whitespace-delimited words."""
        boundaries = np.flatnonzero(
            np.diff(self.kinds() != CharClass.BLANK, prepend=False)
        )
        starts, stops = boundaries[::2], boundaries[1::2]
        if not len(starts):
            return WordSpans(starts, stops, starts, np.zeros(0, np.uint64))
        # Compute each word's polynomial hash with the powers at its buffer position, then rescale
        # it to a common position so the hash is independent of the word's offset and batch.
        powers = np.cumprod(np.full(len(self.codes), HASH_BASE, np.uint64))
        sums = np.add.reduceat(self.codes * powers, boundaries)[::2]
        inverse_power = np.uint64(pow(HASH_BASE, -len(powers), 1 << 64))
        hashes = mix64(sums * powers[len(powers) - 1 - starts] * inverse_power)
        return WordSpans(starts, stops, self.owners(starts), hashes)
