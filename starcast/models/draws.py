"""Random sampling for gradient boosting that reproduces MLlib's results for the same seed."""

from __future__ import annotations

import struct
from collections.abc import Iterator

_INT, _LONG = 2**32, 2**64


def _to_int32(value: int) -> int:
    return (value + _INT // 2) % _INT - _INT // 2


def _rotate_left(value: int, bits: int) -> int:
    return sum(divmod(value % _INT << bits, _INT))


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", (value % _LONG).to_bytes(8, "big")):
        state ^= _rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593
        state = (_rotate_left(state, 13) * 5 + 0xE6546B64) % _INT
    state ^= 8
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % _INT
    return state


def _xorshift_stream(seed: int) -> Iterator[int]:
    low_bits = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low_bits) << 32 | low_bits
    while True:
        state ^= (state << 21) % _LONG
        state ^= state >> 35
        state ^= (state << 4) % _LONG
        yield state


def _lcg_stream(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield _to_int32(state >> 16)


def derive_split_sample_seed(seed: int) -> int:
    """Derive the seed used to sample rows for candidate split thresholds."""
    return _to_int32(next(_xorshift_stream(seed)))


def sample_feature_subsets(
    seed: int, n_features: int, subset_size: int
) -> Iterator[list[int]]:
    """Yield the candidate features for each successive tree node, using reservoir sampling."""
    seed_rng = _lcg_stream(seed)
    while True:
        reservoir = list(range(subset_size))
        rng = _xorshift_stream((next(seed_rng) << 32) + next(seed_rng))
        for feature in range(subset_size, n_features):
            uniform = ((next(rng) % 2**26 << 27) + next(rng) % 2**27) / 2**53
            if (index := int(uniform * (feature + 1))) < subset_size:
                reservoir[index] = feature
        yield reservoir
