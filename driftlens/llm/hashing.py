"""Numpy hashing shared by the text operators: words, rolling grams and window minima.

A word is a run of characters other than the six ASCII white-space characters (space, tab, line
feed, vertical tab, form feed, carriage return).  All functions work on the UTF-8 bytes of one
text, so their memory is bounded by one text.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 2**64)
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, kept and doubled as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for every range, equal for equal content anywhere."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(MULTIPLIER, len(codes)), out=sums[1:])
    part = (sums[ends] - sums[starts]) * powers(INVERSE, len(codes) + 1)[starts]
    return mix(part + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text given as bytes."""
    starts, ends = word_bounds(data)
    return range_hashes(BYTE_CODES[data], starts, ends) if len(starts) else np.zeros(0, np.uint64)


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive codes."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(MULTIPLIER, len(codes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(INVERSE, len(codes) - n + 1) + np.uint64(n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def as_bytes(text) -> np.ndarray:
    """UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
