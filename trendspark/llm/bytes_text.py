"""Vectorised access to the UTF-8 bytes of a text column inside Arrow batches.

A Spark string column arrives in Python as one contiguous byte buffer with row
offsets, so words, hashes and n-grams of many rows are computed by a few numpy
passes instead of a loop over strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text is handled on its own.
SLICE_BYTES = 1 << 18

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20_240_229)
_BYTES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS = _BYTES.copy()
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


@dataclass
class Slice:
    """Some consecutive rows: their bytes and where each row starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order: byte spans, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole rows; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield Slice(first, data[part[0] : part[-1]], part - part[0])
        first = last


def find_words(part: Slice) -> Words:
    """Maximal runs of bytes other than ASCII white space, never across rows."""
    inside = ~_SPACES[part.data]
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    before[part.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, dtype=bool)
    after[:-1] = inside
    after[part.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(max(size, 1 << 16), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


class PrefixHashes:
    """Quick hashes of any byte spans of a slice, by default without regard to ASCII case.

    They serve to count and to choose; certain texts collide, so they don't prove spans equal.
    """

    def __init__(self, data: np.ndarray, exact: bool = False):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_BYTES if exact else _LETTERS)[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


_PRIME = np.uint64((1 << 61) - 1)
_STEP = 1_417_339_209_851_036_303
#: Bytes whose products add up within 64 bits; longer spans are added up in pieces.
_SPAN = 1 << 24
_prime_powers = np.ones(1, dtype=np.uint64)
_prime_inverses = np.ones(1, dtype=np.uint64)


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values modulo the prime 2^61 - 1."""
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves of 30 and 31 bits."""
    low, half = np.uint64((1 << 31) - 1), np.uint64(31)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a1 * b0 + a0 * b1
    return _reduced(a1 * b1 * np.uint64(2) + (middle >> np.uint64(30)) + ((middle & np.uint64((1 << 30) - 1)) << half) + a0 * b0)


def _prime_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo the prime, at least ``size`` of each."""
    global _prime_powers, _prime_inverses
    while len(_prime_powers) < size:
        more = len(_prime_powers)
        forward, back = (np.uint64(pow(_STEP, sign * more, int(_PRIME))) for sign in (1, -1))
        _prime_powers = np.concatenate([_prime_powers, _times(_prime_powers, forward)])
        _prime_inverses = np.concatenate([_prime_inverses, _times(_prime_inverses, back)])
    return _prime_powers, _prime_inverses


class PrimeHashes:
    """Hashes of byte spans that stand for the spans themselves.

    They are polynomials in a fixed step modulo the prime 2^61 - 1, so no
    family of texts collides by its build, as some do modulo 2^64.
    """

    def __init__(self, data: np.ndarray, exact: bool = False):
        powers, self._inverses = _prime_tables(len(data) + 1)
        codes = data if exact else np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        codes = codes.astype(np.uint64) + np.uint64(1)
        self._high, self._low = (np.zeros(len(data) + 1, dtype=np.uint64) for _ in range(2))
        np.cumsum(codes * (powers[: len(data)] >> np.uint64(31)), out=self._high[1:])
        np.cumsum(codes * (powers[: len(data)] & np.uint64((1 << 31) - 1)), out=self._low[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total, at = np.zeros(len(starts), dtype=np.uint64), starts
        while True:
            stop = np.minimum(at + _SPAN, ends)
            high = _times(_reduced(self._high[stop] - self._high[at]), np.uint64(1 << 31))
            total = _reduced(total + high + _reduced(self._low[stop] - self._low[at]))
            if (stop == ends).all():
                return mix(_times(total, self._inverses[starts]))
            at = stop


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's word n-grams, and row offsets.

    Words compare without ASCII case.  A row with fewer words than ``size`` has
    its whole word sequence as its only shingle; one without words has none.
    """
    words = find_words(part)
    hashes = PrimeHashes(part.data).of(words.starts, words.ends)
    counts = np.diff(words.row_offsets)
    row_of = np.repeat(np.arange(part.rows), counts)
    left = words.row_offsets[1:][row_of] - np.arange(len(hashes))  # words from here to the row's end
    grams = hashes.copy()
    for step in range(1, size):
        more = np.flatnonzero(left > step)
        grams[more] = mix(grams[more] * np.uint64(3) + hashes[more + step])
    begins = np.arange(len(hashes)) == words.row_offsets[:-1][row_of]
    keep = (left >= size) | begins
    grams, row_of = grams[keep], row_of[keep]
    bounds = np.searchsorted(row_of, np.arange(part.rows + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        grams[a:b].sort()
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row_of[1:] != row_of[:-1])
    offsets = np.zeros(part.rows + 1, dtype=np.int64)
    np.cumsum(np.bincount(row_of[fresh], minlength=part.rows), out=offsets[1:])
    return grams[fresh], offsets
