"""Hashed tokens of many texts at once, found in the UTF-8 bytes with numpy.

Texts are read in slices of a few megabytes, so memory stays bounded whatever
the size of an Arrow batch; only a single text longer than a slice is held
whole.  NULL and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
_INVERSE = pow(_FACTOR, -1, 2**64)

# Classes of bytes: white space and control characters separate tokens; letters,
# digits and every byte of a non-ASCII character form words; the rest is punctuation.
SPACE, WORD, PUNCTUATION = 0, 1, 2
_CLASS = np.full(256, PUNCTUATION, np.uint8)
_CLASS[:33] = SPACE
_CLASS[127] = SPACE
_CLASS[128:] = WORD
for _first, _last in ("09", "AZ", "az"):
    _CLASS[ord(_first):ord(_last) + 1] = WORD


@dataclass
class TokenSlice:
    """Tokens of the texts ``first`` to ``first + texts - 1`` of an array, in text order."""

    first: int
    texts: int
    text: np.ndarray      # of each token: the text it is in, counted from ``first``
    kind: np.ndarray      # WORD or PUNCTUATION
    hashes: np.ndarray    # of the token's lower-cased bytes
    capitals: np.ndarray  # words of two or more letters, written all in capitals
    _sums: np.ndarray
    _start: np.ndarray
    _length: np.ndarray

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens with more than ``size`` bytes, and the hashes of their first ones."""
        at = np.flatnonzero(self._length > size)
        start = self._start[at]
        return at, span_hashes(self._sums, start, start + size) + np.uint64(size)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, at: np.ndarray | int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64: of the given exponents, or the first so many."""
    need = int(at if isinstance(at, int) else (at.max() + 1 if len(at) else 0))
    table = _POWERS.get(base)
    if table is None or len(table) < need:
        table = np.full(max(need, SLICE_BYTES + 65536), base, np.uint64)
        table[0] = 1
        table = _POWERS[base] = np.cumprod(table, dtype=np.uint64)
    return table[:at] if isinstance(at, int) else table[at]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over the low ones."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def running_sums(values: np.ndarray) -> np.ndarray:
    """What ``span_hashes`` needs to hash any stretch of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _powers(_FACTOR, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of values from ``start`` to before ``end``."""
    return _mixed((sums[end] - sums[start]) * _powers(_INVERSE, start))


def token_slices(texts: pa.Array) -> Iterator[TokenSlice]:
    """The tokens of every text, a slice of the array at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    bounds = np.flatnonzero(np.diff(part)) + 1
    for first, last in zip([0, *bounds], [*bounds, len(texts)], strict=True):
        if last > first:
            yield _tokens(texts.slice(first, last - first), int(first))


def _tokens(texts: pa.Array, first: int) -> TokenSlice:
    lowered = pc.utf8_lower(texts)
    data, ends = _raw(lowered)
    kind = _CLASS[data]
    starts_here = np.ones(len(data) + 1, bool)
    starts_here[1:-1] = kind[1:] != kind[:-1]
    starts_here[ends] = True
    bounds = np.flatnonzero(starts_here)
    start, end = bounds[:-1], bounds[1:]
    solid = kind[start] != SPACE if len(start) else np.zeros(0, bool)
    start, end = start[solid], end[solid]
    sums = running_sums(data)
    hashes = span_hashes(sums, start, end)
    capitals = np.zeros(len(start), bool)
    before, before_ends = _raw(texts)
    if len(before) == len(data) and np.array_equal(before_ends, ends) and len(start):
        changed = np.zeros(len(data) + 1, np.int32)
        np.cumsum(before != data, out=changed[1:])
        # A letter outside ASCII changes one of its two bytes when lower-cased.
        wide = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data >= 0xC0, out=wide[1:])
        letters = end - start - (wide[end] - wide[start])
        capitals = (changed[end] - changed[start] == letters) & (letters > 1)
    text = np.searchsorted(ends, start, side="right")
    return TokenSlice(first, len(texts), text, kind[start] if len(start) else np.zeros(0, np.uint8),
                      hashes, capitals, sums, start, end - start)


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text ends in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]
