"""Word and word-window fingerprints of whole text columns, with numpy.

Python workers get texts as Arrow columns.  These helpers hash every word and
every run of consecutive words of a column with a few array passes, so no
per-word Python runs.  They take a bounded number of bytes at a time; only a
single text longer than that is held on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time: about 30 bytes of scratch memory for each.
SLICE_BYTES = 1_000_000

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@dataclass
class Words:
    """The words of some texts: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, kept for the next call unless they are very many."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES // 4), np.uint64(base), dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, dtype=np.uint64, out=known)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def _range_sums(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash (mod 2**64) of ``values[start:end]`` for each range,
    the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), dtype=np.uint64, out=sums[1:])
    shift_back = _powers(pow(base, -1, 2**64), len(values) + 1)
    return (sums[end] - sums[start]) * shift_back[start]


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of at most ``most`` bytes (or one row).

    Yields (first row, row after the last, UTF-8 bytes, byte offsets of the
    rows).  A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def byte_kinds(split_signs: bool = False) -> np.ndarray:
    """0 for white space and 1 for all else, or 2 for ASCII signs if they are to be words of their own."""
    kind = np.ones(256, dtype=np.uint8)
    if split_signs:
        kind[:128] = [1 if chr(i).isalnum() else 2 for i in range(128)]
    kind[list(WHITE_SPACE)] = 0
    return kind


def _byte_codes(lower: bool) -> np.ndarray:
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool, kinds: np.ndarray = byte_kinds()) -> Words:
    """Hash each longest run of bytes of one kind other than 0; ``lower`` folds A-Z first."""
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = kinds[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    start = np.flatnonzero(edge[:-1] & (kind[1:-1] > 0))
    end = np.flatnonzero(edge[1:] & (kind[1:-1] > 0)) + 1
    hashes = mix(_range_sums(_byte_codes(lower)[data], _BYTE_BASE, start, end))
    return Words(hashes, np.searchsorted(start, offsets), start, end)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes of each range."""
    return mix(_range_sums(_BYTE_CODES[data], _BYTE_BASE, start, end))


def hash_word_starts(data: np.ndarray, words: Words, size: int, lower: bool) -> np.ndarray:
    """Hash the first ``size`` bytes of each word, apart from the hash of the word itself."""
    end = np.minimum(words.start + size, words.end)
    return mix(_range_sums(_byte_codes(lower)[data], _BYTE_BASE, words.start, end) + np.uint64(size))


def hash_windows(words: Words, size: int, base: int = WINDOW_BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words that lies in one text.

    Returns the hashes in text order and the index of the word each starts at.
    """
    n = np.diff(words.first)
    at = np.arange(len(words.hashes), dtype=np.int64)
    at = at[at + size <= np.repeat(words.first[1:], n)]
    return mix(_range_sums(words.hashes, base, at, at + size)), at
