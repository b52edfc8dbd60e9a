"""Words of text columns as 64-bit hashes, computed on whole Arrow batches with numpy.

Texts are read as UTF-8 bytes.  A byte either belongs to a word or separates words, and
A-Z count as a-z.  Every byte of a non-ASCII character belongs to a word.  A word's hash
is a polynomial over its bytes modulo 2**64, so all words of a batch come from one
cumulative sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C17
BASE_INVERSE = pow(BASE, -1, 1 << 64)
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)

ASCII_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
ASCII_NOT_ALPHANUMERIC = frozenset(range(0x80)) - frozenset(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


@dataclass
class Words:
    """Words of consecutive rows: ``hashes[splits[i]:splits[i + 1]]`` are row ``first_row + i``'s."""

    first_row: int
    splits: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def _byte_tables(separators: frozenset[int]) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.array([b not in separators for b in range(256)])
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return in_word, values


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``piece_bytes``.

    Yields the first row's number, the rows' byte offsets and the bytes.  Null is an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``values[start:end]`` of 64-bit values; equal spans get equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(BASE_INVERSE, n + 1)[starts])


def hashed_words(texts: pa.Array, separators: frozenset[int]) -> Iterator[Words]:
    """Hashes of all words of a string column, a run of rows at a time."""
    in_word, values = _byte_tables(separators)
    for first_row, offsets, data in text_pieces(texts):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = in_word[data]
        here, before, after = inside[1:-1], ~inside[:-2], ~inside[2:]
        edges = offsets[1:-1]
        before[edges[edges < n]] = True
        after[edges[edges > 0] - 1] = True
        starts, ends = np.flatnonzero(here & before), np.flatnonzero(here & after) + 1
        yield Words(first_row, np.searchsorted(starts, offsets), span_hashes(values[data], starts, ends))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; the i-th begins at word i."""
    n = max(0, len(words) - length + 1)
    grams = np.full(n, length, np.uint64)
    for i in range(length):
        grams = grams * GRAM_BASE + words[i : i + n]
    return mix(grams)
