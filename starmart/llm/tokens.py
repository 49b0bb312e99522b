"""Word positions and hashes of many texts at once, in numpy.

All texts of a batch are laid end to end as UTF-8 bytes.  Words are runs of
bytes outside a separator set, and the hash of any byte range comes from one
running sum of a polynomial, so that neither words nor shingles ever become
Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19

SPACES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_ASCII = np.arange(256)
PUNCTUATION = (_ASCII < 0x80) & ~np.array([chr(i).isalnum() for i in range(256)])
LOWER = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(31))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(29))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(32))


# A plain table, since functions are sent to workers by value and may not rely on an installed package.
_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    if base not in _known_powers:
        out = np.full(_BLOCK + 1, base, dtype=U64)
        out[0] = 1
        _known_powers[base] = np.multiply.accumulate(out)
    return _known_powers[base]


class Words:
    """The words of a few texts: byte ranges `start`, `end`, and `text`, the index of the text each is in."""

    def __init__(self, texts: list[bytes], separators: np.ndarray):
        joined = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        inside = np.concatenate(([False], ~separators[joined]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum(lengths), self.start, side="right")
        self.bytes = joined
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
        if self._sums is None:
            n = len(self.bytes)
            powers = _powers(_BASE) if n <= _BLOCK else np.multiply.accumulate(np.r_[U64(1), np.full(n, _BASE, U64)])
            # An odd value for each byte keeps ranges of different length apart.
            terms = (self.bytes.astype(U64) * U64(2) + U64(1)) * powers[:n]
            self._sums = np.concatenate((np.zeros(1, U64), np.cumsum(terms, dtype=U64)))
        longest = int(start.max(initial=0)) + 1
        back = _powers(_BASE_INVERSE) if longest <= _BLOCK else np.multiply.accumulate(
            np.r_[U64(1), np.full(longest, _BASE_INVERSE, U64)]
        )
        return mix((self._sums[end] - self._sums[start]) * back[start])


def in_blocks(batch: pa.RecordBatch, column: str = "text", most: int = _BLOCK) -> Iterator[tuple[slice, list[bytes]]]:
    """Row ranges of `batch` with their texts as bytes, each of `most` bytes or a single text; NULL is empty."""
    texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
    first = size = 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) + 1 >= most:
            yield slice(first, i), texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield slice(first, len(texts)), texts[first:]


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every distinct shingle of `width` words, sorted; a shorter text is one shingle."""
    words = Words(texts, SPACES)
    h = words.hashes(words.start, words.end)
    counts = np.bincount(words.text, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(counts)[:-1]))
    # A shingle starts wherever enough words of the same text follow.
    length = np.minimum(counts, width)
    starts = np.arange(len(h))[np.arange(len(h)) + length[words.text] <= (first + counts)[words.text]]
    text = words.text[starts]
    out = length[text].astype(U64)
    short = np.flatnonzero(length[text] < width)
    padded = np.concatenate((h, np.zeros(width, U64)))
    for k in range(width):
        term = padded[starts + k]
        term[short[length[text[short]] <= k]] = 0
        out = out * U64(_BASE) + term
    out = mix(out)
    # Each text's shingles are contiguous, so many short sorts replace a long one.
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (out[1:] != out[:-1])
    return text[new], out[new]
