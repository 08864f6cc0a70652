"""Hashes of all words and word rows of many texts at once, by array operations.

A word's hash is a polynomial in its bytes modulo 2^64, read off a running sum, so
the cost per byte does not depend on how long the words are.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROW_BASE = np.uint64(0xD1342543DE82EF95)
SPACES = b" \t\n\v\f\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _inverse(odd: int) -> int:
    """The inverse of an odd number modulo 2^64."""
    return pow(odd, -1, 1 << 64)


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, np.bool_)
    table[list(separators)] = False
    return table


WORD_BYTES = _table(SPACES)
PLAIN_WORD_BYTES = _table(SPACES + PUNCTUATION)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    if n:
        powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """All words of ``texts``: hash, byte range within their text, and the text they belong to.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = WORD_BYTES):
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        inside = word_bytes[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
        back = _powers(np.uint64(_inverse(int(_BASE))), len(data))
        self.hashes = mix((sums[ends] - sums[starts]) * back[starts])
        self._beginnings = starts, ends, sums, back
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate(([1], 1 + np.cumsum(lengths + 1)))
        self.first = np.searchsorted(starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.starts = starts - offsets[self.text]
        self.ends = ends - offsets[self.text]

    def beginnings(self, n: int) -> np.ndarray:
        """Hash of the first ``n`` bytes of each word, or of the whole word if it is shorter."""
        starts, ends, sums, back = self._beginnings
        return mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * back[starts])

    def rows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether that row lies within one text."""
        return row_hashes(self.hashes, n), self._whole(n)

    def _whole(self, n: int) -> np.ndarray:
        count = len(self.text)
        whole = np.zeros(count, np.bool_)
        if count >= n:
            whole[: count - n + 1] = self.text[: count - n + 1] == self.text[n - 1:]
        return whole


def row_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on; 0 where fewer are left."""
    out = np.zeros(len(hashes), np.uint64)
    count = len(hashes) - n + 1
    if count > 0:
        total = np.zeros(count, np.uint64)
        factor = np.uint64(1)
        for k in range(n):
            total += hashes[k: k + count] * factor
            factor = np.uint64(int(factor) * int(_ROW_BASE) & 0xFFFFFFFFFFFFFFFF)
        out[:count] = mix(total)
    return out
