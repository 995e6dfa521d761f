"""Hashing the words and characters of many texts at once, as NumPy arrays over Arrow's own buffers.

A piece is a run of whole texts of up to ``PIECE`` bytes together. A longer text is cut
after white space into several pieces that name the same row, so memory never depends on
the longest text, unless words must stay whole and one of them is longer than a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
WORD, MARK = 1, 2  # what a byte belongs to; 0 is white space
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = 0x9E3779B97F4A7C15


def pieces(texts: pa.Array, size: int = PIECE, whole_words: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, data): the rows that have bytes in ``data`` and where each begins in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        if at[end] - at[row] <= size:
            rows = np.flatnonzero(np.diff(at[row : end + 1])) + row
            if len(rows):
                yield rows, at[rows] - at[row], data[at[row] : at[end]]
        else:
            start = int(at[row])
            while start < at[end]:
                stop = min(start + size, int(at[end]))
                if stop < at[end]:
                    gaps = np.flatnonzero(SPACE[data[start:stop]])
                    if len(gaps):
                        stop = start + int(gaps[-1]) + 1
                    elif whole_words:
                        while stop < at[end] and not SPACE[data[stop]]:
                            stop += 1
                    else:  # one endless word: cut it between two characters
                        while stop > start + 1 and data[stop] & 0xC0 == 0x80:
                            stop -= 1
                yield np.array([row]), np.array([0]), data[start:stop]
                start = stop
        row = end


class WordHasher:
    """64-bit hashes of the words of a piece, A-Z folded to a-z.

    A run of punctuation is a word of its own, or with ``joined`` part of the word it touches.
    """

    def __init__(self, joined: bool = False):
        seeds = np.random.default_rng(5)
        self.code = seeds.integers(1, 1 << 63, 256, np.uint64)
        self.code[65:91] = self.code[97:123]
        self.kind = np.full(256, MARK, np.uint8)
        if joined:
            self.kind[:] = WORD
        self.kind[SPACE] = 0
        self.kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
        self._reach(PIECE + 1)

    def _reach(self, size: int) -> None:
        """Powers of an odd number and of its inverse, as many as the longest piece needs."""
        self.power = np.cumprod(np.full(size, np.uint64(_ODD), np.uint64))
        self.back = np.cumprod(np.full(size, np.uint64(pow(_ODD, -1, 1 << 64)), np.uint64))

    def __call__(self, starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and the index in ``starts`` of the text it stands in."""
        if len(data) >= len(self.power):
            self._reach(len(data) + 1)
        kind = self.kind[data]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[starts] = True
        edges = np.flatnonzero(edge)
        begin, end = edges[:-1], edges[1:]
        word = kind[begin] > 0
        begin, end = begin[word], end[word]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.power[: len(data)], out=total[1:])
        return mixed((total[end] - total[begin]) * self.back[begin]), np.searchsorted(starts, begin, "right") - 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
