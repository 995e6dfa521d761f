"""An n-gram trie in compact levels: Elias-Fano coded words, quantised probabilities."""

from __future__ import annotations

import os
import tempfile

import numpy as np

LEAST = -12.0  # log10 of the smallest probability that is told apart
STEP = LEAST / 255


class EliasFano:
    """A rising sequence of integers: low bits as they are, high bits as the gaps between set bits."""

    def __init__(self, values: np.ndarray, top: int):
        self.count = len(values)
        self.shift = np.uint64(max(0, (max(1, top) // max(1, self.count)).bit_length() - 1))
        self.low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint64 if self.shift > 32 else np.uint32)
        bits = np.zeros(self.count + int(np.uint64(top) >> self.shift) + 2, np.uint8)
        bits[(values >> self.shift).astype(np.int64) + np.arange(self.count)] = 1
        self.high = np.packbits(bits)
        self.length = len(bits)

    def buckets(self) -> np.ndarray:
        """Where the values of each high part begin: the zeros of the high bits, less the zeros before them."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)
        return np.append(0, zeros - np.arange(len(zeros)))

    def find(self, wanted: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The position of each wanted value, or -1: a binary search for its successor within its high part."""
        high = (wanted >> self.shift).astype(np.int64)
        low = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        left, end = buckets[high], buckets[high + 1]
        right = end.copy()
        while (open_ := left < right).any():
            middle = (left + right) // 2
            less = np.zeros(len(wanted), bool)
            less[open_] = self.low[middle[open_]] < low[open_]
            left, right = np.where(open_ & less, middle + 1, left), np.where(open_ & ~less, middle, right)
        hit = left < end
        hit[hit] = self.low[left[hit]] == low[hit]
        return np.where(hit, left, -1)


def discount_of(counts: np.ndarray) -> float:
    """What is taken off each count for runs not yet seen: the more runs occur once, the more are still to come."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return min(0.98, max(0.1, once / max(1, once + 2 * twice)))


class NgramTrie:
    """Runs of up to three words, built from their counts and read from memory-mapped files.

    The first level holds the contexts, the second (``pairs``) the words that follow each, the third (``triples``)
    the words that stood before the context of each pair. A level's words are coded relative to their entry in
    the level above, so that it rises as a whole and its high bits are the pointers to where an entry's words
    begin. ``histories`` are the words before each context, whatever followed.

    Seen pairs and triples have their discounted probability, contexts and histories the share they leave to
    shorter runs, all as one byte on a logarithmic scale.
    """

    WORD_BITS = np.uint64(40)
    EARLIER_BITS = np.uint64(32)

    def __init__(self, contexts: np.ndarray, words: np.ndarray, earlier: np.ndarray):
        """Count runs: ``contexts`` and ``words`` are hashes, ``earlier`` the word before the context in 32 bits, one entry for each occurrence."""
        self.contexts, rank = np.unique(contexts, return_inverse=True)
        rank = rank.astype(np.uint64)
        pairs, pair_of, counts = np.unique((rank << self.WORD_BITS) | self.relative(words), return_inverse=True, return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(self.contexts), dtype=np.uint64) << self.WORD_BITS)
        kinds = np.diff(np.append(first, len(pairs)))
        self.totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0, np.int64)
        discount = discount_of(counts)
        self.seen = self.quantised((counts - discount) / np.repeat(self.totals, kinds))
        self.unseen = self.quantised(discount * kinds / np.maximum(self.totals, 1))
        self.pairs = EliasFano(pairs, len(first) << int(self.WORD_BITS))

        triples, example, counts = np.unique(self._under(pair_of, earlier), return_index=True, return_counts=True)
        pair, before = pair_of[example], self._under(rank[example], earlier[example])
        del pair_of, rank, example
        histories, history = np.unique(before, return_inverse=True)
        totals, discount = np.bincount(history, counts, len(histories)), discount_of(counts)
        left = discount * np.bincount(history, minlength=len(histories)) / np.maximum(totals, 1)
        self.seen_triples = self.quantised((counts - discount) / totals[history] + left[history] * 10 ** (self.seen[pair] * STEP))
        self.left = self.quantised(left)
        self.triples = EliasFano(triples, len(pairs) << int(self.EARLIER_BITS))
        self.histories = EliasFano(histories, len(first) << int(self.EARLIER_BITS))
        self._starts = {level: getattr(self, level).buckets().astype(np.int32) for level in ("pairs", "triples", "histories")}
        self._map_levels()

    @classmethod
    def relative(cls, words: np.ndarray) -> np.ndarray:
        return words >> (np.uint64(64) - cls.WORD_BITS)

    @classmethod
    def _under(cls, entries: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return (entries.astype(np.uint64) << cls.EARLIER_BITS) | earlier

    @staticmethod
    def quantised(p: np.ndarray) -> np.ndarray:
        """One byte for each probability, rounded down so that they never add up to more than one."""
        return np.ceil(np.maximum(np.log10(np.maximum(p, 1e-300)), LEAST) / STEP - 1e-9).astype(np.uint8)

    def _map_levels(self) -> None:
        """Move the levels to a file of this task that vanishes with it, mapped into memory."""
        coded = [(level, part) for level in (self.pairs, self.triples, self.histories) for part in ("low", "high")]
        with tempfile.TemporaryFile() as file:
            for owner, name in (*coded, (self, "seen"), (self, "seen_triples"), (self, "left")):
                level = getattr(owner, name)
                if len(level):
                    file.seek(0, os.SEEK_END)
                    start = file.tell()
                    level.tofile(file)
                    file.flush()
                    setattr(owner, name, np.memmap(file, level.dtype, "r", start, level.shape))

    def _find(self, level: str, wanted: np.ndarray) -> np.ndarray:
        return getattr(self, level).find(wanted, self._starts[level])

    def score(self, contexts: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log10 share, seen, total): the word's probability where its pair was seen, else what is left to unseen pairs.

        The longest run that was seen decides. ``total`` counts the context; an unknown one has 0 and leaves everything.
        """
        result, seen, total = np.zeros(len(contexts)), np.zeros(len(contexts), bool), np.zeros(len(contexts), np.int64)
        if not len(self.contexts):
            return result, seen, total
        rank = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = np.flatnonzero(self.contexts[rank] == contexts)
        rank, earlier = rank[known], earlier[known]
        pair = self._find("pairs", (rank.astype(np.uint64) << self.WORD_BITS) | self.relative(words[known]))
        hit = pair >= 0
        share = np.where(hit, self.seen[np.maximum(pair, 0)], self.unseen[rank]) * STEP
        history = self._find("histories", self._under(rank, earlier))
        share += np.where(history >= 0, self.left[np.maximum(history, 0)] * STEP, 0)
        both = np.flatnonzero(hit & (history >= 0))
        triple = self._find("triples", self._under(pair[both], earlier[both]))
        share[both[triple >= 0]] = self.seen_triples[triple[triple >= 0]] * STEP
        result[known], seen[known], total[known] = share, hit, self.totals[rank]
        return result, seen, total
