"""A run-compressed text index that finds what occurs twice in a set of byte strings.

The Burrows-Wheeler transform of repetitive strings has few runs of equal bytes. Going through the
text, the longest match with the neighbouring suffix shrinks by one per byte, except where that
suffix stands at the end of a run. So run ends are sampled with their match lengths, and these
samples give the match length at every byte in one stream.
"""

from __future__ import annotations

import numpy as np

#: Bytes packed into the first sort key, nine bits each.
PACKED = 7


class RunIndex:
    """Sampled run ends of the transform of ``strings``."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.size = int(self.lengths.sum())
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Bytes count from 1. Each string ends with 0, and such ends are ordered by string.
        symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + 1
        symbols[self.starts + self.lengths - 1] = 0
        self.symbols = symbols
        self.owner = np.repeat(np.arange(len(strings)), self.lengths)
        self.left = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(self.size)
        order = self._sorted_suffixes()
        first = np.zeros(self.size, bool)
        first[self.starts] = True
        before = np.where(first[order], -1 - self.owner[order], symbols[order - 1])
        ends = np.flatnonzero(before[1:] != before[:-1]) + 1
        upper, lower = order[ends - 1], order[ends]
        matched = self._matched(upper, lower)
        #: Sampled text positions, last and first of their run, with the match across the run's end.
        self.samples = ((upper, matched), (lower, matched))
        self.runs = len(ends) + 1
        self.ends = order[:1], order[-1:]
        del self.levels

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffix array by doubling. Keeps the ranks of each length to measure matches with."""
        key = np.zeros(self.size, np.int64)
        padded = np.concatenate([self.symbols, np.zeros(PACKED, np.int64)])
        for k in range(PACKED):
            key = (key << 9) | np.where(self.left > k, padded[k:k + self.size], 0)
        self.levels, length = [], PACKED
        order = np.argsort(key)
        tied, ranked = np.arange(self.size), key[order]
        rank = np.empty(self.size, np.int32)
        while True:
            # Equal suffixes take the place of their first one. Only they are sorted further.
            new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            self.levels.append((length, rank.copy()))
            tied = tied[~(new & np.append(new[1:], True))]
            if not len(tied):
                return order
            place = order[tied]
            # A suffix that ends before its second half is placed by its string instead.
            after = np.minimum(place + length, self.size - 1)
            second = np.where(self.left[place] > length, rank[after] + len(self.lengths), self.owner[place])
            key = rank[place].astype(np.int64) * (self.size + len(self.lengths)) + second
            by_key = np.argsort(key)
            order[tied], ranked = place[by_key], key[by_key]
            length *= 2

    def _matched(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes, from equal ranks of falling lengths."""
        total = np.zeros(len(a), np.int64)
        for length, rank in reversed(self.levels):
            x, y = np.minimum(a + total, self.size - 1), np.minimum(b + total, self.size - 1)
            total += np.where((rank[x] == rank[y]) & (self.left[x] > length), length, 0)
        going = np.ones(len(a), bool)
        for _ in range(PACKED):
            x, y = np.minimum(a + total, self.size - 1), np.minimum(b + total, self.size - 1)
            going &= (self.symbols[x] == self.symbols[y]) & (self.symbols[x] > 0)
            total += going
        return total

    def match_lengths(self) -> np.ndarray:
        """Per byte of the text, how long the string from there also occurs elsewhere in it."""
        places, best = np.arange(self.size), np.zeros(self.size, np.int64)
        for (sampled, matched), end in zip(self.samples, (self.ends[1], self.ends[0])):
            value, last = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
            value[sampled], last[sampled] = matched, sampled
            last[end] = end
            last = np.maximum.accumulate(last)
            best = np.maximum(best, value[last] - (places - last))
        return best

    def repeated_starts(self, length: int) -> list[np.ndarray]:
        """Per string, where a string of ``length`` bytes starts that also starts elsewhere."""
        hits = np.flatnonzero(self.match_lengths() >= length)
        parts = np.searchsorted(hits, np.append(self.starts, self.size))
        return [hits[a:b] - start for a, b, start in zip(parts[:-1], parts[1:], self.starts)]
