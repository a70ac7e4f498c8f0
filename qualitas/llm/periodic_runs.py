"""Finding stretches of words that repeat periodically, and cutting them down to one period.

A run is a stretch of words with smallest period ``q`` and at least two periods that no neighbouring
word extends. Each run ends in a square, two equal halves, whose halves are followed by different
words. Such squares show in an enhanced suffix array of the words: both halves begin suffixes in one
interval of the array whose common beginning is as long as a half, but in different parts of it. So of
each interval only the suffixes of its smaller part are looked at, and the inverse array tells where
the suffixes one half before and after them stand. Squares are then rotated to the left as far as
words stay equal, and those of one stretch merge into a run. Intervals are index ranges; no tree is built.

Most words start nothing that comes again in their text. The arrays hold only suffixes that do: a run of
``shortest`` words holds a square whose half has over a quarter of them, so as many words must recur.

Texts never share runs. NULL and empty texts have none. Each text is worked on whole, in one task,
in memory that grows with its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.llm.arrow_words import SPACES, chunks, split_words
from qualitas.llm.shingles import ODD, mixed

#: Suffixes looked up at once.
LOOKUPS = 1 << 20


class SuffixArray:
    """Sorted suffixes of ``symbols`` that start with ``depth`` symbols found twice in their text."""

    def __init__(self, symbols: np.ndarray, owner: np.ndarray, depth: int):
        self.symbols, self.depth = np.append(symbols, np.zeros(depth, symbols.dtype)), depth
        places = np.arange(len(symbols))
        hashes = mixed(owner.astype(np.uint64) + np.uint64(1))
        for k in range(depth):
            hashes = mixed(hashes * np.uint64(ODD) + self.symbols[places + k].astype(np.uint64))
        _, which, copies = np.unique(hashes, return_inverse=True, return_counts=True)
        again = places[copies[which] > 1]
        # What follows a recurring start is needed to sort it.
        self.places = np.unique(np.concatenate([again, np.minimum(again + depth, len(symbols) - 1)]))
        #: Index into ``places`` of each symbol, or -1. One more entry stands for places outside.
        self.index = np.full(len(symbols) + 1, -1)
        self.index[self.places] = np.arange(len(self.places))
        rank = owner[self.places]
        for k in range(depth):
            _, rank = np.unique(rank * (self.symbols.max() + 1) + self.symbols[self.places + k], return_inverse=True)
        self.levels, length = [(depth, rank)], depth
        while len(rank) and rank.max() + 1 < len(rank):
            after = self.index[np.minimum(self.places + length, len(symbols))]
            _, rank = np.unique(rank * (len(rank) + 1) + np.where(after < 0, 0, rank[after] + 1), return_inverse=True)
            length *= 2
            self.levels.append((length, rank))
        self.order = np.empty_like(self.places)
        self.order[rank] = self.places
        #: Where the suffix from each place stands in ``order``, or -1.
        self.inverse = np.where(self.index < 0, -1, rank[self.index] if len(rank) else -1)

    def common(self) -> np.ndarray:
        """Length of the common beginning of each suffix and the one before it; -1 at both ends."""
        a, b = self.order[:-1], self.order[1:]
        total, last = np.zeros(len(a), np.int64), len(self.index) - 1
        for length, rank in reversed(self.levels):
            x, y = self.index[np.minimum(a + total, last)], self.index[np.minimum(b + total, last)]
            total += np.where((x >= 0) & (y >= 0) & (rank[x] == rank[y]), length, 0)
        going = np.ones(len(a), bool)
        for _ in range(self.depth - 1):
            going &= self.symbols[np.minimum(a + total, last)] == self.symbols[np.minimum(b + total, last)]
            total += going
        return np.concatenate([[-1], total, [-1]])


def _next_lower(values: np.ndarray, equal: bool) -> np.ndarray:
    """For each value the place of the next lower one, or of an equal one if ``equal``."""
    after = np.minimum(np.arange(len(values)) + 1, len(values) - 1)
    going = np.arange(len(values) - 1)
    while len(going):
        ahead = values[after[going]]
        going = going[ahead > values[going] if equal else ahead >= values[going]]
        going = going[after[going] < len(values) - 1]
        after[going] = after[after[going]]
    return after


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """End and half-length of each square whose halves are followed by different symbols."""
    common = suffixes.common()
    nodes = np.flatnonzero(common >= suffixes.depth)
    low = len(common) - 1 - _next_lower(common[::-1], equal=True)[::-1][nodes]
    high = _next_lower(common, equal=False)[nodes]
    # Suffixes low to node - 1 and node to high - 1 share exactly common[node] symbols.
    left = nodes - low <= high - nodes
    start, size = np.where(left, low, nodes), np.where(left, nodes - low, high - nodes)
    other, until, half = np.where(left, nodes, low), np.where(left, high, nodes), common[nodes]
    ends, halves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total, at = np.cumsum(size), 0
    while at < len(nodes):
        stop = max(at + 1, int(np.searchsorted(total, total[at] - size[at] + LOOKUPS, "right")))
        node = np.repeat(np.arange(at, stop), size[at:stop])
        within = np.arange(len(node)) - (total[node] - size[node] - (total[at] - size[at]))
        place, d = suffixes.order[start[node] + within], half[node]
        for first, partner in ((place, place + d), (place - d, place - d)):
            known = (partner >= 0) & (partner < len(suffixes.inverse))
            rank = np.where(known, suffixes.inverse[np.where(known, partner, -1)], -1)
            hit = (rank >= other[node]) & (rank < until[node])
            ends.append((first + 2 * d)[hit])
            halves.append(d[hit])
        at = stop
    return np.concatenate(ends), np.concatenate(halves)


def _rotated(symbols: np.ndarray, start: int, period: int) -> int:
    """Where the stretch of this period that holds the square at ``start`` begins."""
    step = 16
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return start


def find_runs(symbols: np.ndarray, owner: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``shortest`` symbols.

    Each text must end with a symbol that occurs nowhere else.
    """
    depth = shortest // 4 + 1
    ends, halves = branching_squares(SuffixArray(symbols, owner, depth))
    by_end = np.lexsort([halves, ends])
    runs, last, found = [], -1, []
    for end, half in zip(ends[by_end].tolist(), halves[by_end].tolist()):
        if end != last:
            last, found = end, []
        # A square of several periods belongs to the run that the shorter square gave.
        if any(half % period == 0 and 2 * half <= end - start for start, period in found):
            continue
        start, period = _rotated(symbols, end - 2 * half, half), half
        for shorter in range(1, min(depth, half)):
            if half % shorter == 0 and np.array_equal(symbols[start:start + half], symbols[start + shorter:start + shorter + half]):
                period = shorter
                break
        found.append((start, period))
        if end - start >= shortest:
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _runs_and_rest(texts: pa.Array, shortest: int) -> list[pa.Array]:
    """Per text: its number of words, its runs, and what is left of it."""
    coded, owner = split_words(texts, SPACES)
    n_words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    # Behind the words of each text comes a symbol of its own.
    place = np.arange(len(owner)) + owner
    symbols = np.arange(len(owner) + len(texts)) + len(coded.dictionary)
    symbols[place] = coded.indices.to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(texts)), n_words + 1)
    runs = find_runs(symbols, owners, shortest)
    depth = np.zeros(len(symbols) + 1, np.int64)
    per_text = np.zeros(len(texts), np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
        per_text[owners[start]] += 1
    kept = np.cumsum(depth)[place] == 0
    words = pc.take(coded.dictionary, coded.indices.filter(pa.array(kept)))
    bounds = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    columns = np.array(runs, np.int64).reshape(-1, 3)
    columns[:, 0] -= (first + np.arange(len(texts)))[owners[columns[:, 0]]]
    listed = pa.StructArray.from_arrays([pa.array(c) for c in columns.T], fields=list(RUNS.value_type))
    rest = pa.ListArray.from_arrays(bounds(np.bincount(owner[kept], minlength=len(texts))), words)
    return [pa.array(n_words), pa.ListArray.from_arrays(bounds(per_text), listed, type=RUNS), pc.binary_join(rest, " ")]


def periodic_runs(docs: DataFrame, shortest: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Every row as ``document`` with ``n_words``, its ``runs`` and the ``collapsed`` text.

    ``document`` has the columns named in ``keep``, by default all. Runs count words from 0 and are
    sorted by start, then period. The collapsed text has single spaces, and of each run only the first
    period, unless another run takes words of that away too.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text")):
                found = _runs_and_rest(texts, shortest)
                yield pa.RecordBatch.from_arrays([batch.column("document").slice(at, len(texts)), *found], ["document", "n_words", "runs", "collapsed"])
                at += len(texts)

    rows = docs.select(F.struct(*(keep or docs.columns)).alias("document"), F.col("text").cast("string").alias("text"))
    kinds = "cast(0 as bigint) n_words", "cast(null as array<struct<start:bigint,length:bigint,period:bigint>>) runs", "'' collapsed"
    return rows.mapInArrow(work, rows.selectExpr("document", *kinds).schema)
