"""Benchmark decontamination: find test texts in documents by Wu-Manber multi-pattern search.

Texts are compared as words: A-Z in lower case, with ASCII letters, ASCII digits and everything
beyond ASCII as word characters. The patterns are all windows of ten words of a test text; a
shorter text is one window. The search looks at blocks of up to three words. A shift table says
how far the search may jump when a block can't end a pattern there. Where it can, a suffix-hash
bucket holds the patterns to compare word by word.

The test texts are read in blocks of bounded size, and each block is searched in all documents.
NULL texts have no words. A NULL item id marks words but isn't listed. Repeated items count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.session import shared_dir

WINDOW = 10
BLOCK_WORDS = 3
#: Test texts searched at once. They and their tables are held by every task.
PATTERN_BYTES = 4 << 20
#: Text a task works on at once.
CHUNK_BYTES = 4 << 20
#: Bytes to lower case; those between words become spaces.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: Stands between documents. It holds no word character, so no text contains it as a word.
BREAK = b"\x01"


class PatternTable:
    """Wu-Manber tables for patterns of equal length, given as rows of word codes."""

    def __init__(self, patterns: np.ndarray, bits: int = 18):
        self.length, self.bits = patterns.shape[1], bits
        self.block = min(BLOCK_WORDS, self.length)
        self.shift = np.full(1 << bits, self.length - self.block + 1, np.uint8)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._hash(patterns, end), np.uint8(self.length - end))
        suffix = self._hash(patterns, self.length)
        self.order = np.argsort(suffix, kind="stable")
        self.suffix, self.patterns = suffix[self.order], patterns[self.order]

    def _mix(self, words: list[np.ndarray]) -> np.ndarray:
        h = np.zeros(len(words[0]), np.uint64)
        for w in words:
            h = (h + w.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return (h >> np.uint64(64 - self.bits)).astype(np.int64)

    def _hash(self, patterns: np.ndarray, end: int) -> np.ndarray:
        return self._mix([patterns[:, k] for k in range(end - self.block, end)])

    def occurrences(self, codes: np.ndarray, lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Last word and pattern number of every occurrence; many stretches are searched in step."""
        first = np.arange(0, len(codes), lane)
        last = np.minimum(first + lane, len(codes))
        at, found = np.maximum(first, self.length - 1), []
        while len(at):
            going = at < last
            at, last = at[going], last[going]
            block = self._mix([codes[at - k] for k in range(self.block - 1, -1, -1)])
            jump = self.shift[block]
            hit = jump == 0
            found.append(np.stack([at[hit], block[hit]]))
            at = at + np.maximum(jump, 1)
        ends, blocks = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low, high = np.searchsorted(self.suffix, blocks, "left"), np.searchsorted(self.suffix, blocks, "right")
        sizes = high - low
        ends = np.repeat(ends, sizes)
        which = np.arange(len(ends)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        for k in range(self.length):
            same = codes[ends - self.length + 1 + k] == self.patterns[which, k]
            ends, which = ends[same], which[same]
        return ends, self.order[which]


class TestTexts:
    """One block of test texts: vocabulary, pattern tables by length, and the items of each pattern."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.vocabulary: dict[bytes, int] = {BREAK: -1}
        windows: dict[int, list[np.ndarray]] = defaultdict(list)
        owners: dict[int, list[np.ndarray]] = defaultdict(list)
        self.items = [item for item, _ in items]
        for number, (_, text) in enumerate(items):
            codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text.translate(FOLDED).split()], np.int32)
            if len(codes):
                rows = np.lib.stride_tricks.sliding_window_view(codes, min(WINDOW, len(codes)))
                windows[rows.shape[1]].append(rows)
                owners[rows.shape[1]].append(np.full(len(rows), number))
        self.tables = []
        for length, rows in windows.items():
            patterns, inverse = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            owner = np.concatenate(owners[length])
            order = np.argsort(inverse.ravel(), kind="stable")
            starts = np.searchsorted(inverse.ravel()[order], np.arange(len(patterns) + 1))
            self.tables.append((PatternTable(patterns), owner[order], starts))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Per text: its number of words, a flag for each word inside an occurrence, and the items found."""
        found = (b" " + BREAK + b" ").join([t.translate(FOLDED) for t in texts] + [b""]).split()
        codes = np.fromiter(map(self.vocabulary.get, found, [0] * len(found)), np.int32, len(found))
        breaks = np.flatnonzero(codes == -1)
        edges, items = np.zeros(len(codes) + 1, np.int64), defaultdict(set)
        for table, owner, starts in self.tables:
            ends, which = table.occurrences(codes)
            np.add.at(edges, ends - table.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            for doc, pattern in np.unique(np.stack([np.searchsorted(breaks, ends), which], axis=1), axis=0):
                items[doc].update(self.items[i] for i in owner[starts[pattern]:starts[pattern + 1]])
        inside, start = np.cumsum(edges[:-1]) > 0, 0
        for doc, end in enumerate(breaks):
            yield int(end - start), inside[start:end], items.get(doc, set()) - {None}
            start = end + 1


def _test_blocks(benchmark: DataFrame, most: int) -> Iterator[TestTexts]:
    """The test texts in blocks of about ``most`` bytes; the driver holds one block at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        text = (row[1] or "").encode()
        if block and size + len(text) > most:
            yield TestTexts(block)
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    yield TestTexts(block)


def find_test_texts(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Search every document for the test texts.

    Returns ``document``, a struct of the columns ``keep`` (all by default), ``n_words``, ``items``
    (ids of the test texts found, sorted) and ``hits``, the words inside occurrences as
    runs (first word, word after the last).
    """
    state = "n_words bigint, items array<string>, hits array<struct<start:int,end:int>>"
    found = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.col("text").cast("string").alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (part.split(" ", 1) for part in state.split(", "))
    ])
    for number, block in enumerate(_test_blocks(benchmark, pattern_bytes)):
        if number:
            # One block's tables at a time: the earlier pass ends before the next one starts.
            shared_dir(docs.sparkSession)
            found = found.checkpoint()
        found = found.mapInArrow(_searcher(block), found.schema)
    return found.drop("text")


def _searcher(tests: TestTexts):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            sizes = pa.compute.binary_length(batch.column("text")).to_pylist()
            for row, length in enumerate(sizes):
                size += length or 0
                if size >= CHUNK_BYTES or row == len(sizes) - 1:
                    yield _searched(batch.slice(start, row + 1 - start), tests)
                    start, size = row + 1, 0

    return search


def _searched(batch: pa.RecordBatch, tests: TestTexts) -> pa.RecordBatch:
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    earlier = zip(batch.column("items").to_pylist(), batch.column("hits").to_pylist())
    counts, items, hits = [], [], []
    for (n, inside, names), (old_items, old_hits) in zip(tests.search(texts), earlier):
        for run in old_hits or ():
            inside[run["start"]:run["end"]] = True
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2) if inside.any() else ()
        counts.append(n)
        items.append(sorted(names.union(old_items or ())))
        hits.append([{"start": int(a), "end": int(b)} for a, b in edges])
    columns = {"n_words": counts, "items": items, "hits": hits}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in batch.schema], schema=batch.schema
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of a test text."""
    return find_test_texts(docs, benchmark).filter(F.size("hits") == 0).select("document.*")
