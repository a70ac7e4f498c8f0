"""Removing long passages that occur more than once anywhere in the corpus.

A byte goes if a string of 200 bytes that covers it also starts at another place, in the same
document or another. An index of the whole corpus can't be built in one task, so texts are first
cut at anchors: the 32-byte string with the lowest hash in each window of 200 bytes. Equal windows
have equal anchors. The windows around one anchor make a segment, and segments whose anchor occurs
once are dropped. The others meet by anchor in run-compressed indexes (:mod:`run_index`), which
mark the windows that repeat.

Segments with copies repeat as a whole. They enter an index, once, only if their anchor has segments without
copies. Their text is kept once; each copy is only a place. If the different segments of an anchor are too long for one index, they are
split: their windows are divided by their distance to the anchor, and each part is keyed by the
bytes that all its windows share, until the parts are small.

NULL texts are empty. Texts under 200 bytes are never cut. Equal rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.llm.arrow_words import chunks
from qualitas.llm.shingles import ODD, mixed
from qualitas.llm.row_filter import by_key
from qualitas.llm.run_index import RunIndex
from qualitas.session import shared_dir, stored

LENGTH = 200
ANCHOR = 32
#: One anchor's segments are split if they have more bytes than that.
INDEX_BYTES = 1 << 19
#: Anchors share an index until it has so many bytes. Small ones are sorted faster.
SHARED_INDEX_BYTES = 1 << 16
#: Bytes of text hashed at once.
PIECE = 1 << 18
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Anchors:
    """Finds anchors; keeps the powers that its hash needs."""

    def __init__(self) -> None:
        fill = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(PIECE + LENGTH, base, np.uint64)]), dtype=np.uint64)
        self.up, self.down = fill(ODD), fill(pow(ODD, -1, 1 << 64))
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each 32-byte string, and the place of the lowest in each window."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64)])
        hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[:len(data) - ANCHOR + 1])
        # Hash and place in one number; the leftmost of equal hashes wins.
        marked = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        span = LENGTH - ANCHOR + 1
        blocks = np.full(-(-len(marked) // span) * span, np.iinfo(np.uint64).max)
        blocks[:len(marked)] = marked
        grid = blocks.reshape(-1, span)
        onward = np.minimum.accumulate(grid, axis=1).ravel()
        back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(data) - LENGTH + 1
        lowest = np.minimum(back[:windows], onward[span - 1:span - 1 + windows])
        return hashes, (lowest & np.uint64((1 << 24) - 1)).astype(np.int64)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per anchor: the number of its text, its hash and place, and the first and last window it stands for."""
        data, lengths = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
        ends, found = np.cumsum(lengths), [(np.zeros(0, np.int64),) * 5]
        owners = np.repeat(np.arange(len(texts)), lengths)
        for at in range(0, len(data) - LENGTH + 1, PIECE):
            hashes, lowest = self._piece(data[at:at + PIECE + LENGTH - 1])
            # Windows that reach into the next text don't count.
            windows = np.arange(at, at + len(lowest))
            windows = windows[windows + LENGTH <= ends[owners[at:at + len(lowest)]]]
            lowest = lowest[windows - at]
            new = np.flatnonzero(np.diff(lowest, prepend=-1))
            first, last, place = windows[new], windows[np.append(new[1:], len(windows))[:len(new)] - 1], lowest[new]
            owner = owners[first]
            start = ends[owner] - lengths[owner]
            found.append((owner, hashes[place].view(np.int64), place + at - start, first - start, last - start))
        return tuple(map(np.concatenate, zip(*found)))


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``PIECE`` bytes of text."""
    for batch in batches:
        at = 0
        for texts in chunks(batch.column("text"), PIECE):
            yield batch.slice(at, len(texts))
            at += len(texts)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = Anchors()
    for batch in _slices(batches):
        owner, hashes, *_ = anchors.of(_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(owner)), pa.array(hashes)], ["row", "anchor"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments around the wanted anchors: where they start, how far before the anchor, and their bytes.

    An anchor that one text wants is wanted in every text. Bytes that the task has given before are left
    out; the digest stands for them.
    """
    anchors, given = Anchors(), set()
    for batch in _slices(batches):
        texts = _bytes(batch.column("text"))
        found = anchors.of(texts)
        wanted = np.isin(found[1], batch.column("anchors").flatten().to_numpy())
        owner, keys, place, first, last = (f[wanted] for f in found)
        digests, segments = [], []
        for k, start, end, reach in zip(owner.tolist(), first.tolist(), (last + LENGTH).tolist(), (place - first).tolist()):
            segment = texts[k][start:end]
            digest = blake2b(segment, digest_size=16, salt=reach.to_bytes(4, "little")).digest()
            digests.append(digest)
            segments.append(None if digest in given else segment)
            given.add(digest)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), batch.column("row").take(pa.array(owner)), pa.array(first, pa.int32()), pa.array(place - first, pa.int32()),
             pa.array(digests, pa.binary()), pa.array(segments, pa.binary())], ["key", "row", "first", "reach", "digest", "segment"])


def _index(part: pa.Table) -> pa.Table:
    """Mark the repeated windows of those segments of one part that have no copy; keys stay together.

    A segment with copies repeats as a whole. It only matters to others of its key that have none.
    """
    _, which = np.unique(part.column("key").to_numpy(), return_inverse=True)
    counts = part.column("copies").to_numpy()
    part = part.filter(pa.array(((np.bincount(which, counts) > 1) & (np.bincount(which, counts == 1) > 0))[which]))
    part = part.take(pa.compute.sort_indices(part, sort_keys=[("key", "ascending")]))
    keys, strings, copies = part.column("key").to_numpy(), part.column("segment").to_pylist(), part.column("copies").to_pylist()
    runs: list[list[dict]] = []
    at = 0
    while at < len(keys):
        stop, size = at, 0
        while stop < len(keys) and (size < SHARED_INDEX_BYTES or keys[stop] == keys[stop - 1]):
            size += len(strings[stop])
            stop += 1
        for n, starts in zip(copies[at:stop], RunIndex(strings[at:stop]).repeated_starts(LENGTH)):
            stretches = np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1) if n == 1 and len(starts) else []
            runs.append([{"start": s[0], "end": s[-1] + LENGTH} for s in stretches])
        at = stop
    return pa.table([part.column("digest"), pa.array(runs, RUNS)], names=["digest", "runs"])


def _split(segments: DataFrame, width: int) -> DataFrame:
    """Divide each segment's windows by their distance to the anchor, in parts of ``width``.

    The new key is a hash of the bytes that every window of the part covers. ``whole`` is the
    digest of the segment, and ``offset`` where the part starts in it.
    """
    windows = F.length("segment") - (LENGTH - 1)
    nearest = F.col("reach") - windows + 1
    parts = segments.withColumn("part", F.explode(F.sequence(F.floor(nearest / width), F.floor(F.col("reach") / width))))
    far = F.least(F.col("reach"), (F.col("part") + 1) * width - 1).cast("int")
    near = F.greatest(nearest, F.col("part") * width).cast("int")
    # Places count from the segment's start: a window at distance d starts at reach - d.
    inner = (F.col("reach") - F.col("part") * width).cast("int")
    shared = F.substring("segment", inner + 1, F.lit(LENGTH - width + 1))
    parts = parts.select(
        F.xxhash64("key", "part", shared).alias("key"), F.col("digest").alias("whole"), (F.col("reach") - far).alias("offset"), far.alias("reach"),
        "copies", F.substring("segment", F.col("reach") - far + 1, far - near + LENGTH).alias("segment"),
    )
    return parts.withColumn("digest", F.unhex(F.md5(F.concat(F.encode(F.concat_ws(",", "key", "reach"), "UTF-8"), F.col("segment")))))


def repeated_runs(docs: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Per ``row`` (hash of id and text) with repeats: ``runs`` of bytes to remove, in any order."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").filter(F.octet_length("text") >= LENGTH)
    listed = stored(texts.mapInArrow(_list_anchors, "row bigint, anchor bigint"), "anchors")
    repeated = listed.groupBy("anchor").count().filter("count > 1").select("anchor")
    wanted = listed.join(repeated, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors")).checkpoint()
    texts, _ = by_key(texts, wanted, "row")
    cut = stored(texts.join(wanted, "row").mapInArrow(_cut_segments, "key bigint, row bigint, first int, reach int, digest binary, segment binary"), "segments")
    places = cut.select("key", "row", "first", "digest")
    segments = cut.groupBy("key", "digest", "reach").agg(F.count("*").alias("copies"), F.first("segment", ignorenulls=True).alias("segment"))

    found, width = [], LENGTH - ANCHOR + 1
    while True:
        segments = stored(segments, "different-segments")
        # An anchor has to bring many bytes to be here, so there are few of them, and texts needn't move to be told apart by them.
        sizes = segments.groupBy("key").agg(F.sum(F.length("segment")).alias("bytes"))
        large = sizes.filter((F.col("bytes") > index_bytes) & F.lit(width > 1)).select("key").checkpoint()
        small = segments.join(F.broadcast(large), "key", "left_anti")
        total = small.agg(F.sum(F.length("segment"))).first()[0] or 0
        parts = max(1, total // (4 * INDEX_BYTES))
        indexed = small.select("key", "digest", "copies", "segment", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part")).groupBy("part").applyInArrow(
            _index, "digest binary, runs array<struct<start:int,end:int>>").filter(F.size("runs") > 0)
        copied = small.filter("copies > 1").select(
            "digest", F.array(F.struct(F.lit(0).alias("start"), F.length("segment").alias("end"))).alias("runs"))
        # Stored, so that the indexes are built once whatever later joins do.
        marked = stored(indexed.unionByName(copied), "repeated-windows")
        found.append(places.join(marked, "digest").select("row", F.transform(
            "runs", lambda r: F.struct((r["start"] + F.col("first")).alias("start"), (r["end"] + F.col("first")).alias("end"))).alias("runs")))
        if large.isEmpty():
            break
        width = -(-width // 2)
        pieces = _split(segments.join(F.broadcast(large), "key", "left_semi"), width)
        split = places.join(F.broadcast(large), "key", "left_semi").select("row", "first", F.col("digest").alias("whole"))
        places = split.join(pieces.select("key", "whole", "offset", "digest"), "whole").select(
            "key", "row", (F.col("first") + F.col("offset")).alias("first"), "digest").checkpoint()
        segments = pieces.groupBy("key", "digest", "reach").agg(F.sum("copies").alias("copies"), F.first("segment").alias("segment"))
    runs = reduce(DataFrame.unionByName, found)
    return runs.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs")).checkpoint()


def without_repeats(docs: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Per document: ``doc_id``, its bytes ``kept``, ``n_bytes`` before, and the removed ``spans``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            kept, spans, sizes = [], [], []
            for text, runs in zip(_bytes(batch.column("text")), batch.column("runs").to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(e for span in merged for e in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, RUNS)], ["doc_id", "n_bytes", "kept", "spans"])

    runs = repeated_runs(docs, index_bytes)
    touched, whole = by_key(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text"), runs, "row")
    rows = touched.join(runs, "row", "left").unionByName(whole.withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType)))
    schema = docs.select("doc_id").schema.simpleString()[7:-1] + ", n_bytes bigint, kept binary, spans array<struct<start:int,end:int>>"
    return rows.mapInArrow(cut, schema)
