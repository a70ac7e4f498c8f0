"""Encoding texts as tokens of a given vocabulary, with shared passages encoded once.

A rolling hash of the last 32 bytes decides where a text is cut into chunks, about one a kilobyte.
Equal passages are therefore cut alike wherever they stand. Chunks that occur more than once are encoded
once for the whole corpus, and their tokens go to the texts that hold them.

A cut may fall inside a word or a token, so the joins between chunks are repaired. What lies between two
shared chunks is encoded together with the last two words of the one and the first two of the other. The
outer two of these words must give the same tokens as they gave in their chunks; then everything
between them is taken from the repair. Where the tokens disagree, the whole text is encoded again.

Tokens equal those that the ``tokenizers`` library gives for the whole text, without special tokens
added, for every vocabulary whose tokens don't reach over the end of a word. That lets a task encode each
distinct word once and remember it. NULL is read as an empty text, which has no tokens. Vocabularies are JSON files of that library; the
file is read once and sent to the tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualitas.llm.arrow_words import chunks
from qualitas.llm.row_filter import by_key
from qualitas.llm.shingles import mixed
from qualitas.session import shared_dir

#: A text is cut once in so many bytes on average.
CHUNK = 1024
#: Bytes that decide about a cut.
REACH = 32
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
#: Bytes of text a task works on at once.
BATCH_BYTES = 1 << 18
#: Distinct words that a task remembers.
MAX_WORDS = 200_000
#: A word with the white space before it, or white space at the end.
WORD = re.compile(r"\s*\S+|\s+", re.ASCII)


class Encoder:
    """A tokenizer that remembers the tokens of words, also from one task of a worker to the next."""

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(0, np.int64)
        #: Without a decoder of its own, a vocabulary's texts are its tokens with spaces between them.
        size = self.tokenizer.get_vocab_size(with_added_tokens=True) if self.tokenizer.decoder is None else 0
        self.pieces = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())

    def _forget(self) -> None:
        """Keep only the words that came again, or none if these are most of them."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > MAX_WORDS // 2:
            kept = kept[:0]
        words, sizes = list(self.known), np.diff(self.ends)[kept]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[kept] - ends[:-1], sizes)]
        self.known, self.ends, self.uses = {words[k]: at for at, k in enumerate(kept)}, ends, np.zeros(len(kept), np.int64)

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > MAX_WORDS:
            self._forget()
        new = set(words).difference(self.known)
        # Words with white space before them can be encoded in a row; offsets tell their tokens apart.
        spaced = [w for w in new if w[0].isspace() and not w[-1].isspace()]
        rows = [[w] for w in new.difference(spaced)] + [spaced[at:at + 200] for at in range(0, len(spaced), 200)]
        ids, ends = [self.ids], [self.ends]
        for row, found in zip(rows, self.tokenizer.encode_batch(["".join(r) for r in rows], add_special_tokens=False)):
            starts = np.array([start for start, _ in found.offsets], np.int64)
            ids.append(np.array(found.ids, "<u4"))
            ends.append(ends[-1][-1] + np.searchsorted(starts, np.cumsum([len(w) for w in row])))
            self.known.update(zip(row, range(len(self.known), len(self.known) + len(row))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def words(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text its tokens and where each of its words ends among them, from 0 on."""
        split = [WORD.findall(t) for t in texts]
        flat = [w for words in split for w in words]
        self._learn(flat)
        codes = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        self.uses += np.bincount(codes, minlength=len(self.uses))
        sizes = self.ends[codes + 1] - self.ends[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[codes] - ends[:-1], sizes)]
        at = 0
        for words in split:
            own = ends[at:at + len(words) + 1]
            yield ids[own[0]:own[-1]], own - own[0]
            at += len(words)

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [ids for ids, _ in self.words(texts)]

    def decoded(self, texts: list[np.ndarray]) -> pa.Array:
        ids = np.concatenate([np.zeros(0, "<u4"), *texts])
        if self.pieces.null_count or len(ids) and ids.max() >= len(self.pieces):
            return pa.array(self.tokenizer.decode_batch([t.tolist() for t in texts], skip_special_tokens=False), pa.string())
        ends = np.cumsum([0, *map(len, texts)])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.pieces.take(pa.array(ids))), " ")


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """The worker's encoder; another vocabulary takes its place."""
    return Encoder(vocabulary)


def cut(text: bytes) -> list[bytes]:
    """The chunks of a text, never cut inside a character."""
    data = np.frombuffer(text, np.uint8)
    hashes, reach = GEAR[data], 1
    while reach < REACH:
        # Each hash takes in as many bytes again, shifted by one bit per byte.
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
        reach *= 2
    places = np.flatnonzero(hashes[REACH - 1:-1] < (1 << 32) // CHUNK) + REACH
    for _ in range(3):
        places = places + ((data[np.minimum(places, len(data) - 1)] & 0xC0) == 0x80)
    edges = [0, *np.unique(places[places < len(data)]).tolist(), len(data)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def _name(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _name_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [cut(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        keys = batch.column("key").take(pa.array(np.repeat(np.arange(len(parts)), [len(p) for p in parts])))
        yield pa.RecordBatch.from_arrays([keys, pa.array([_name(c) for p in parts for c in p], pa.binary())], ["key", "chunk"])


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column("text")):
            found = [c for t in texts.cast(pa.binary()).to_pylist() for c in cut(t)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_name, found), pa.binary()), pa.array(found, pa.binary()).cast(pa.string())], ["chunk", "text"])


def _encode_chunks(vocabulary: str):
    """Per chunk the tokens between its first and its last word (``body``).

    ``lead`` and ``trail`` count those of the second and of the last but one word. Chunks of fewer
    than three words are left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            names, rows = iter(batch.column("chunk").to_pylist()), []
            for texts in chunks(batch.column("text"), BATCH_BYTES):
                for (ids, ends), name in zip(encoder.words(texts.to_pylist()), names):
                    if len(ends) > 3:
                        rows.append((name, ids[ends[1]:ends[-2]].tobytes(), ends[2] - ends[1], ends[-2] - ends[-3]))
            kinds = (pa.binary(), pa.binary(), pa.int32(), pa.int32())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "body", "lead", "trail"])

    return work


class Joins:
    """A text as tokens of shared chunks (``bodies``) and the stretches before, between and after them.

    A stretch has its text and the tokens that must come out at its beginning and end.
    """

    def __init__(self, text: str, shared: list[dict] | None):
        none = np.zeros(0, "<u4")
        self.text, self.bodies, self.stretches = text, [], []
        known = {part["chunk"]: part for part in shared or ()}
        start, before = [], none
        for chunk in cut(text.encode()) if known else [text.encode()]:
            part, piece = known.get(_name(chunk)) if known else None, chunk.decode()
            if part is None:
                start.append(piece)
                continue
            words, body = WORD.findall(piece), np.frombuffer(part["body"], "<u4")
            self.stretches.append(("".join([*start, *words[:2]]), before, body[:part["lead"]]))
            self.bodies.append(body)
            start, before = words[-2:], body[len(body) - part["trail"]:]
        self.stretches.append(("".join(start), before, none))

    def tokens(self, encoded: list[np.ndarray]) -> np.ndarray | None:
        """Tokens of the whole text from those of its stretches, or None if they disagree."""
        out = []
        for k, (found, (_, before, after)) in enumerate(zip(encoded, self.stretches)):
            end = len(found) - len(after)
            if end < len(before) or not (np.array_equal(found[:len(before)], before) and np.array_equal(found[end:], after)):
                return None
            out += [found[len(before):end], *self.bodies[k:k + 1]]
        return np.concatenate(out)


def _encode_texts(vocabulary: str, with_text: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text"), BATCH_BYTES):
                rows = [Joins(t or "", s.as_py()) for t, s in zip(texts.to_pylist(), batch.column("shared").slice(at, len(texts)))]
                encoded = iter(encoder.encoded([t for row in rows for t, _, _ in row.stretches]))
                ids = [row.tokens([next(encoded) for _ in row.stretches]) for row in rows]
                ids = [encoder.encoded([row.text])[0] if i is None else i for row, i in zip(rows, ids)]
                columns = [batch.column("document").slice(at, len(texts)), pa.array([i.tobytes() for i in ids], pa.binary())]
                if with_text:
                    columns.append(encoder.decoded(ids))
                yield pa.RecordBatch.from_arrays(columns, ["document", "ids", "decoded"][:len(columns)])
                at += len(texts)

    return work


def encode(docs: DataFrame, vocabulary_file: str, keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Every row as ``document`` with ``ids``, its tokens as little-endian unsigned 32-bit integers.

    ``document`` has the columns named in ``keep``, by default all. With ``with_text`` the tokens are
    decoded at once, as :func:`decode` does.
    """
    shared_dir(docs.sparkSession)
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("document"), F.unhex(F.md5(F.when(text != "", text))).alias("key"), text.alias("text"))
    texts = rows.filter("key is not null").select("key", "text")

    # Copies of a text count apart here, so that all their chunks are shared.
    named = texts.mapInArrow(_name_chunks, "key binary, chunk binary").checkpoint()
    repeated = named.groupBy("chunk").count().filter("count > 1").select("chunk").checkpoint()
    often, _ = by_key(texts.select("text").mapInArrow(_cut_chunks, "chunk binary, text string"), repeated, "chunk")
    often = often.groupBy("chunk").agg(F.count("*").alias("n"), F.first("text").alias("text")).filter("n > 1")
    encoded = often.select("chunk", "text").mapInArrow(_encode_chunks(vocabulary), "chunk binary, body binary, lead int, trail int")

    places = named.join(repeated, "chunk").distinct()
    shared = places.join(encoded, "chunk").groupBy("key").agg(F.collect_list(F.struct("chunk", "body", "lead", "trail")).alias("shared"))
    sharing, alone = by_key(rows, places.select("key"), "key")
    sharing = sharing.join(shared, "key", "left").select("document", "text", "shared")
    alone = alone.select("document", "text", F.lit(None).cast(shared.schema["shared"].dataType).alias("shared"))
    schema = rows.select("document", F.lit(None).cast("binary").alias("ids"), *([F.lit("").alias("decoded")] if with_text else [])).schema
    work = _encode_texts(vocabulary, with_text)
    return sharing.mapInArrow(work, schema).unionByName(alone.mapInArrow(work, schema))


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows with ``decoded``, the text that their ``ids`` stand for, special tokens included."""
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            at = 0
            for ids in chunks(batch.column("ids"), BATCH_BYTES):
                part, at = batch.slice(at, len(ids)), at + len(ids)
                texts = encoder.decoded([np.frombuffer(i, "<u4") for i in ids.to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(work, encoded.withColumn("decoded", F.lit("")).schema)
