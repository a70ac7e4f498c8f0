"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each byte of a word from up to seven bytes before it in the word, so they know
whole short words, beginnings of long ones and inflected forms. An expression that a class has
rarely seen backs off to counts over all documents, and those to continuation counts. Both classes
share these, so what neither knows well speaks for neither. A word's evidence is the difference of
its two log-likelihoods. A few toxic words make a text toxic however long it is, so a text's
evidence is the mean over its strongest words, whose number follows its length. A logistic curve,
fitted on labelled rows that the models haven't seen, turns it into a probability.

The classes' counts cover all their labelled documents, the other counts every document. Counts
and models are Spark tables that grow with the corpus; no expression is left out. Most expressions speak
for neither class. The evidence of the others comes to the texts in parts of bounded size, so texts stay
where they are. They are scored in blocks, whose distinct words are looked up once.

NULL and empty texts carry no evidence and get the score of a text that speaks for neither class.
Without labels of both classes every score is 0. If an id has several labels, the highest holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.row_filter import by_key
from qualitas.llm.shingles import FOLDED, mixed
from qualitas.session import shared_dir, stored

CLASSES = ("toxic", "ordinary", "everywhere")
DISCOUNT = 0.75
#: Taken off the classes' own counts, so that two or three chance sightings say little.
CLASS_DISCOUNT = 3.0
#: A text's strongest words: so many, and this share of all.
STRONGEST, STRONGEST_SHARE = 3, 0.01
#: Distinct words a task remembers at once.
MAX_WORDS = 500_000
#: So many labels are sent to the texts; if there are more, texts are sent to the labels.
BROADCAST_LABELS = 1 << 20
#: Expressions are counted in so many groups.
GROUPS = 256
#: Expressions a task looks up at once, 16 bytes each.
MODEL_EXPRESSIONS = 1 << 22
#: Words of a block of texts; a longer text is a block of its own.
BLOCK_WORDS = 500_000
SPACES = FOLDED.translate(bytes([0x20]) + bytes(range(1, 256)))


def fold(doc_id: Column) -> Column:
    """``held_out`` for a quarter of the ids, ``curve`` for an eighth, ``counts`` for the others."""
    crc = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")))
    return F.when(crc % 4 == 2, "held_out").when(crc % 8 == 3, "curve").otherwise("counts")


def expressions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word with the seven before it, packed into 64 bits, and the word it is from.

    A space opens and closes a word, and nothing before the opening one is packed.
    """
    data = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = data.copy()
    for k in range(1, 8):
        earlier = np.zeros_like(data)
        earlier[k:] = data[:-k] if len(data) > k else 0
        keys |= np.where(place >= k, earlier, 0).astype(np.uint64) << np.uint64(8 * k)
    after = place > 0
    return keys[after], owner[after]


def _texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        yield (text or b"").translate(SPACES).split()


def count_expressions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every expression in the toxic, the ordinary and all documents.

    A row lists ``keys`` and their counts. Expressions with the same two bytes before their last one share a row. ``labels`` has one row per ``doc_id`` at most.
    """
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> pa.RecordBatch:
            words = sorted(counts[2])
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], ["word", *CLASSES])

        counts = [Counter(), Counter(), Counter()]
        for batch in batches:
            for toxic, words in zip(batch.column("toxic").to_pylist(), _texts(batch)):
                counts[2].update(words)
                if toxic in (0, 1):
                    counts[1 - toxic].update(words)
                if len(counts[2]) > MAX_WORDS:
                    yield emit()
                    counts = [Counter(), Counter(), Counter()]
        yield emit()

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _gathered(batches):
            keys, owner = expressions(words.column("word").to_pylist())
            summed = _summed(keys, [words.column(n).to_numpy()[owner] for n in CLASSES])
            before = summed.column("keys").to_numpy().view(np.uint64) >> np.uint64(8) & np.uint64(0xFFFF)
            group = (mixed(before) % np.uint64(GROUPS)).astype(np.int64)
            summed = summed.take(pa.array(np.argsort(group, kind="stable")))
            edges = pa.array(np.append(0, np.cumsum(np.bincount(group, minlength=GROUPS))), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(range(GROUPS), pa.int32()), *(pa.ListArray.from_arrays(edges, c) for c in summed.columns)], ["group", "keys", *CLASSES])

    def gather(part: pa.Table) -> pa.Table:
        keys, *counts = (pc.list_flatten(part.column(n)).to_numpy() for n in ("keys", *CLASSES))
        summed = _summed(keys.view(np.uint64), counts)
        return pa.table([pa.ListArray.from_arrays(pa.array([0, len(summed)], pa.int32()), c) for c in summed.columns], names=["keys", *CLASSES])

    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    docs = docs.select("doc_id", "text")
    if labels.count() <= BROADCAST_LABELS:
        labelled = docs.join(F.broadcast(labels), "doc_id", "left").select("toxic", "text")
    else:  # Only texts that may have a label are shuffled to it.
        some, others = by_key(docs, labels, "doc_id")
        labelled = some.join(labels, "doc_id", "left").select("toxic", "text").unionByName(others.select(F.lit(None).cast("int").alias("toxic"), "text"))
    words = labelled.mapInArrow(count_words, "word binary, toxic bigint, ordinary bigint, everywhere bigint")
    # Words that begin alike meet in one task, which then finds fewer expressions that others find too.
    words = words.withColumn("beginning", F.substring("word", 1, 4)).repartition("beginning").groupBy("beginning", "word").agg(*[F.sum(n).alias(n) for n in CLASSES])
    lists = "keys array<bigint>, toxic array<bigint>, ordinary array<bigint>, everywhere array<bigint>"
    return words.drop("beginning").mapInArrow(count_keys, f"group int, {lists}").groupBy("group").applyInArrow(gather, lists)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of up to about ``MAX_WORDS``, so that fewer expressions come twice."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > MAX_WORDS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _summed(keys: np.ndarray, counts: list[np.ndarray]) -> pa.RecordBatch:
    """Each key once, with its counts added up."""
    keys, which = np.unique(keys, return_inverse=True)
    sums = [np.bincount(which, c, len(keys)).astype(np.int64) for c in counts]
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, sums)], ["keys", *CLASSES])


def _smoothed(n: np.ndarray, contexts: np.ndarray, discount: float, shorter: np.ndarray) -> np.ndarray:
    """Probability of each expression after its context, backed off to that after a shorter one."""
    _, which = np.unique(contexts, return_inverse=True)
    total = np.bincount(which, n)[which]
    left = np.where(total > 0, np.bincount(which, np.minimum(n, discount))[which] / np.maximum(total, 1), 1.0)
    return np.maximum(n - discount, 0) / np.maximum(total, 1) + left * shorter


def expression_evidence(counts: DataFrame) -> DataFrame:
    """Toxic less ordinary log-likelihood of the counted expressions, as packed ``keys`` and ``ratios``.

    Expressions that speak for neither class are left out.
    """
    def last_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
            ends = np.bincount((keys & np.uint64(0xFF)).astype(np.int64), minlength=256)
            yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(ends)], ["byte", "n"])

    # From how many contexts each byte continues.
    ends = np.zeros(256)
    for row in counts.select("keys").mapInArrow(last_bytes, "byte int, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        ends[row["byte"]] = row["n"]
    single = _smoothed(ends, np.zeros(256, np.int64), DISCOUNT, np.full(256, 1 / 256))

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, toxic, ordinary, everywhere = (batch.column(n)[row].values.to_numpy() for n in ("keys", *CLASSES))
                keys = keys.view(np.uint64)
                shorter = single[(keys & np.uint64(0xFF)).astype(np.int64)]
                for length in (3, 5):
                    endings, first, which, n = np.unique(
                        keys & np.uint64((1 << 8 * length) - 1), return_index=True, return_inverse=True, return_counts=True)
                    shorter = _smoothed(n, endings >> np.uint64(8), DISCOUNT, shorter[first])[which]
                contexts = keys >> np.uint64(8)
                shared = _smoothed(everywhere, contexts, DISCOUNT, shorter)
                ratio = np.log(_smoothed(toxic, contexts, CLASS_DISCOUNT, shared)) - np.log(_smoothed(ordinary, contexts, CLASS_DISCOUNT, shared))
                # Where only one class has seen a context, what neither has seen after it speaks for neither.
                _, which = np.unique(contexts, return_inverse=True)
                one_sided = np.minimum(np.bincount(which, toxic), np.bincount(which, ordinary))[which] == 0
                ratio[one_sided & (np.maximum(toxic, ordinary) <= CLASS_DISCOUNT)] = 0
                known = ratio != 0
                yield pa.RecordBatch.from_arrays([pa.array([v[known].tobytes()], pa.binary()) for v in (keys, ratio)], ["keys", "ratios"])

    return counts.mapInArrow(ratios, "keys binary, ratios binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks: ``ids``, ``lengths`` in words, ``codes`` of all their words, and the distinct ``words`` with no ``evidence`` yet."""
    ids, lengths, codes, known = [], [], [], {}

    def block() -> pa.RecordBatch:
        columns = [
            pa.concat_arrays(ids), pa.array(lengths, pa.int32()), pa.array(codes, pa.int32()), pa.array(list(known), pa.binary()), pa.array(np.zeros(len(known)))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["ids", "lengths", "codes", "words", "evidence"])

    for batch in batches:
        for row, words in enumerate(_texts(batch)):
            if ids and len(codes) + len(words) > BLOCK_WORDS:
                yield block()
                ids, lengths, codes, known = [], [], [], {}
            ids.append(batch.column("doc_id").slice(row, 1))
            lengths.append(len(words))
            codes += [known.setdefault(w, len(known)) for w in words]
    if ids:
        yield block()


def _models(ratios: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The expressions' evidence in sorted parts of bounded size."""
    def joined() -> tuple[np.ndarray, np.ndarray]:
        keys, values = np.frombuffer(b"".join(k for k, _ in held), np.uint64), np.frombuffer(b"".join(v for _, v in held))
        order = np.argsort(keys)
        return keys[order], values[order]

    held, size = [], 0
    for row in ratios.toLocalIterator():
        if held and size + len(row["keys"]) > 8 * MODEL_EXPRESSIONS:
            yield joined()
            held, size = [], 0
        held.append((row["keys"], row["ratios"]))
        size += len(row["keys"])
    yield joined()


def with_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Columns doc_id and ``evidence``, the mean log-likelihood difference of the strongest words.

    ``ratios`` holds expressions as :func:`expression_evidence` gives them; others speak for neither class.
    Tasks get them in parts. A second part finds the blocks of texts stored, with what their words have so far.
    """
    shared_dir(docs.sparkSession)

    def add(keys: np.ndarray, values: np.ndarray):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = batch.slice(row, 1)
                    words, so_far = block.column("words")[0].values, block.column("evidence")[0].values.to_numpy()
                    found, owner = expressions(words.to_pylist())
                    found, which = np.unique(found, return_inverse=True)
                    place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    known = np.where(keys[place] == found, values[place], 0.0) if len(keys) else np.zeros(len(found))
                    sums = pa.array(so_far + np.bincount(owner, known[which], len(words)))
                    yield block.set_column(4, "evidence", pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), sums))

        return look_up

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, codes, evidence = (batch.column(n)[row].values for n in ("ids", "lengths", "codes", "evidence"))
                each, out = evidence.to_numpy()[codes.to_numpy()], []
                for n, end in zip(lengths.to_pylist(), np.cumsum(lengths.to_numpy())):
                    strongest = np.sort(each[end - n:end])[-STRONGEST - int(STRONGEST_SHARE * n):]
                    out.append(float(strongest.mean()) if n else 0.0)
                yield pa.RecordBatch.from_arrays([ids, pa.array(out, pa.float64())], ["doc_id", "evidence"])

    def then(first, second):
        return lambda batches: second(first(batches))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows, steps = docs.select("doc_id", "text"), _blocks
    for part, model in enumerate(_models(ratios)):
        if part:
            blocks = rows.mapInArrow(steps, f"ids array<{kind}>, lengths array<int>, codes array<int>, words array<binary>, evidence array<double>")
            rows, steps = stored(blocks, "scored-blocks"), iter
        steps = then(steps, add(*model))
    return rows.mapInArrow(then(steps, score), f"doc_id {kind}, evidence double")


def fit_curve(evidence: DataFrame, labels: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve, from counts per hundredth of evidence."""
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter((fold(F.col("doc_id")) == "curve") & F.col("toxic").isin(0, 1))
    step = F.round("evidence", 2)
    rows = evidence.join(known, "doc_id").groupBy(step.alias("x"), "toxic").count().collect()
    if len({r["toxic"] for r in rows}) < 2:
        return 0.0, -math.inf
    x, y, n = (np.array([r[k] for r in rows], float) for k in ("x", "toxic", "count"))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton's method with a light pull towards a = 0, should the classes separate
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([(n * (p - y) * x).sum() + 0.01 * a, (n * (p - y)).sum()])
        hessian = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        move = np.linalg.solve(hessian, gradient)
        a, b = np.array([a, b]) - move * min(1.0, 5 / np.abs(move).max())
    return float(a), float(b)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``held_out``, ``score`` (probability of being toxic) and ``predicted``."""
    shared_dir(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(fold(F.col("doc_id")) == "counts")
    counts = stored(count_expressions(docs, known), "expressions")
    evidence = with_evidence(docs, expression_evidence(counts).checkpoint()).checkpoint()
    slope, offset = fit_curve(evidence, labels)
    score = F.lit(0.0) if offset == -math.inf else 1 / (1 + F.exp(-(slope * F.col("evidence") + offset)))
    return evidence.select("doc_id", (fold(F.col("doc_id")) == "held_out").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
