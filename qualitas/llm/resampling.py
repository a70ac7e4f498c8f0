"""Drawing the documents that look most like a target set of texts.

Every text is a bag of features: runs of one or more consecutive words, hashed into buckets. A
bucket's gain is the log-ratio of its share in the target texts to its share in all documents. A
document's weight is the sum of its features' gains, and the highest weights after adding Gumbel
noise are drawn. That is a draw without replacement with chances in proportion to the exponential
of the weight. The noise depends on the seed and the document's id alone.

Texts are counted and weighed a batch at a time with Arrow kernels. The words of a batch become
dictionary indices, and runs of words become indices of distinct pairs (shorter run, next word), so
each distinct feature is hashed once. The bucket counts are the only thing that passes through
Spark's driver: two numbers per bucket, whatever the size of the corpus.

NULL and empty texts have no features and weight 0. A NULL id is read as an empty one. Equal rows
are drawn apart from each other, in any order. A corpus without words, or an empty target, gives gains
that are near 0 everywhere, so the noise decides.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.arrow_words import chunks, split_words
from qualitas.operators.ranking import order_offsets
from qualitas.session import shared_dir

#: What separates words once A-Z are lower-cased: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and for each feature of the texts its text and its bucket."""
    coded, owner = split_words(pc.ascii_lower(texts), SEPARATORS)
    words, spelled = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    crcs = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    runs, owners, found = words, [owner], [crcs[words] % buckets]
    for length in range(2, longest + 1):
        # A longer run is a shorter one with the word after it, inside the same text.
        inside = owner[length - 1:] == owner[:len(owner) - length + 1]
        pairs = runs[:len(inside)] * len(spelled) + words[length - 1:]
        distinct, runs = np.unique(pairs, return_inverse=True)
        crcs = np.fromiter((zlib.crc32(b" " + spelled[p % len(spelled)], int(crcs[p // len(spelled)])) for p in distinct.tolist()), np.int64, len(distinct))
        owners.append(owner[:len(inside)][inside])
        found.append((crcs[runs] % buckets)[inside])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch.column("text")):
                sums += np.bincount(features(texts, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    rows, sums = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow(), np.zeros(buckets, np.int64)
    sums[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return sums


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share in the target to that in the source, in thousandths."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text")):
                n_words, owner, found = features(texts, longest, len(gains))
                # Sums of whole numbers this small are exact in doubles.
                weight = np.bincount(owner, gains[found], len(texts)).astype(np.int64)
                n_features = np.bincount(owner, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in ("document", "id")), *map(pa.array, (n_words, n_features, weight))],
                    ["document", "id", "n_words", "n_features", "weight"])
                at += len(texts)

    return weigh


def gumbel_noise(doc_id: Column, seed: int = 2024) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def resampled(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
    percent: int = 10, min_words: int = 20, seed: int = 2024, keep: list[str] | None = None,
) -> DataFrame:
    """Every row as ``document`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``document`` has the columns named in ``keep``, by default all. Of the rows with at least
    ``min_words`` words, the ``percent`` with the highest scores are ranked from 1, equal scores by
    smaller id. The others have no rank.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("document"), F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    schema = rows.select("document", "id", *[F.lit(0).cast("long").alias(n) for n in ("n_words", "n_features", "weight")]).schema
    weighed = rows.mapInArrow(_weigher(gains, longest), schema).withColumns({
        "score": F.col("weight") + gumbel_noise(F.col("id"), seed),
        "fit": (F.col("n_words") >= min_words).cast("int"),
        "row": F.monotonically_increasing_id(),
    }).checkpoint()
    drawn = (weighed.agg(F.sum("fit")).first()[0] or 0) * percent // 100
    # The row number spreads repeated ids over tasks.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_first("id"), F.asc("row")]
    placed = order_offsets(weighed, order, {"fit": "earlier"})
    rank = F.when((F.col("fit") == 1) & (F.col("earlier") < drawn), F.col("earlier") + 1)
    return placed.select("document", "n_words", "n_features", "weight", "score", rank.alias("rank"))
