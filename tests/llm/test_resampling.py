"""The draw of texts like a target, against a plain version in Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from qualitas.llm import corpus_jobs
from qualitas.llm.resampling import resampled

COLUMNS = ("n_features", "weight", "score", "rank")


def plain(rows, target, longest, buckets, percent, min_words, seed=2024):
    """One row after another: {row: (n_features, weight, score, rank)}."""
    def bag(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    bags, targets = [bag(t) for _, t in rows], [bag(t) for t in target]
    s, t = Counter(b for _, f in bags for b in f), Counter(b for _, f in targets for b in f)
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    out = []
    for (doc_id, _), (n_words, found) in zip(rows, bags):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out.append([len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = [i for i, (n, _) in enumerate(bags) if n >= min_words]
    fit.sort(key=lambda i: (-out[i][2], rows[i][0] is not None, rows[i][0] or 0))
    for rank, i in enumerate(fit[:len(fit) * percent // 100], 1):
        out[i][3] = rank
    return [tuple(o) for o in out]


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 64)])
def test_draw_matches_plain_version(spark, docs, longest, buckets):
    target = spark.createDataFrame([(1, "Changed, changed one-two three"), (2, None), (3, "same LINE here")], "item_id int, text string")
    # An input column may have the name of a result.
    docs = docs.withColumn("rank", docs.doc_id * 2)
    got = resampled(docs, target, longest, buckets, percent=40, min_words=5).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain(rows, [r.text for r in target.collect()], longest, buckets, 40, 5)
    assert by_text([(r.document.doc_id, r.document.text, *(r[c] for c in COLUMNS)) for r in got]) == by_text([(*a, *b) for a, b in zip(rows, want)])


def test_draw_of_empty_tables(spark, docs, no_docs):
    assert resampled(no_docs, no_docs).count() == 0
    assert resampled(docs, no_docs).count() == docs.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_plain_version(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    got = corpus_jobs.documents_like_benchmark(spark, base).collect()
    want = [(a[0], *b) for a, b in zip(rows, plain(rows, target, 1, 10_000, 10, 20))]
    assert by_text([tuple(r) for r in got]) == by_text(want)
