"""Periodic runs of words, against a plain search."""

import hashlib
import random

import numpy as np
import pytest

from qualitas.llm import corpus_jobs
from qualitas.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, shortest):
    """Tries every period: sorted (start, length, smallest period)."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end < len(words) and words[end] == words[end - q]:
                continue
            size = end - start
            if size >= max(shortest, 2 * q) and not any(words[start:end - p] == words[start + p:end] for p in range(1, q)):
                found.append((start, size, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, size, q in runs for i in range(start + q, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def split(text):
    return [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]


@pytest.mark.parametrize("shortest", [4, 7, 12, 20])
def test_runs_in_random_symbols(shortest):
    draw = random.Random(shortest)
    for _ in range(150):
        symbols, owner, want = [], [], []
        for text in range(3):
            words = []
            while len(words) < draw.randint(0, 70):
                if words and draw.random() < 0.4:
                    words += words[-draw.randint(1, 15):] * draw.randint(1, 5)
                else:
                    words.append(draw.randrange(4))
            want += [(start + len(symbols), size, q) for start, size, q in plain_runs(words, shortest)]
            symbols += [*words, 100 + text]
            owner += [text] * (len(words) + 1)
        assert find_runs(np.array(symbols), np.array(owner), shortest) == want


@pytest.fixture(scope="module")
def periodic(spark, docs):
    texts = ["a " * 3000, "a b\tc d e f g " * 2, "x y " * 5 + "x", "x y " * 6 + "q " + "y x " * 7, "line of words here\n" * 40 + "end"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return docs.unionByName(more, allowMissingColumns=True).withColumn("runs", docs.doc_id).cache()


def test_operator_matches_plain_search(spark, periodic, no_docs):
    got = periodic_runs(periodic).collect()
    assert len(got) == periodic.count()
    for row in got:
        words = split(row.document.text)
        if len(words) < 1000 or row.document.doc_id >= 1000:
            runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 3000, 1)]
            assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, collapsed(words, runs))
    assert sum(len(r.runs) for r in got) >= 5
    assert periodic_runs(no_docs).count() == 0


def test_report_digests(periodic):
    for row in corpus_jobs.run_report(periodic.filter("doc_id >= 1000 or doc_id < 5 or text is null")).collect():
        text = next(r.text for r in periodic.filter(periodic.doc_id == row.doc_id).collect())
        words = split(text)
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 3000, 1)]
        start, size, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(row)[1:] == (len(runs), start, size, q, 1000 * size // q if runs else None, *(
            hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed(words, runs))))
