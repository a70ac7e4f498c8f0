"""Small documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, source string, shard string, size string, sketch string"


@pytest.fixture(scope="session")
def docs(spark):
    """Invented words: copies, near copies, NULLs, empty, short and long texts, clashing column names."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéghiñ", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    for text in texts[:12]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts += [text, " ".join(words)]
    texts += [None, "", "  \n", "one", "Zwei\x00drei", " ".join(draw.choices(vocabulary, k=6000)), "same line here\n" * 30]
    rows = [(i, t, draw.choice(["a", "a", "b", None]), "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
