"""Encoding by shared chunks against encoding each text whole."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from qualitas.llm import corpus_jobs, token_reuse
from qualitas.llm.token_reuse import cut, decode, encode

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def sharing(spark, docs):
    """Texts that share passages at different places, with odd characters, long words and special tokens."""
    draw = random.Random(3)
    letters = "abcdefgh éÉñ'ß漢字 \ń İ.,!1 "
    passage = "".join(draw.choices(letters, k=5000))
    texts = [passage, "x" + passage, passage[:2500] + "different here" + passage[2500:], "word" * 3000, "word" * 3000 + " end",
             "<|endoftext|>".join([passage[:1500], passage[1500:3000], "Don't WE'LL"]), passage * 3, passage, "   \n"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return docs.unionByName(more, allowMissingColumns=True).withColumn("ids", docs.doc_id).cache()


@pytest.mark.parametrize("name", FILES)
def test_tokens_equal_those_of_whole_texts(spark, sharing, no_docs, monkeypatch, name):
    monkeypatch.setattr(token_reuse, "CHUNK", 200)
    monkeypatch.setattr(token_reuse, "BATCH_BYTES", 2000)
    monkeypatch.setattr(token_reuse, "MAX_WORDS", 50)
    whole = Tokenizer.from_file(vocabulary(name))
    got = decode(encode(sharing, vocabulary(name)), vocabulary(name)).collect()
    assert sorted((r.document.doc_id, r.document.text or "") for r in got) == sorted((r.doc_id, r.text or "") for r in sharing.collect())
    for row in got:
        ids = whole.encode(row.document.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert encode(no_docs, vocabulary(name)).count() == 0


def test_equal_passages_are_cut_alike():
    draw = random.Random(1)
    text = "".join(draw.choices("abc déf 漢字", k=20_000)).encode()
    chunks = cut(text)
    assert b"".join(chunks) == text and len(chunks) > 10
    assert all(c.decode() for c in chunks)
    assert set(chunks[2:]) <= set(cut("another beginning".encode() + text))


def test_disagreement_at_a_join_is_noticed(monkeypatch):
    tokenizer = Tokenizer.from_file(vocabulary(FILES[0]))
    encoded = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    monkeypatch.setattr(token_reuse, "cut", lambda text: [text[:10], text[10:]])
    text = "before: aa bb cc dd ee after"
    shared = {"chunk": token_reuse._name(text[10:].encode()), "lead": 1, "trail": 1}
    for body, want in (("cc dd ee", encoded(text).tolist()), ("xx dd ee", None)):
        joins = token_reuse.Joins(text, [shared | {"body": encoded(body).tobytes()}])
        assert len(joins.bodies) == 1
        found = joins.tokens([encoded(t) for t, _, _ in joins.stretches])
        assert (found if found is None else found.tolist()) == want


def test_words_that_come_again_stay_in_memory(monkeypatch):
    """The rare words are made up for the test."""
    monkeypatch.setattr(token_reuse, "MAX_WORDS", 50)
    encoder = token_reuse.Encoder(open(vocabulary(FILES[0]), encoding="utf-8").read())
    whole, encoded = encoder.tokenizer, []

    class Counting:
        def encode_batch(self, texts, **options):
            encoded.extend(texts)
            return whole.encode_batch(texts, **options)

    encoder.tokenizer = Counting()
    for k in range(20):
        text = " often often again again" + "".join(f" rare{chr(97 + k)}{chr(97 + i)}" for i in range(20))
        assert encoder.encoded([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert " ".join(encoded).count("often") == 1 and len(encoder.known) < 100


@pytest.mark.parametrize("name", FILES)
def test_unknown_tokens_are_left_out_when_decoding(name):
    encoder = token_reuse.Encoder(open(vocabulary(name), encoding="utf-8").read())
    texts = [np.array(ids, "<u4") for ids in ([], [5, 900, 7], [10_000_000, 5])]
    for some in (texts[:2], texts, []):
        assert encoder.decoded(some).to_pylist() == [encoder.tokenizer.decode(t.tolist(), skip_special_tokens=False) for t in some]


def test_job_digests(spark, data_root):
    base = f"{data_root}/odd"
    whole = Tokenizer.from_file(vocabulary(FILES[0]))
    want = []
    for doc_id, text in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), decoded.encode()))))
    assert sorted(map(tuple, corpus_jobs.document_tokens(spark, base).collect())) == sorted(want)
