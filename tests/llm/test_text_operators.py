"""Each text operator against a plain version of the same rule, on small odd documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qualitas.llm import decontamination, mixing, quality, repeats, secret_scan, sharding, similarity_join, surrogates, toxicity, url_filter
from qualitas.llm.text import whole_text
from qualitas.session import scratch_path

SPACE = r"[^\x20\x09-\x0D]+"


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_test_texts_are_found_word_by_word(spark, docs, no_docs):
    texts = dict(pairs(docs))
    tests = [("a", " ".join(texts[0].split()[:14])), ("b", "ONE"), ("c", None), (None, texts[1]), ("a", "one"), ("d", "nowhere at all")]
    benchmark = spark.createDataFrame(tests, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in tests:
        words = split(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(item)
    expected = []
    for doc_id, text in pairs(docs):
        words, hit, items = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= owners
        expected.append((doc_id, len(words), len(hit), sorted(items - {None})))
    for most in (decontamination.PATTERN_BYTES, 40):  # in one block of test texts, and in several
        found = decontamination.find_test_texts(docs, benchmark, pattern_bytes=most).collect()
        got = [(r["document"]["doc_id"], r["n_words"], sum(h["end"] - h["start"] for h in r["hits"]), r["items"]) for r in found]
        assert sorted(got) == sorted(expected)
    assert decontamination.uncontaminated(no_docs, benchmark).count() == 0


def test_secrets_and_the_ledger(spark, docs):
    # Invented credentials.
    rows = [(1, "é token = 'abcdefgh12' x"), (2, "token=token: abcdefghij"), (3, "k AKIA" + "A" * 12 + " " + "ab" * 16), (4, None), (5, "é token = 'abcdefgh12' x")]
    versions, path = spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "test-ledger")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(secret_scan.find_secrets(versions, path)).collect()}
    assert found == {1: "assign:2:21", 2: "", 3: "access:2:18,hex:19:51", 4: "", 5: "assign:2:21"}
    scanned = spark.read.parquet(path).count()
    assert scanned == 4  # equal texts are one blob
    secret_scan.find_secrets(versions, path).collect()
    assert spark.read.parquet(path).count() == scanned
    raised = (secret_scan.SecretRule("hex", "[0-9a-f]{40,}", version=2), *secret_scan.BASE_RULES[:2])
    again = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in secret_scan.find_secrets(versions, path, raised).collect()}
    assert again[3] == ["access"] and again[1] == ["assign"]


def test_quality_measures_and_verdicts(docs, no_docs):
    def measures(text):
        words = re.findall(SPACE, text)
        windows, covered, seen, repeated = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)), set(), set(), 0
        for k in range(len(words) - 4):
            if windows[tuple(words[k:k + 5])] > 1:
                covered.update(range(k, k + 5))
        for line in text.split("\n"):
            if re.search(SPACE, line):
                repeated += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)

    got = quality.with_measures(docs.select("doc_id", "text"), whole_text()).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect())) == sorted((i, *measures(t)) for i, t in pairs(docs))
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert not any(t is None or len(t.split()) < 10 or "same line" in t for t in texts) and len(texts) > 40
    assert quality.good_documents(no_docs).count() == 0


def test_a_bad_vote_never_speaks_for_a_text(spark):
    """Also where a fault stands almost only in texts that other rules call good."""
    texts = [(100, 500, 0, 0, 1, 0)] * 3000 + [(100, 500, 0, 0, 1, 30)] * 300 + [(100, 500, 0, 4, 10, 0)] * 300 + [(15, 75, 0, 0, 1, 0)] * 300
    measured = spark.createDataFrame(texts, ", ".join(f"{m} long" for m in quality.MEASURES))
    model, names = quality.fit_votes(measured), list(quality.rule_votes())
    faults = [n for n in names if n not in ("prose", "fresh")]
    patterns = [(*(0 if k >> i & 1 else None for i in range(len(faults))), *(1 if k >> i & 1 else None for i in (5, 6))) for k in range(128)]
    votes = spark.createDataFrame(patterns, ", ".join(f"{n} int" for n in [*faults, "prose", "fresh"]))
    p = [r[0] for r in votes.coalesce(1).select(model.posterior({n: F.col(n) for n in names})).collect()]
    assert all(p[k | 1 << i] < p[k] for k in range(128) for i in range(5) if not k >> i & 1)


@pytest.mark.parametrize("most", [repeats.INDEX_BYTES, 1])
def test_repeated_passages_go(docs, most):
    texts = [(i, t.encode()) for i, t in pairs(docs)]
    counts = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = []
    for doc_id, text in texts:
        gone = set()
        for k in range(len(text) - 199):
            if counts[text[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        expected.append((doc_id, bytes(b for k, b in enumerate(text) if k not in gone)))
    got = repeats.without_repeats(docs, most).select("doc_id", "kept").collect()
    assert sorted((r[0], bytes(r[1])) for r in got) == sorted(expected)


def test_anchors_are_the_same_alone_and_in_company():
    """Many texts are cut at once; none may be cut by its neighbours."""
    draw = random.Random(5)
    texts = [bytes(draw.choices(b"abcd", k=n)) for n in (0, 150, 200, 3000, 199, 201, repeats.PIECE + 500, 0, 700, 10)]
    anchors = repeats.Anchors()
    owner, *together = anchors.of(texts)
    for k, text in enumerate(texts):
        _, hashes, place, first, last = anchors.of([text])
        assert len(hashes) == 0 if len(text) < 200 else first[0] == 0 and last[-1] == len(text) - 200
        assert (first[1:] == last[:-1] + 1).all() and (first <= place).all() and (place + 32 <= first + 200).all()
        if len(text) < repeats.PIECE:
            found = {(h, p) for h, p in zip(together[0][owner == k].tolist(), together[1][owner == k].tolist())}
            assert found == set(zip(hashes.tolist(), place.tolist()))


def test_texts_are_cut_in_small_batches():
    """What a task holds of a batch of texts doesn't grow with the batch."""
    text = "".join(random.Random(6).choices("abcdefgh ", k=3000))
    rows = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([text] * 2000)], ["row", "text"])
    listed = list(repeats._list_anchors(iter([rows])))
    assert sum(map(len, listed)) == 2000 * len(repeats.Anchors().of([text.encode()])[0]) and max(map(len, listed)) < sum(map(len, listed)) / 10


def test_segments_reach_their_index_without_joins_that_move_them(spark, docs, monkeypatch):
    """Of all joins, only those with a broadcast table leave the segments' texts where they are."""
    plans, stored = {}, repeats.stored

    def noted(df, name):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        plans[name] = plan.getvalue()
        return stored(df, name)

    monkeypatch.setattr(repeats, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        repeats.repeated_runs(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["repeated-windows"] and "SortMergeJoin" not in plans["repeated-windows"]


def test_mix_meets_its_targets(spark, no_docs):
    rows = [(i, "w " * (1 + i % 7 + i % 4), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert abs(sum(r["target"] for r in by_source) - sum(r["source_size"] for r in by_source)) < 1e-6
    assert all(abs(r["taken"] - r["target"]) <= 20 and r["target"] <= 3 * r["source_size"] for r in by_source)
    assert plan.where("taken > 3 * size").count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0


def test_mixed_documents_follow_the_plan(docs):
    plan = mixing.mix_plan(docs).agg(F.sum("copies")).first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan


def test_shards_are_planned_without_a_pass_over_the_texts(docs):
    unreadable = docs.withColumn("text", F.raise_error(F.lit("the texts were read")).cast("string"))
    assert sharding.shuffled_shards(unreadable, 4).columns == ["document", "shard", "slot"]


def test_shards_hold_every_row_once(spark, docs, no_docs):
    for size in (sharding.BUCKET_BYTES, 500):
        rows = sharding.shuffled_shards(docs, 4, bucket_bytes=size).select("document.doc_id", "shard", "slot").collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in pairs(docs))
        for shard in {r["shard"] for r in rows}:
            slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert slots == list(range(len(slots)))
    grown = spark.range(500).select(sharding.shard_of(F.col("id"), 4).alias("a"), sharding.shard_of(F.col("id"), 5).alias("b"))
    assert grown.where("a != b and b != 4").count() == 0 < grown.where("b = 4").count()
    assert sharding.shuffled_shards(no_docs).count() == 0


def test_url_rules_and_reputations(spark):
    urls = ["http://A.com/x?q", "https://m.example.com/en/1", "http://www.example.com/en/#a", "x.net/es/", None, "http://a.net/es/1", "http://b.com", "http://q.org/a"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, labels).collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2:] == ("net/es/", "block") and got[6][:3] == ("b.com", "", None) and len(got) == len(urls)


def test_host_reputations_follow_the_labels_of_their_pages(spark):
    """Fixed rules block half of the good host's pages; that says nothing about its others."""
    good = [f"http://good.net/{'es' if i % 2 else 'en'}/{i}.html?q=7" for i in range(40)]
    bad = [f"http://bad.org/en/{i}/" for i in range(40, 80)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(good + bad + ["http://good.net/en/" + "9" * 30])], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] * 2, "doc_id long, quality int")
    judged = url_filter.judge_urls(pages, labels)
    free = {(r["host"], r["verdict"]) for r in judged.where("rule is null").collect()}
    assert free == {("good.net", "allow"), ("bad.org", "block")} and judged.count() == 81


def test_surrogates_hide_and_tell_apart(spark, docs):
    # Invented people and numbers.
    first = "Mrs Ivanova wrote to jo.doe@mail.example.com from 10.20.30.40, +1 (017) 555-7713 or 4111111111111111."
    rows = [(1, first), (2, "Again jo.doe@mail.example.com, not jo.dot@mail.example.com"), (3, None), (4, "plain text 12")]
    got = {r["doc_id"]: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for secret in ("Ivanova", "jo.doe", "10.20.30.40", "555-7713", "4111111111111111"):
        assert secret not in got[1]["text"]
    assert re.search(r"Mrs [A-Z][a-z]{5}a wrote", got[1]["text"]) and got[1]["n_entities"] == 5
    mails = lambda i: re.findall(r"\S+@[\w.]+\w", got[i]["text"])
    assert mails(1)[0] == mails(2)[0] != mails(2)[1]
    assert (got[3]["text"], got[4]["text"]) == (None, "plain text 12")
    assert surrogates.with_surrogates(docs, "key").count() == docs.count()


def test_names_are_hidden_wherever_they_stand(spark):
    # Invented people.
    texts = ["Mrs Ivanova wrote. Later Ivanova left, and Ivanovas stayed.", "Mr Παπαδόπουλος came.", "Herr Öztürk met Dr Smith; Öztürk, Smith and Smithers agreed.",
             "Ivanova without a title", "Dr Smith: smith@mail.example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_entities"]) for r in surrogates.with_surrogates(rows, "key").collect()}
    first, later = re.fullmatch(r"Mrs (\w+) wrote. Later (\w+) left, and Ivanovas stayed.", got[0][0]).groups()
    assert first == later != "Ivanova" and got[0][1] == 2
    greek = re.fullmatch(r"Mr ([Α-Ω][α-ωά-ώ]+ς) came.", got[1][0])[1]
    assert len(greek) == 12 and sum(a == b for a, b in zip(greek, "Παπαδόπουλος")) < 8
    a, b, c, d = re.fullmatch(r"Herr (\w+) met Dr (\w+); (\w+), (\w+) and Smithers agreed.", got[2][0]).groups()
    assert (a, b) == (c, d) and not {"Öztürk", "Smith"} & {a, b}
    assert got[3] == (texts[3], 0) and got[4][0].startswith(f"Dr {b}: ") and got[4][1] == 2


def test_toxicity_on_held_out_documents(spark, sf001, docs):
    read = lambda name: spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + f"/{name}.parquet")
    scores = toxicity.toxicity_scores(read("documents"), read("labels")).join(read("labels"), "doc_id").where("held_out")
    hit, called, toxic = scores.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hit / toxic > 0.85 and hit / called > 0.85
    unlabelled = toxicity.toxicity_scores(docs, read("labels").where("false"))
    assert unlabelled.where("score = 0 and predicted = 0").count() == docs.count()


def test_rare_toxic_words_count_in_a_large_class(spark):
    """Six sightings among eight million expressions; the words are made up for the test."""
    texts = [(1, "common " * 1_200_000 + "zorkig " * 6), (2, "common " * 1000), (3, "zorkig"), (4, "common")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = toxicity.count_expressions(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    found = {r["doc_id"]: r["evidence"] for r in toxicity.with_evidence(docs, toxicity.expression_evidence(counts)).collect()}
    assert found[3] > 1 > abs(found[4]) and len(found) == 4


def test_toxicity_scores_do_not_depend_on_how_tables_are_sent(spark, docs, monkeypatch):
    """Labels and models that are too large for one broadcast give the same scores."""
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    rows = lambda: sorted((r["doc_id"], round(r["score"], 9)) for r in toxicity.toxicity_scores(docs, labels).collect())
    expected = rows()
    assert len({score for _, score in expected}) > 10
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 0)
    monkeypatch.setattr(toxicity, "MODEL_EXPRESSIONS", 600)
    assert rows() == expected


def test_toxicity_models_are_not_joined_with_words(spark, docs):
    """A row per word and expression would take several times the room of the texts."""
    ratios = toxicity.expression_evidence(toxicity.count_expressions(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")))
    with redirect_stdout(StringIO()) as plan:
        toxicity.with_evidence(docs, ratios).explain()
    assert "MapInArrow" in plan.getvalue() and "Join" not in plan.getvalue()


def test_near_duplicates_link_like_all_pairs(docs, no_docs):
    def shingles(text):
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in pairs(docs)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similarity_join.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, b), (None, c), (None, c), (3, None), (3, None)]
    kept = similarity_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, None), (3, None)], key=str)


def test_rows_without_near_duplicates_are_not_shuffled(spark):
    """Rows that surely stay come in the order they were written in, not in that of a shuffle's partitions."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(60)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = similarity_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert list(map(tuple, kept)) == rows
