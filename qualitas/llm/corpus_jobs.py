"""The text operators with production settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.llm import decontamination, mixing, periodic_runs, quality, repeats, resampling, secret_scan, sharding, similarity_join, surrogates, token_reuse, toxicity, url_filter
from qualitas.llm.text import whole_text
from qualitas.session import scratch_path, shared_dir
from qualitas.sources.warehouse import load_table


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, through a new ledger in the session's shared folder."""
    ledger = scratch_path(spark, "secret-ledger")
    return secret_scan.secret_report(secret_scan.find_secrets(load_table(spark, base_dir, "documents"), ledger))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    shared_dir(spark)
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    measured = quality.with_measures(docs, whole_text()).select("doc_id", *quality.MEASURES).checkpoint()
    judged = quality.judged(measured, quality.fit_votes(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mixing.mix_plan(load_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as 16 shuffled shards and list where each one went."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, scratch_path(spark, "shards"))
    doc_id, text = F.col("document.doc_id"), F.col("document.text")
    return written.select(
        doc_id, (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(doc_id, 17).alias("grown_shard"),
    )


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url, with host reputations learnt from the table of labels."""
    return url_filter.judge_urls(load_table(spark, base_dir, "pages"), load_table(spark, base_dir, "labels"))


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.with_surrogates(load_table(spark, base_dir, "documents"), key).select("doc_id", "text", "n_entities")


def document_test_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    docs, tests = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark")
    found = decontamination.find_test_texts(docs, tests, keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return similarity_join.near_duplicates(load_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the table of labels."""
    docs, labels = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels")
    return toxicity.toxicity_scores(docs, labels)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat in the corpus."""
    cut = repeats.without_repeats(load_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of all documents drawn for looking like the benchmark, with everyone's weight."""
    docs, target = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark")
    drawn = resampling.resampled(docs, target, keep=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs, keep=["doc_id"])
    ordered = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    longest = F.array_max(ordered)["run"]
    return found.select("document.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; by default with the lower-casing vocabulary in ``TOKENIZER_DIR``."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = token_reuse.encode(load_table(spark, base_dir, "documents"), vocabulary_file, keep=["doc_id"], with_text=True)
    return encoded.select(
        "document.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
