"""The whole pipeline on small tables: kept columns, clashing names and no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qualitas.llm import mixing, surrogates


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    clashing = docs.withColumns({"slot": F.lit(1), "n_entities": F.lit("a")})
    clashing.write.parquet(f"{path}/documents.parquet")
    tests = spark.createDataFrame([(1, docs.filter("length(text) > 300").first().text)], "item_id long, text string")
    tests.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_keeps_columns_and_shards_every_row_once(spark, folder):
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert set(after.columns) == set(before.columns)
    rows = after.collect()
    assert 10 < len({r.doc_id for r in rows}) < before.count()
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    test_text = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    assert test_text not in {r.text for r in rows}


def test_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_surrogates_replace_a_column_of_their_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = surrogates.with_surrogates(docs, "key")
    assert changed.schema["n_entities"].dataType.typeName() == "long" and changed.count() == docs.count()


def test_sources_come_within_half_a_document_of_their_target(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    plan = mixing.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id")
    sources = plan.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("longest"))
    assert [tuple(r) for r in sources.collect() if abs(r.taken - r.target) > r.longest / 2] == []
