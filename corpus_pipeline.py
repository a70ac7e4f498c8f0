"""From raw documents to shuffled training shards.

``run`` takes the table ``documents`` of a folder through all stages. Each stage is written to the
session's shared folder before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitas.llm import decontamination, mixing, quality, sharding, similarity_join
from qualitas.session import scratch_path
from qualitas.sources.warehouse import load_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each_group(docs)


def drop_test_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.uncontaminated(docs, load_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, some more than once."""
    return mixing.mixed_documents(docs)


def write_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sixteen shuffled shards, with each document's place in them.

    Columns that are already called ``shard`` or ``slot`` give way.
    """
    written = sharding.write_shards(docs.drop("shard", "slot"), scratch_path(spark, "shards"))
    return written.select("document.*", "shard", "slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_texts),
    ("source mix", mix_sources),
    ("shards", write_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base_dir``."""
    docs = load_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "pipeline", name.replace(" ", "-"))
        kept = stage(spark, docs, base_dir)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
