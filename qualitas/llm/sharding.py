"""Sharding by a two-pass external shuffle.

Pass one scatters rows over buckets small enough for a task's memory. Pass two shuffles each
bucket by Fisher-Yates and writes it. A row's shard depends on its ``doc_id`` and the number of
shards alone: it is the shard whose hash with the id is highest. One more shard therefore takes
rows only into itself. Within a shard a second hash picks the bucket.

Rows with NULL text or id are placed like any other. Equal rows stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.text import packed

BUCKET_BYTES = 16 << 20
#: Parts of a shard that are measured before buckets are formed.
CELLS = 1 << 12


def shard_of(doc_id: Column, shards: int, seed: int = 7) -> Column:
    """Highest-hash shard of an id, 0 to ``shards`` - 1."""
    return F.greatest(*[F.struct(F.xxhash64(F.lit(seed), F.lit(s), doc_id).alias("h"), F.lit(s).alias("s")) for s in range(shards)])["s"]


def _text_bytes(name: str) -> Column:
    return F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)).cast("long") + 1


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Columns ``document`` (the row), ``shard`` and ``slot``, its gapless place in the shard from 0.

    A second hash deals each shard's rows over ``CELLS`` cells, and neighbouring cells form a bucket of about
    ``bucket_bytes``. One pass measures the cells, another moves the rows.
    """
    spread = F.xxhash64(F.lit(seed + 1), F.col("document.doc_id"), F.col("document.text"))
    placed = packed(docs).withColumns({"shard": shard_of(F.col("document.doc_id"), shards, seed), "cell": F.pmod(spread, F.lit(CELLS)), "order": spread})
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"), F.sum(_text_bytes("document.text")).alias("bytes"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("rows", "bytes")}
    cells = cells.select("shard", "cell", before["rows"].alias("offset"), F.floor(before["bytes"] / bucket_bytes).alias("bucket"))
    buckets = cells.withColumn("offset", F.min("offset").over(Window.partitionBy("shard", "bucket")))

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        # Rows first take a fixed order, so that a repeated task shuffles them alike.
        ordered = pa.compute.sort_indices(bucket, sort_keys=[("order", "ascending")])
        shard, number, offset = (bucket[k][0].as_py() for k in ("shard", "bucket", "offset"))
        order = np.random.default_rng([seed, shard, number]).permutation(bucket.num_rows)
        out = bucket.select(["document", "shard"]).take(ordered.take(pa.array(order)))
        return out.append_column("slot", pa.array(np.arange(offset, offset + len(order)), pa.int64()))

    schema = placed.select("document", "shard").withColumn("slot", F.lit(0).cast("long")).schema
    return placed.join(F.broadcast(buckets), ["shard", "cell"]).groupBy("shard", "bucket").applyInArrow(fisher_yates, schema)


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the shuffled shards below ``path``, one folder per shard, and return what was written."""
    shuffled = shuffled_shards(docs, shards, seed, bucket_bytes)
    shuffled.write.partitionBy("shard").parquet(path)
    # With its schema, because no rows leave no files.
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)
