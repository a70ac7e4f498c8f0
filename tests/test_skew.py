"""A key holding a third of all rows: duplicate counts stay exact and the join is split."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from qualitas.operators.duplicates import duplicate_keys

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "32",
}


def test_hot_key_is_counted_exactly_and_split_across_tasks(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        n = 600_000
        df = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
            (F.col("id") * 2).alias("payload"),
        )
        out = duplicate_keys(df, "k")
        out._jdf.queryExecution().toRdd().count()
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            out.explain()
        assert "skew=true" in plan.getvalue()
        row = out.agg(
            F.count(F.when(F.col("result") == "duplicate", 1)).alias("dups"), F.max("num").alias("top")
        ).first()
        assert (row.dups, row.top) == (n // 3 + 1, n // 3 + 1)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
