"""Reconciling the trade feed with its warehouse copy (``trade_mirror``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import normalize_date_key
from qualitas.operators.changes import table_changes, with_changes
from qualitas.operators.compare import dataset_compare, reconcile_by_period
from qualitas.session import scratch_path
from qualitas.sources.warehouse import TRADE_FLOW, TRADE_MIRROR, load_table

COMPARE_DAY = "20240310"
COMPARED = ("trade_id", "amount", "status")


def _flow_day(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    feed = load_table(spark, base_dir, TRADE_FLOW)
    return feed.where(normalize_date_key(F.col("dt")) == day).select(*COMPARED)


def _mirror_day(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return load_table(spark, base_dir, TRADE_MIRROR).where(F.col("dt") == day).select(*COMPARED)


def trade_copy_compare_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (trade_id, amount, status) rows of one day: in both tables or one only."""
    return dataset_compare(
        _flow_day(spark, base_dir, COMPARE_DAY), _mirror_day(spark, base_dir, COMPARE_DAY), ("flow", "mirror")
    )


def trade_copy_compare_day_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`trade_copy_compare_day`, but rows holding a NULL never match."""
    return dataset_compare(
        _flow_day(spark, base_dir, COMPARE_DAY),
        _mirror_day(spark, base_dir, COMPARE_DAY),
        ("flow", "mirror"),
        null_safe=False,
    )


def trade_copy_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: distinct rows in both tables, only in the feed and only in the copy."""
    flow = load_table(spark, base_dir, TRADE_FLOW).select(
        normalize_date_key(F.col("dt")).alias("period"), *COMPARED
    )
    mirror = load_table(spark, base_dir, TRADE_MIRROR).select(
        normalize_date_key(F.col("dt")).alias("period"), *COMPARED
    )
    return reconcile_by_period(flow, mirror, "period", COMPARED, ("flow", "mirror"))


def latest_trades(feed: DataFrame) -> DataFrame:
    """One row per trade as the copy should hold it: its latest load, NaN amounts as NULL, plain day keys."""
    amount = F.when(~F.isnan("amount"), F.col("amount")).alias("amount")
    row = F.struct("merchant_id", amount, "status", normalize_date_key(F.col("dt")).alias("dt"))
    return feed.groupBy("trade_id").agg(F.max_by(row, "load_time").alias("row")).select("trade_id", "row.*")


def repair_trade_copy(feed: DataFrame, copy: DataFrame, changes_path: str, repaired_path: str) -> DataFrame:
    """Write the changes that the copy needs and the repaired copy to new tables; returns the changes.

    Changed rows get the time of the repair as their ``etl_time``.
    """
    spark = feed.sparkSession
    changes = table_changes(latest_trades(feed), copy, "trade_id", ["merchant_id", "amount", "status", "dt"])
    changes.write.parquet(changes_path)
    changes = spark.read.schema(changes.schema).parquet(changes_path)
    with_changes(copy, changes, "trade_id", {"etl_time": F.localtimestamp()}).write.parquet(repaired_path)
    return changes


def trade_copy_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`repair_trade_copy` into new tables of the session's shared folder."""
    folder = scratch_path(spark, "trade-copy")
    feed, copy = load_table(spark, base_dir, TRADE_FLOW), load_table(spark, base_dir, TRADE_MIRROR)
    return repair_trade_copy(feed, copy, f"{folder}/changes", f"{folder}/repaired")
