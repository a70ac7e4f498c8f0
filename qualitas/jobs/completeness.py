"""Completeness jobs: which days and hours each warehouse feed has no rows for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import calendar_spine, make_window, normalize_date_key, shift_date_key
from qualitas.labels import MISSING, PRESENT
from qualitas.operators.periods import missing_periods, present_periods
from qualitas.sources.warehouse import MERCHANT_DAILY, TRADE_FLOW, TRADE_MIRROR, load_table

SPAN = ("20240301", "20240430")
FIRST_WEEK_HOURS = ("2024030100", "2024030723")
DAILY_FEEDS = (TRADE_FLOW, TRADE_MIRROR, MERCHANT_DAILY)


def trade_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of March and April 2024, flagged when the feed loaded no rows for it."""
    feed = load_table(spark, base_dir, TRADE_FLOW).select("dt")
    return missing_periods(feed, "dt", make_window(*SPAN))


def trade_missing_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour of 1-7 March 2024, flagged when the feed loaded no rows in it."""
    feed = load_table(spark, base_dir, TRADE_FLOW).select("hr")
    return missing_periods(feed, "hr", make_window(*FIRST_WEEK_HOURS))


def warehouse_feed_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing days of all three daily feeds over the span, in one job (feed, period)."""
    window = make_window(*SPAN)
    spine = calendar_spine(spark, window)
    grid = reduce(
        DataFrame.unionByName, [spine.select(F.lit(name).alias("feed"), "period") for name in DAILY_FEEDS]
    )
    seen = reduce(
        DataFrame.unionByName,
        [
            present_periods(load_table(spark, base_dir, name).select("dt"), "dt", window)
            .select(F.lit(name).alias("feed"), "period")
            for name in DAILY_FEEDS
        ],
    ).withColumn("tag", F.lit(1))
    # At most three feeds times the window's days: bounded by the window.
    joined = grid.join(F.broadcast(seen), ["feed", "period"], "left")
    tag = F.coalesce(F.col("tag"), F.lit(0)).cast("int")
    return joined.select(
        "feed", "period", tag.alias("tag"), F.when(tag == 1, PRESENT).otherwise(MISSING).alias("result")
    )


def date_text_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct date text in the feed and the catalog windows, with its plain key."""
    texts = (
        load_table(spark, base_dir, TRADE_FLOW).select(F.col("dt").alias("raw"))
        .unionByName(load_table(spark, base_dir, "rule_periods").select(F.col("start_date").alias("raw")))
        .unionByName(load_table(spark, base_dir, "rule_periods").select(F.col("end_date").alias("raw")))
    )
    distinct = texts.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", normalize_date_key(F.col("raw")).alias("period"))


def date_key_prior_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct day and hour key of the feed with the key one period earlier."""
    feed = load_table(spark, base_dir, TRADE_FLOW)
    keys = feed.select(F.col("hr").alias("key")).unionByName(
        feed.select(normalize_date_key(F.col("dt")).alias("key"))
    ).where(F.col("key").isNotNull()).distinct()
    return keys.select("key", shift_date_key(F.col("key"), -1).alias("prior"))
