"""Jobs over the overview records of past runs, and the current state of the merchant master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitas.session import scratch_path
from qualitas.sources.catalog import rule_decode
from qualitas.sources.warehouse import MERCHANT_PROFILE, TRADE_FLOW, load_table

CHECK = ("qt_rule", "qt_category", "qt_method", "qt_scene", "qt_content", "qt_object")


def check_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each check's verdict per run, the one before it, and since when it has been failing.

    Copies of a record change nothing, and one failed record fails the check for its run.
    Versions that aren't 13 digits are left out.
    """
    runs = load_table(spark, base_dir, "run_overviews").filter(F.col("qt_version").rlike(r"\A[0-9]{13}\z"))
    verdicts = runs.groupBy(*CHECK, "qt_version").agg(F.when(F.every(F.col("qt_summary") == "pass"), "pass").otherwise("fail").alias("qt_summary"))
    order = Window.partitionBy(*CHECK).orderBy("qt_version")
    passed = F.max(F.when(F.col("qt_summary") == "pass", F.col("qt_version"))).over(order)
    verdicts = verdicts.withColumns({"prev_summary": F.lag("qt_summary").over(order), "passed": passed})
    # All failures after one pass and before the next are one series.
    series = Window.partitionBy(*CHECK, "passed")
    first = F.min(F.when(F.col("qt_summary") == "fail", F.col("qt_version"))).over(series)
    return verdicts.withColumn("failing_since", F.when(F.col("qt_summary") == "fail", first)).drop("passed")


def unfinished_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule items without an overview record in a run of their rule, so that they can be run again."""
    overviews = load_table(spark, base_dir, "run_overviews")
    rules = load_table(spark, base_dir, "rule_sets").select("rule_id", "rule_name")
    items = rule_decode(load_table(spark, base_dir, "rule_entries")).select(
        "rule_item_id", "rule_id", "qt_method", "scene"
    ).where("qt_method is not null and scene is not null").join(rules, "rule_id")
    runs = overviews.select(F.col("qt_rule").alias("rule_name"), "qt_version").distinct()
    run_id = F.md5(F.concat_ws("-", "rule_name", F.col("rule_item_id").cast("string"), "qt_method", "scene", "qt_version"))
    due = items.join(runs, "rule_name").select("rule_item_id", "qt_version", F.col("rule_name").alias("qt_rule"), run_id.alias("qt_hc"))
    return due.join(overviews.select("qt_hc").distinct(), "qt_hc", "left_anti").select("rule_item_id", "qt_version", "qt_rule", "qt_hc")


def current_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest registration of every merchant, whole as it was stored."""
    master = load_table(spark, base_dir, MERCHANT_PROFILE)
    latest = master.groupBy("merchant_id").agg(F.max_by(F.struct("*"), "updated_time").alias("row"))
    return latest.select("row.*")


def split_trade_feed(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write publishable feed rows, one per trade, apart from rejected ones with their reasons.

    Returns every row's trade, load time, whether it was accepted, and the reasons against it.
    """
    feed = load_table(spark, base_dir, TRADE_FLOW)
    in_range = lambda name: F.coalesce(F.col(name).between(0, 50000) & ~F.isnan(name), F.lit(False))
    # Rows equal in trade and load time are copies, so any one of them may stay.
    newest = Window.partitionBy("trade_id").orderBy(F.col("load_time").desc())
    reasons = F.array_compact(F.array(
        F.when(~(in_range("amount") & in_range("fee")), "out_of_range"),
        F.when(F.col("account_no").isNull(), "null_value"),
        F.when(F.row_number().over(newest) > 1, "duplicate"),
    ))
    judged = feed.withColumn("reasons", reasons)
    judged.withColumn("accepted", F.size("reasons") == 0).write.parquet(quarantine_path + "-staged")
    judged = spark.read.parquet(quarantine_path + "-staged")
    judged.filter("accepted").drop("accepted", "reasons").write.parquet(clean_path)
    judged.filter("not accepted").drop("accepted").write.parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reasons", F.array().cast("array<string>"))
    rejected = spark.read.parquet(quarantine_path)
    both = clean.withColumn("accepted", F.lit(True)).unionByName(rejected.withColumn("accepted", F.lit(False)))
    return both.select("trade_id", "load_time", "accepted", "reasons")


def trade_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`split_trade_feed` into new tables of the session's shared folder."""
    folder = scratch_path(spark, "trade-feed")
    return split_trade_feed(spark, base_dir, f"{folder}/clean", f"{folder}/quarantine")
