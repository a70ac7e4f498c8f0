"""Judging a day's values by the days before it, from one stored summary per day.

A summary is a mergeable quantile sketch of a few kilobytes. A day's baseline is the merged
sketches of the days before it, so old rows are never read again, and a day that is loaded anew
replaces only its own summary. Days are valid ``yyyyMMdd`` keys in a column ``period``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.operators.common import labelled
from qualitas.operators.outliers import beside_fences
from qualitas.plans.assessment import assessment_columns, verdict

#: Size of a sketch; its rank error is below 1% of the values, far within the promised 5%.
SKETCH_SIZE = 400
SUMMARY_SCHEMA = "summary binary, period string"


def day_summaries(df: DataFrame, column: str) -> DataFrame:
    """One ``summary`` of ``column`` per ``period``; NULL and NaN aren't summarized."""
    value = F.col(quote(column)).try_cast("double")
    sketch = F.kll_sketch_agg_double(F.when(~F.isnan(value), value), F.lit(SKETCH_SIZE))
    return df.groupBy("period").agg(sketch.alias("summary")).select("summary", "period")


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to the table at ``path``, replacing those of the same days."""
    summaries.write.partitionBy("period").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def past_baselines(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per ``period`` the values of the ``days`` calendar days before it: ``baseline`` (how many), ``q1`` and ``q3``.

    Periods without such values are absent. Periods after the last summary are there too, so
    that a new day can be judged before it is summarized.
    """
    known = summaries.where(F.kll_sketch_get_n_double("summary") > 0)
    ahead = known.select("summary", F.to_date("period", "yyyyMMdd").alias("day"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    period = F.date_format(F.date_add("day", F.col("ahead")), "yyyyMMdd")
    merged = ahead.groupBy(period.alias("period")).agg(F.kll_merge_agg_double("summary").alias("summary"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("summary", F.lit(p))
    return merged.select("period", F.kll_sketch_get_n_double("summary").alias("baseline"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))


def outliers_by_baseline(df: DataFrame, column: str, baselines: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """One row per ``period`` of ``df``: its baseline and the verdict of the outlier check against it.

    Values beyond 1.5 interquartile ranges outside the baseline's quartiles fail. NULL values are
    unknown, and so is every row of a day without a baseline.
    """
    rows = df.select("period", F.col(quote(column)).alias("value")).join(baselines, "period", "left")
    reach = multiplier * (F.col("q3") - F.col("q1"))
    result = F.when(F.col("q1").isNotNull(), beside_fences("value", F.col("q1") - reach, F.col("q3") + reach))
    counts = labelled(rows, result).groupBy("period", "baseline", "q1", "q3").agg(*assessment_columns())
    return counts.select(
        "period", "total", F.coalesce("baseline", F.lit(0)).cast("long").alias("baseline"), "q1", "q3", "failed", "unknown",
        verdict(F.col("total"), F.col("failed")).alias("qt_summary"),
    )
