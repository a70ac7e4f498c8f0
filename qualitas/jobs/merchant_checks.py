"""Quality jobs over the per-merchant daily settlement report (``merchant_daily``).

The report is small per day but arrives with resent copies, corrections, NULL or
negative gmv and one-day shocks, which is what the period-over-period fluctuation
check is for: it compares the distribution of one day's values with the day before,
pairing values by rank rather than by merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import calendar_spine, make_window, shift_date_key
from qualitas.operators.duplicates import duplicate_keys
from qualitas.operators.history import with_earlier_median
from qualitas.operators.outliers import quartiles
from qualitas.operators.range import range_constant, range_expression, range_fluctuation
from qualitas.operators.ranking import rank_align
from qualitas.plans.assessment import assessment_by, verdict
from qualitas.sources.warehouse import MERCHANT_DAILY, load_table

GMV_SWING = ("y>=x*0.5", "y<=x*1.5")
FLUCTUATION_DAY, FLUCTUATION_PRIOR_DAY = "20240315", "20240314"
SPAN = ("20240301", "20240430")


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, MERCHANT_DAILY)


def _gmv_on(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return _daily(spark, base_dir).where(F.col("dt") == day).select("gmv")


def merchant_gmv_fluctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """gmv on 2024-03-15 against the same-ranked gmv a day earlier, within 0.5x to 1.5x."""
    current = _gmv_on(spark, base_dir, FLUCTUATION_DAY)
    prior = _gmv_on(spark, base_dir, FLUCTUATION_PRIOR_DAY)
    return range_fluctuation(current, prior, "gmv", *GMV_SWING)


def merchant_gmv_rank_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rank pairs behind the fluctuation check: rn, gmv (current) and x (prior)."""
    current = _gmv_on(spark, base_dir, FLUCTUATION_DAY)
    prior = _gmv_on(spark, base_dir, FLUCTUATION_PRIOR_DAY)
    return rank_align(current, prior, "gmv", "x").select("rn", "gmv", "x")


def merchant_gmv_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of reported gmv (rank error 0.05)."""
    return quartiles(_daily(spark, base_dir), "gmv", relative_error=0.05)


def merchant_gmv_refund_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """gmv and refunds in [0, 10000000], reading a missing figure as zero."""
    df = _daily(spark, base_dir).select("merchant_id", "gmv", "refund_amt")
    return range_constant(df, ["gmv", "refund_amt"], 0.0, 10_000_000.0, null_as=0.0)


def merchant_daily_duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag reports whose (merchant_id, dt) pair was reported more than once."""
    df = _daily(spark, base_dir).select("merchant_id", "dt", "gmv", "report_time")
    return duplicate_keys(df, "merchant_id, dt")


def merchant_gmv_fluctuation_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-over-day gmv fluctuation check for every day of the span, one verdict per day.

    All days are ranked in one job: ranks restart per day, and each day's rows are
    paired with the previous calendar day's rows moved forward by one day.
    """
    window = make_window(*SPAN)
    first = window.shifted(1).start
    daily = _daily(spark, base_dir).select("dt", "gmv")
    current = daily.where(F.col("dt").between(first, window.end)).select(
        F.col("dt").alias("period"), "gmv"
    )
    prior = daily.where(F.col("dt").between(window.start, window.shifted(-1).end)).select(
        shift_date_key(F.col("dt"), 1).alias("period"), "gmv"
    ).where(F.col("period").isNotNull())
    checked = range_fluctuation(current, prior, "gmv", *GMV_SWING, group_cols=["period"])
    per_day = assessment_by(checked, ["period"])
    days = calendar_spine(spark, make_window(first, window.end))
    joined = days.join(per_day, "period", "left")
    total, failed = F.coalesce("total", F.lit(0)), F.coalesce("failed", F.lit(0))
    return joined.select(
        "period",
        total.cast("long").alias("total"),
        failed.cast("long").alias("failed"),
        F.coalesce("unknown", F.lit(0)).cast("long").alias("unknown"),
        verdict(total, failed).alias("qt_summary"),
    )


def merchant_master_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag merchants registered more than once in the master extract (same merchant_id)."""
    master = load_table(spark, base_dir, "merchant_profile").select(
        "merchant_id", "merchant_name", "merchant_status", "updated_time"
    )
    return duplicate_keys(master, "merchant_id")


def merchant_gmv_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's daily gmv against the median of its own earlier days, within 0.5x to 1.5x.

    Only the latest report of a merchant and day counts.
    """
    reports = _daily(spark, base_dir).groupBy("merchant_id", "dt").agg(F.max_by(F.struct("gmv"), "report_time")["gmv"].alias("gmv"))
    usual = with_earlier_median(reports, "merchant_id", "dt", "gmv", "usual_gmv")
    return range_expression(usual, "gmv", "usual_gmv", *GMV_SWING).drop("basis")
