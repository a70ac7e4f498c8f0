"""Row-level quality jobs over the raw trade feed (``trade_flow``).

The feed is the largest table: one merchant holds about a tenth of its rows, about 3%
are copies from re-run loads, and amounts hold NULL, NaN, refunds and huge outliers.
Every job reads only the columns it checks, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import day_key_is_valid, normalize_date_key, shift_key
from qualitas.functions.formulas import bound_columns
from qualitas.functions.packing import sample_json
from qualitas.labels import is_failure
from qualitas.operators.baselines import day_summaries, outliers_by_baseline, past_baselines, store_summaries, stored_summaries
from qualitas.operators.common import sized_broadcast
from qualitas.operators.duplicates import duplicate_key_groups, duplicate_keys, duplicate_rows
from qualitas.operators.hotspots import failure_hotspots
from qualitas.operators.nulls import null_check, null_profile
from qualitas.operators.outliers import outlier_iqr
from qualitas.operators.range import range_constant, range_expression, range_fluctuation
from qualitas.operators.ranking import distinct_with_positions
from qualitas.plans.assessment import assessment_by, overall_assessment
from qualitas.session import scratch_path
from qualitas.sources.warehouse import MERCHANT_PROFILE, TRADE_FLOW, load_table

AMOUNT_LIMITS = (0.0, 50000.0)
FEE_FORMULAS = ("y>=x*0.001", "y<=x*0.01")
# A merchant master small enough to ship to every task; larger masters are joined by shuffle.
MERCHANT_BROADCAST_ROWS = 1_000_000


def _feed(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, base_dir, TRADE_FLOW).select(*columns)


def trade_amount_fee_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and fee of every trade must lie in [0, 50000]."""
    feed = _feed(spark, base_dir, "trade_id", "amount", "fee")
    return range_constant(feed, ["amount", "fee"], *AMOUNT_LIMITS)


def trade_fee_within_amount_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fee must lie between 0.1% and 1% of the trade's own amount."""
    df = _feed(spark, base_dir, "trade_id", "fee", "amount")
    return range_expression(df, "fee", "amount", *FEE_FORMULAS)


def trade_fee_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-trade fee bounds themselves: lower = amount*0.001, upper = amount*0.01."""
    return bound_columns(_feed(spark, base_dir, "trade_id", "amount"), "amount", *FEE_FORMULAS)


def trade_fee_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict for the fee check: passes when at most 10% of trades fail it."""
    return overall_assessment(trade_fee_within_amount_bounds(spark, base_dir))


def trade_account_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag trades without a payer account (NULL only; empty text is a value)."""
    return null_check(_feed(spark, base_dir, "trade_id", "account_no"), "account_no")


def trade_account_sample_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account null check as detail-record samples: JSON of each checked row."""
    checked = trade_account_null_check(spark, base_dir)
    return checked.select(sample_json(checked).alias("qt_sample"), F.col("result").alias("qt_result"))


def trade_amount_null_or_nan_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag trades whose amount is NULL or NaN."""
    return null_check(_feed(spark, base_dir, "trade_id", "amount"), "amount", include_nan=True)


def trade_flow_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts and a verdict for every feed column, in one pass over the table."""
    return null_profile(load_table(spark, base_dir, TRADE_FLOW))


def trade_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag amounts beyond 1.5 IQR outside quartiles sketched with rank error 0.05."""
    return outlier_iqr(_feed(spark, base_dir, "trade_id", "amount"), "amount", relative_error=0.05)


def trade_amount_outliers_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag amounts beyond 1.5 IQR outside the exact quartiles."""
    return outlier_iqr(_feed(spark, base_dir, "trade_id", "amount"), "amount", relative_error=0.0)


def trade_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag every copy of a row loaded more than once (all five sample columns equal)."""
    df = _feed(spark, base_dir, "trade_id", "merchant_id", "amount", "status", "load_time")
    return duplicate_rows(df)


def trade_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag every feed row whose trade id appears on more than one row."""
    return duplicate_keys(_feed(spark, base_dir, "trade_id", "status", "load_time"), "trade_id")


def trade_duplicate_id_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each repeated trade id with its row count and number of distinct versions."""
    return duplicate_key_groups(load_table(spark, base_dir, TRADE_FLOW), "trade_id")


def trade_status_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (trade_id, status) rows with the positions their copies hold."""
    return distinct_with_positions(_feed(spark, base_dir, "trade_id", "status"), ["trade_id", "status"])


def trade_range_verdict_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day (dashes and slashes removed), a verdict for the amount/fee range check."""
    checked = range_constant(
        _feed(spark, base_dir, "dt", "amount", "fee"), ["amount", "fee"], *AMOUNT_LIMITS
    ).withColumn("period", normalize_date_key(F.col("dt")))
    return assessment_by(checked, ["period"]).select("period", "total", "failed", "qt_summary")


def trade_merchant_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-check merchant names over trades joined to the master: exposes unknown merchants."""
    trades = _feed(spark, base_dir, "trade_id", "merchant_id")
    names = load_table(spark, base_dir, MERCHANT_PROFILE).select("merchant_id", "merchant_name")
    sample = trades.join(sized_broadcast(names, MERCHANT_BROADCAST_ROWS), "merchant_id", "left")
    return null_check(sample.select("trade_id", "merchant_id", "merchant_name"), "merchant_name")


LATE_LOAD_HOURS = 24.0


def trade_load_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from trade time to load time must lie in [0, 24]; late or unknown loads fail.

    The difference is taken between the two wall-clock timestamps, with no time zone.
    """
    feed = _feed(spark, base_dir, "trade_id", "trade_time", "load_time")
    hours = F.expr("timestampdiff(MICROSECOND, trade_time, load_time)") / F.lit(3.6e9)
    return range_constant(feed.withColumn("lateness_hours", hours), ["lateness_hours"], 0.0, LATE_LOAD_HOURS)


def trade_code_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency and channel spellings that collide once case and outer spaces are ignored.

    Each distinct spelling of each column is checked for duplicate keys on
    ``lower(trim(spelling))``: ``num`` is the number of spellings of that code, and a
    spelling is ``duplicate`` when another spelling means the same code.
    """
    feed = load_table(spark, base_dir, TRADE_FLOW)
    spellings = (
        feed.select(F.lit("currency").alias("column_name"), F.col("currency").alias("spelling"))
        .unionByName(feed.select(F.lit("channel").alias("column_name"), F.col("channel").alias("spelling")))
        .distinct()
    )
    return duplicate_keys(spellings, "column_name, lower(trim(spelling))")


FLUCTUATION_HOUR = "2024030110"
AMOUNT_SWING = ("y>=x*0.8", "y<=x*1.2")


def trade_amount_fluctuation_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts loaded in one hour against the same-ranked amounts of the hour before.

    The earlier hour is the calendar hour before (``2024030110`` becomes ``2024030109``);
    bounds are 0.8x to 1.2x of the earlier value.
    """
    prior_hour = shift_key(FLUCTUATION_HOUR, -1)
    feed = _feed(spark, base_dir, "hr", "amount")
    current = feed.where(F.col("hr") == FLUCTUATION_HOUR).select("amount")
    prior = feed.where(F.col("hr") == prior_hour).select("amount")
    return range_fluctuation(current, prior, "amount", *AMOUNT_SWING)


def trade_amounts_against_past_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load day's amounts against the quartiles of the 30 days before it.

    The days' summaries are stored first. A later run needs to add only the new day's summary and
    read its rows.
    """
    feed = _feed(spark, base_dir, "dt", "amount").select(normalize_date_key(F.col("dt")).alias("period"), "amount")
    feed = feed.where(day_key_is_valid(F.col("period")))
    path = scratch_path(spark, "amount-summaries")
    store_summaries(day_summaries(feed, "amount"), path)
    return outliers_by_baseline(feed, "amount", past_baselines(stored_summaries(spark, path)))


HOTSPOT_DIMENSIONS = ("merchant_id", "currency", "channel", "status", "dt")


def trade_failure_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing rows of five checks by merchant, currency, channel, status and load day."""
    checks = {
        "duplicate_keys": lambda df: duplicate_keys(df, "trade_id").drop("num"),
        "range_constant": lambda df: range_constant(df, ["amount", "fee"], *AMOUNT_LIMITS),
        "range_expression": lambda df: range_expression(df, "fee", "amount", *FEE_FORMULAS),
        "null_check": lambda df: null_check(df, "account_no"),
        "outlier_iqr_exact": lambda df: outlier_iqr(df, "amount", relative_error=0.0),
    }
    feed = _feed(spark, base_dir, "trade_id", "amount", "fee", "account_no", *HOTSPOT_DIMENSIONS)
    feed = feed.withColumn("dt", normalize_date_key(F.col("dt")))
    for name, check in checks.items():
        feed = check(feed).withColumn(name, is_failure(F.col("result"))).drop("result", "basis")
    return failure_hotspots(feed, list(checks), HOTSPOT_DIMENSIONS)
