"""Streaming versions of the row, duplicate, completeness, verdict and reconciliation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qualitas.functions.dates import Window as KeyWindow
from qualitas.functions.dates import normalize_date_key
from qualitas.labels import RESULT, is_failure
from qualitas.operators.compare import reconcile_by_period
from qualitas.operators.nulls import null_check
from qualitas.operators.periods import missing_periods
from qualitas.operators.range import range_constant
from qualitas.plans.assessment import verdict

AMOUNT_LIMITS = (0.0, 50000.0)
COMPARED = ("trade_id", "amount", "status")


def trade_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``source`` as a stream; ``files_per_batch`` caps a batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _epoch_writer(out_path: str):
    """foreachBatch function writing each epoch to its own folder, replaced on replay.

    Readers see the epoch as the partition column ``epoch``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/epoch={epoch_id}")

    return write


# -- row checks --------------------------------------------------------------------


def label_trades(stream: DataFrame) -> DataFrame:
    """Range result for amount and fee in [0, 50000] and null result for the account."""
    ranged = range_constant(stream, ["amount", "fee"], *AMOUNT_LIMITS)
    ranged = ranged.withColumnRenamed(RESULT, "range_result").drop("basis")
    nulls = null_check(ranged, "account_no").withColumnRenamed(RESULT, "null_result").drop("basis")
    return nulls.select("trade_id", "amount", "fee", "account_no", "range_result", "null_result")


def start_row_checks(
    stream: DataFrame, detail_path: str, checkpoint: str, available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append labelled rows to a Parquet detail table, batch by batch (stateless)."""
    labelled = label_trades(stream)
    writer = labelled.writeStream.format("parquet").option("path", detail_path).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def read_row_checks(spark: SparkSession, detail_path: str) -> DataFrame:
    """The detail table; the file sink's log makes every input row appear exactly once."""
    return spark.read.parquet(detail_path)


# -- repeated keys -----------------------------------------------------------------


def start_duplicate_key_counts(
    stream: DataFrame, out_path: str, checkpoint: str, key: str = "trade_id",
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep a running row count per key in the state store; emit changed counts per epoch."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("num"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(out_path))
    return _start(writer, checkpoint, available_now, interval)


def read_duplicate_keys(spark: SparkSession, out_path: str, key: str = "trade_id") -> DataFrame:
    """Keys seen on more than one row with their latest count (counts only grow)."""
    latest = spark.read.parquet(out_path).groupBy(key).agg(F.max("num").alias("num"))
    return latest.where(F.col("num") > 1)


# -- hourly completeness -----------------------------------------------------------


def start_hour_presence(
    stream: DataFrame, out_path: str, checkpoint: str, column: str = "hr",
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep a running row count per hour key; each epoch emits the hours it touched.

    Counting rather than de-duplicating lets every task pre-aggregate its rows before
    the shuffle, so an hour holding a third of a batch is not sent to one task.
    """
    hours = stream.select(F.col(column).alias("period")).where(F.col("period").isNotNull())
    counts = hours.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(out_path))
    return _start(writer, checkpoint, available_now, interval)


def read_missing_hours(spark: SparkSession, out_path: str, window: KeyWindow) -> DataFrame:
    """Every hour of the window with tag and present/missing, from the recorded hours."""
    seen = spark.read.parquet(out_path).select("period")
    return missing_periods(seen, "period", window).select("period", "tag", "result")


# -- per-day verdicts --------------------------------------------------------------


def start_daily_verdicts(
    stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Running rows and failures per load day; each epoch emits the days it changed."""
    checked = range_constant(stream.select("dt", "amount", "fee"), ["amount", "fee"], *AMOUNT_LIMITS)
    per_day = checked.groupBy(normalize_date_key(F.col("dt")).alias("period")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_failure(F.col(RESULT)), F.lit(1))).alias("failed"),
    )
    verdicts = per_day.withColumn(
        "qt_summary", verdict(F.col("total"), F.col("failed"), require_rows=False)
    )
    writer = verdicts.writeStream.outputMode("update").foreachBatch(_epoch_writer(out_path))
    return _start(writer, checkpoint, available_now, interval)


def read_daily_verdicts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest emitted verdict of every day."""
    emitted = spark.read.parquet(out_path)
    latest = emitted.groupBy("period").agg(
        F.max_by(F.struct("total", "failed", "qt_summary"), F.col("epoch")).alias("__v")
    )
    return latest.select(
        "period",
        F.col("__v.total").cast("long").alias("total"),
        F.col("__v.failed").cast("long").alias("failed"),
        F.col("__v.qt_summary").alias("qt_summary"),
    )


# -- reconciliation of two streams -------------------------------------------------


def _side_rows(stream: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    return stream.select(
        normalize_date_key(F.col("dt")).alias("period"), *columns, F.lit(side).alias("side")
    )


def start_reconciliation_rows(
    left: DataFrame, right: DataFrame, out_path: str, checkpoint: str,
    names: Sequence[str] = ("flow", "mirror"), columns: Sequence[str] = COMPARED,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep each side's distinct rows per day, with their copy counts, across batches.

    Rows are counted per (day, row, side) rather than de-duplicated, so copies of one row
    are pre-aggregated by every task before the shuffle; each epoch emits the rows it
    touched.
    """
    both = _side_rows(left, names[0], columns).unionByName(_side_rows(right, names[1], columns))
    counts = both.groupBy("period", *columns, "side").agg(F.count(F.lit(1)).alias("copies"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(out_path))
    return _start(writer, checkpoint, available_now, interval)


def read_reconciliation(
    spark: SparkSession, out_path: str, names: Sequence[str] = ("flow", "mirror"),
    columns: Sequence[str] = COMPARED,
) -> DataFrame:
    """Per day: distinct rows on both sides and on one side only, with a verdict."""
    rows = spark.read.parquet(out_path).select("period", *columns, "side")
    left = rows.where(F.col("side") == names[0]).drop("side")
    right = rows.where(F.col("side") == names[1]).drop("side")
    return reconcile_by_period(left, right, "period", list(columns), names)
