"""Streaming checks: two waves of files, a stop and a restart, compared with batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from qualitas import streaming
from qualitas.functions.dates import make_window
from qualitas.session import scratch_path

NAN = float("nan")
SCHEMA = ("trade_id long, amount double, fee double, account_no string, status string, dt string, "
          "hr string, load_time string")


def waves(spark):
    first = [
        (1, 10.0, 0.1, "a", "SUCCESS", "20240301", "2024030100", "2024-03-01 00:10:00"),
        (1, 10.0, 0.1, "a", "SUCCESS", "20240301", "2024030100", "2024-03-01 00:10:00"),
        (2, None, 0.1, None, "FAILED", "2024-03-01", "2024030101", "2024-03-01 01:00:00"),
        (3, NAN, 60000.0, "", "SUCCESS", "20240302", "2024030200", "2024-03-02 00:00:00"),
    ]
    second = [
        (1, 10.0, 0.1, "a", "REFUNDED", "20240301", "2024030102", "2024-03-03 00:00:00"),  # late update
        (4, 5.0, 0.0, "b", "SUCCESS", "20240303", "2024030300", "2024-03-03 00:00:00"),
    ]
    return [spark.createDataFrame(rows, SCHEMA).withColumn("load_time", F.col("load_time").cast("timestamp_ntz"))
            for rows in (first, second)]


def run_in_two_waves(spark, start):
    source = scratch_path(spark, "test-landing")
    out, ckpt = scratch_path(spark, "test-out"), scratch_path(spark, "test-ckpt")
    batches = waves(spark)
    for wave in batches:
        wave.write.mode("append").parquet(source)
        start(streaming.trade_stream(spark, source, batches[0].schema, files_per_batch=1), out, ckpt).awaitTermination()
    return out


def test_row_checks_every_row_once(spark):
    out = run_in_two_waves(spark, streaming.start_row_checks)
    rows = sorted((r.trade_id, r.range_result, r.null_result) for r in streaming.read_row_checks(spark, out).collect())
    assert rows == [(1, "in_range", "not_null")] * 3 + [
        (2, "out_of_range", "null_value"), (3, "out_of_range", "not_null"), (4, "in_range", "not_null")]


def test_duplicate_keys_across_restarts(spark):
    out = run_in_two_waves(spark, streaming.start_duplicate_key_counts)
    assert [tuple(r) for r in streaming.read_duplicate_keys(spark, out).collect()] == [(1, 3)]


def test_hour_presence(spark):
    out = run_in_two_waves(spark, streaming.start_hour_presence)
    hours = streaming.read_missing_hours(spark, out, make_window("2024030100", "2024030223"))
    present = sorted(r.period for r in hours.collect() if r.tag == 1)
    assert present == ["2024030100", "2024030101", "2024030102", "2024030200"]
    assert hours.count() == 48


def test_daily_verdicts_update_late_days(spark):
    out = run_in_two_waves(spark, streaming.start_daily_verdicts)
    got = {r.period: (r.total, r.failed, r.qt_summary) for r in streaming.read_daily_verdicts(spark, out).collect()}
    assert got == {"20240301": (4, 1, "fail"), "20240302": (1, 1, "fail"), "20240303": (1, 0, "pass")}


def test_reconciliation_of_two_streams(spark):
    flow_src, mirror_src = scratch_path(spark, "test-flow"), scratch_path(spark, "test-mirror")
    out, ckpt = scratch_path(spark, "test-out"), scratch_path(spark, "test-ckpt")
    batches = waves(spark)
    mirror_rows = batches[0].union(batches[1]).where(F.col("trade_id") != 3).withColumn(
        "dt", F.translate("dt", "-", ""))
    for i, wave in enumerate(batches):
        wave.write.mode("append").parquet(flow_src)
        if i == 1:
            mirror_rows.write.mode("append").parquet(mirror_src)
        else:
            mirror_rows.limit(0).write.mode("append").parquet(mirror_src)
        streaming.start_reconciliation_rows(
            streaming.trade_stream(spark, flow_src, wave.schema),
            streaming.trade_stream(spark, mirror_src, wave.schema), out, ckpt).awaitTermination()
    got = {r.period: tuple(r)[1:4] for r in streaming.read_reconciliation(spark, out).collect()}
    assert got == {"20240301": (3, 0, 0), "20240302": (0, 1, 0), "20240303": (1, 0, 0)}
