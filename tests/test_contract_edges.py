"""Catalog texts, placeholders and small inputs at the edges of what is accepted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qualitas.functions.dates import key_granularity
from qualitas.functions.formulas import is_formula_text, is_number_text
from qualitas.jobs import run_history
from qualitas.operators.nulls import null_profile
from qualitas.sources.catalog import is_json_object


def judged(spark, test, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in rows.select("i", test(F.col("t")).alias("ok")).orderBy("i").select("ok").collect()]


def test_only_one_whole_json_object_counts(spark):
    good = ['{"a": "1"}', ' {"a": {"b": 2}} ', "{}"]
    bad = ['{"a": 1} xyz', "{'a': 1}", '{"a": "x\ny"}', '{"a": 1}, {"a": 2}', "[1]", "1", "", '{"a"', None]
    assert judged(spark, is_json_object, good + bad) == [True] * len(good) + [False] * len(bad)


def test_formulas(spark):
    good = ["x", "y>=x*0.8", "y <= abs((x-1)*2)", ".5*x", "greatest(x, 3) + 1"]
    bad = ["1", "x*(drop table x now)", "x x", "y>x", "x*", "", None]
    assert judged(spark, is_formula_text, good + bad) == [True] * len(good) + [False] * len(bad)


def test_numbers(spark):
    assert judged(spark, is_number_text, ["1", "-2.5", ".5", "1e3", "NaN", "1d", "1\n", ""]) == [True] * 4 + [False] * 4


def test_keys_with_a_newline_are_no_keys(spark):
    assert judged(spark, lambda c: key_granularity(c).isNotNull(), ["20240305", "2024030500", "20240305\n", "2024030500\n"]) == [True, True, False, False]


def test_profile_of_a_column_named_total(spark):
    rows = null_profile(spark.createDataFrame([(1, None), (2, 3)], "total int, nulls int")).orderBy("column_name").collect()
    assert [(r["column_name"], r["total"], r["nulls"]) for r in rows] == [("nulls", 2, 1), ("total", 2, 0)]


def test_feed_is_split_into_publishable_and_rejected_rows(spark, sf001):
    split = run_history.trade_feed_quarantine(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/trade_flow.parquet")
    newest = split.where(~F.array_contains("reasons", "duplicate"))
    assert split.count() == feed.count()
    assert newest.count() == newest.select("trade_id").distinct().count() == feed.select("trade_id").distinct().count()
    assert split.where(F.col("accepted") != (F.size("reasons") == 0)).count() == 0


def test_failing_since_starts_with_the_series(spark, sf001):
    history = run_history.check_history(spark, sf001)
    starts = history.where("failing_since = qt_version")
    assert starts.where("prev_summary = 'fail'").count() == 0 < starts.count()
    assert history.where("(qt_summary = 'pass') != (failing_since is null)").count() == 0


def test_current_merchants_are_stable(spark, sf001, tmp_path):
    current = run_history.current_merchants(spark, sf001)
    current.write.parquet(f"{tmp_path}/merchant_profile.parquet")
    again = run_history.current_merchants(spark, str(tmp_path))
    assert current.count() == current.select("merchant_id").distinct().count()
    assert again.exceptAll(current).count() == current.exceptAll(again).count() == 0
