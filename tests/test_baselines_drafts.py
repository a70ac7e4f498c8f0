"""Days judged by stored summaries, repaired copies, and rule items drafted from data."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

from pyspark.sql import functions as F

from qualitas.functions.dates import parse_key, shift_key
from qualitas.jobs import reconciliation, trade_checks
from qualitas.operators.baselines import day_summaries, outliers_by_baseline, past_baselines, store_summaries, stored_summaries
from qualitas.plans.drafts import draft_items
from qualitas.plans.runner import recorded_items
from qualitas.sources.catalog import RuleCatalog, validate_rule_catalog
from qualitas.sources.warehouse import TRADE_FLOW, TRADE_MIRROR, load_table


def _numbers(values):
    return sorted(v for v in values if v is not None and not math.isnan(v))


def test_each_day_is_judged_by_the_thirty_days_before_it(spark, sf001):
    days = defaultdict(list)
    for row in load_table(spark, sf001, TRADE_FLOW).select("dt", "amount").collect():
        days[parse_key(row.dt)[0]].append(row.amount)
    judged = {r.period: r for r in trade_checks.trade_amounts_against_past_days(spark, sf001).collect()}
    assert set(judged) == set(days)
    for day, amounts in days.items():
        row = judged[day]
        past = _numbers(v for back in range(1, 31) for v in days.get(shift_key(day, -back), []))
        assert (row.total, row.baseline) == (len(amounts), len(past))
        if not past:
            assert (row.q1, row.q3, row.failed, row.unknown, row.qt_summary) == (None, None, 0, len(amounts), "pass")
            continue
        for p, value in ((0.25, row.q1), (0.75, row.q3)):
            assert any(abs(i + 1 - p * len(past)) <= 0.05 * len(past) for i, v in enumerate(past) if v == value)
        reach = 1.5 * (row.q3 - row.q1)
        failed = sum(v < row.q1 - reach or v > row.q3 + reach for v in _numbers(amounts))
        assert (row.failed, row.unknown) == (failed, amounts.count(None))
        assert row.qt_summary == ("pass" if 10 * failed <= len(amounts) else "fail")


def test_new_and_reloaded_days_replace_only_their_own_summary(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = lambda *values: spark.createDataFrame(values, "period string, amount double")
    store_summaries(day_summaries(rows(("20240301", 1.0), ("20240301", float("nan")), ("20240302", None)), "amount"), path)
    store_summaries(day_summaries(rows(("20240303", 5.0)), "amount"), path)
    store_summaries(day_summaries(rows(("20240301", 7.0), ("20240301", 7.0)), "amount"), path)
    baselines = past_baselines(stored_summaries(spark, path), 2)
    assert {r.period: (r.baseline, r.q1, r.q3) for r in baselines.collect()} == {
        "20240302": (2, 7.0, 7.0), "20240303": (2, 7.0, 7.0), "20240304": (1, 5.0, 5.0), "20240305": (1, 5.0, 5.0)}
    judged = outliers_by_baseline(rows(("20240304", 5.0), ("20240304", 6.0), ("20240304", None), ("20240304", float("nan"))), "amount", baselines)
    assert [tuple(r)[1:] for r in judged.collect()] == [(4, 1, 5.0, 5.0, 1, 1, "fail")]


def test_summaries_of_an_empty_table(spark, tmp_path):
    path, empty = str(tmp_path / "summaries"), spark.createDataFrame([], "period string, amount double")
    store_summaries(day_summaries(empty, "amount"), path)
    assert outliers_by_baseline(empty, "amount", past_baselines(stored_summaries(spark, path))).collect() == []


def test_a_repaired_copy_needs_no_more_changes_and_keeps_the_other_rows(spark, odd_dir, tmp_path):
    feed, copy = load_table(spark, odd_dir, TRADE_FLOW), load_table(spark, odd_dir, TRADE_MIRROR)
    changes = reconciliation.repair_trade_copy(feed, copy, str(tmp_path / "changes"), str(tmp_path / "repaired"))
    repaired = spark.read.parquet(str(tmp_path / "repaired"))
    assert repaired.schema == copy.schema and changes.count() > 0
    again = reconciliation.repair_trade_copy(feed.union(feed), repaired, str(tmp_path / "again"), str(tmp_path / "same"))
    assert again.count() == 0
    untouched = copy.join(changes, "trade_id", "left_anti")
    assert untouched.exceptAll(repaired).count() == 0
    assert repaired.count() == feed.select("trade_id").distinct().count()


def test_drafts_of_odd_tables(spark):
    odd = spark.createDataFrame([(1, None, float("inf")), (None, None, float("nan")), (None, None, None)], "id long, gone string, x double")
    empty = odd.limit(0)
    assert draft_items({"odd": odd, "empty": empty, "named": odd.select(F.lit(1).alias("two words"))}).collect() == []
    when = spark.createDataFrame([(datetime.date(2024, 3, 1),)], "day date")
    assert [tuple(r)[:3] for r in draft_items({"days": when}).collect()] == [("days", "nullCheck", "day")]
