"""Running a rule for many windows at once, to fill the result store with past verdicts.

A nightly run checks one window. Repeating it for every past day would read the
warehouse once per item and day. Here each item reads the samples of all windows in one pass,
with the window's number as a column, and the checks work within each window: rows of
different windows never count as duplicates, share quartiles or match each other.

Every window is a run of its own, with its own run time, run ids and records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import Window
from qualitas.functions.packing import sample_json
from qualitas.labels import BASIS, RESULT, judgment_basis
from qualitas.plans.assessment import assessment_columns, verdict
from qualitas.plans.records import DETAIL_COLUMNS, OVERVIEW_COLUMNS, RunClock
from qualitas.plans.runner import ITEMS_PER_WRITE, RuleRejected, plan_item_windows, rule_specs
from qualitas.plans.stores import ResultStore
from qualitas.sources.catalog import RuleCatalog
from qualitas.sources.sample import WINDOW


def backfill_rule(
    spark: SparkSession, catalog: RuleCatalog, rule_name: str, store: ResultStore, runs: Sequence[tuple[Window, RunClock]]
) -> DataFrame:
    """Run every item of a rule over each window at its run time, and write all records.

    The rule's stored window isn't used. As in a single run, an item that can't run rejects the
    whole backfill before anything is written, and records of the same runs are replaced. Output:
    ``rule_item_id``, ``qt_hc``, ``start_date``, ``end_date``, ``total``, ``failed``, ``unknown``,
    ``qt_summary`` and ``qt_version``, one row per item and window.
    """
    windows = [w for w, _ in runs]
    if len({w.granularity for w in windows}) != 1:
        raise RuleRejected("a backfill needs windows, all of days or all of hours")
    specs = rule_specs(catalog, rule_name, runs[0][1], windows[0])
    planned = [(s, plan_item_windows(spark, s, windows)) for s in specs]
    # One row per item and window: as many as there will be overview records.
    stamps = spark.createDataFrame(
        [(int(s.rule_item_id), i, s.run_id(clock), s.rule_name, s.qt_category, s.qt_method, s.scene, s.qt_content, s.qt_object,
          clock.version, clock.date, w.start, w.end) for s in specs for i, (w, clock) in enumerate(runs)],
        f"rule_item_id long, {WINDOW} int, qt_hc string, qt_rule string, qt_category string, qt_method string, qt_scene string, "
        "qt_content string, qt_object string, qt_version string, qt_date string, start_date string, end_date string",
    )
    verdicts = []
    for at in range(0, len(planned), ITEMS_PER_WRITE):
        batch = planned[at:at + ITEMS_PER_WRITE]
        run_ids = [s.run_id(clock) for s, _ in batch for _, clock in runs]
        # Rows of one run meet in few tasks, so that it gets few files; large runs are split again. They
        # move before they become records, which are several times as large.
        rows = reduce(DataFrame.unionByName, [
            checked.drop(BASIS).hint("rebalance", WINDOW).select(
                F.lit(int(s.rule_item_id)).cast("long").alias("rule_item_id"), WINDOW,
                sample_json(checked, (WINDOW, RESULT, BASIS)).alias("qt_sample"),
                F.col(RESULT).alias("qt_result"), judgment_basis(F.col(RESULT)).alias("judgment_basis"))
            for s, checked in batch])
        records = rows.join(F.broadcast(stamps), ["rule_item_id", WINDOW]).select(*DETAIL_COLUMNS)
        store.write_details(records, run_ids)
        counts = store.details(run_ids).groupBy("qt_hc").agg(*assessment_columns(F.col("qt_result")))
        mine = stamps.where(F.col("rule_item_id").isin([int(s.rule_item_id) for s, _ in batch]))
        none = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("total", "failed", "unknown")}
        judged = mine.join(counts, "qt_hc", "left").withColumns(none).withColumn(
            "qt_summary", verdict(F.col("total"), F.col("failed"))).checkpoint()
        store.write_overview(judged.select(*OVERVIEW_COLUMNS).coalesce(1), run_ids)
        verdicts.append(judged)
    return reduce(DataFrame.unionByName, verdicts).select(
        "rule_item_id", "qt_hc", "start_date", "end_date", "total", "failed", "unknown", "qt_summary", "qt_version")
