"""Running rules: every check item of a rule over the rule's window, with result records.

A run goes in three steps, so that nothing is written unless everything can run:

1. Collect the rule's items (a catalog holds tens to thousands of them, never
   warehouse data) with their decoded parameters, run stamp and window.
2. Plan every item's checked table. Planning resolves each sample query, so a bad
   table or column rejects the run before any record is written.
3. Write the detail records (a batch of items per job), then derive each item's
   verdict from the written records and append one overview record per item. An item counts as done
   only once its overview record exists; a resumed run skips done items and replaces
   the partial detail records of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions.dates import Window, make_window
from qualitas.functions.packing import sample_json
from qualitas.labels import BASIS, RESULT
from qualitas.operators.compare import dataset_compare
from qualitas.operators.duplicates import duplicate_keys, duplicate_rows
from qualitas.operators.nulls import null_check
from qualitas.operators.outliers import RELATIVE_ERROR, outlier_iqr, outlier_iqr_by
from qualitas.operators.periods import missing_periods
from qualitas.operators.range import range_constant, range_expression, range_fluctuation
from qualitas.plans.assessment import assessment_columns, verdict
from qualitas.plans.records import DETAIL_COLUMNS, RunClock, detail_records, overview_records, run_stamp
from qualitas.plans.stores import ResultStore
from qualitas.sources.catalog import RuleCatalog, rule_preflight, rule_window, validated_items
from qualitas.sources.sample import WINDOW, prior_window_sample, sql_sample, uses_window, windowed_sample, windowed_samples


class RuleRejected(ValueError):
    """A rule or item that must not run; raised before any record is written."""


@dataclass(frozen=True)
class ItemSpec:
    """One check item, decoded and stamped, with its rule's window."""

    rule_id: int
    rule_name: str
    rule_item_id: int
    qt_category: str | None
    qt_method: str | None
    scene: str | None
    qt_content: str | None
    qt_object: str | None
    lower_limit: str | None
    upper_limit: str | None
    qt_content2: str | None
    problem: str | None
    qt_hc: str | None
    start_date: str
    end_date: str
    defaulted: bool

    @property
    def window(self) -> Window:
        return make_window(self.start_date, self.end_date)

    def run_id(self, clock: RunClock) -> str:
        """``qt_hc`` of this item in a run at another time; the same hash as :func:`run_stamp`."""
        parts = (self.rule_name, str(self.rule_item_id), self.qt_method, self.scene, clock.version)
        return hashlib.md5("-".join(parts).encode()).hexdigest()

    @property
    def route(self) -> tuple[str | None, str | None, str | None]:
        return (self.qt_category, self.qt_method, self.scene)


_SPEC_FIELDS = [f for f in ItemSpec.__dataclass_fields__]


def item_spec_frame(
    catalog: RuleCatalog,
    clock: RunClock,
    rule_ids: DataFrame,
    validated: DataFrame | None = None,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Decoded, validated and stamped items of the given rules with their windows."""
    validated = validated_items(catalog) if validated is None else validated
    windows = rule_window(catalog) if windows is None else windows
    items = validated.join(rule_ids.select("rule_id").distinct(), "rule_id", "left_semi")
    named = items.join(catalog.rules.select("rule_id", "rule_name"), "rule_id", "left")
    windowed = named.join(windows, "rule_id", "left")
    return run_stamp(windowed, clock).select(*_SPEC_FIELDS)


def item_specs(catalog: RuleCatalog, clock: RunClock, rule_ids: DataFrame) -> list[ItemSpec]:
    """The items of the given rules, collected to the driver (a catalog is metadata)."""
    rows = item_spec_frame(catalog, clock, rule_ids).orderBy("rule_id", "rule_item_id").collect()
    return [ItemSpec(**row.asDict()) for row in rows]


def rule_plan(
    catalog: RuleCatalog, clock: RunClock, rule_ids: DataFrame, windows: DataFrame | None = None
) -> tuple[list, list[ItemSpec]]:
    """Preflight rows of the given rules and their items, fetched in one job."""
    ids = rule_ids.select("rule_id").distinct()
    validated, windows = validated_items(catalog), rule_window(catalog) if windows is None else windows
    checks = rule_preflight(catalog, validated, windows).join(ids, "rule_id", "left_semi")
    specs = item_spec_frame(catalog, clock, ids, validated, windows)
    joined = checks.withColumnRenamed("problem", "rule_problem").join(specs, "rule_id", "left")
    rows = joined.orderBy("rule_id", "rule_item_id").collect()
    checks_out, seen = [], set()
    for row in rows:
        if row["rule_id"] not in seen:
            seen.add(row["rule_id"])
            checks_out.append({"rule_id": row["rule_id"], "runnable": row["runnable"],
                               "problem": row["rule_problem"]})
    spec_list = [
        ItemSpec(**{f: row[f] for f in _SPEC_FIELDS}) for row in rows if row["rule_item_id"] is not None
    ]
    return checks_out, spec_list


def _words(text: str | None) -> list[str]:
    return (text or "").split()


def plan_item(spark: SparkSession, spec: ItemSpec) -> DataFrame:
    """The checked table of one item: its sample labelled by the item's route."""
    if spec.problem is not None:
        raise RuleRejected(f"item {spec.rule_item_id}: {spec.problem}")
    window = spec.window
    sample = windowed_sample(spark, spec.qt_content, window)
    method, scene = spec.qt_method, spec.scene
    if method == "rangeCheck" and scene == "scene1":
        return range_constant(sample, _words(spec.qt_object), float(spec.lower_limit),
                              float(spec.upper_limit))
    if method == "rangeCheck" and scene == "scene2":
        checked, driving = _words(spec.qt_object)
        return range_expression(sample, checked, driving, spec.lower_limit, spec.upper_limit)
    if method == "rangeCheck" and scene == "wave":
        if not uses_window(spec.qt_content):
            raise RuleRejected(f"item {spec.rule_item_id}: no_placeholder")
        prior = prior_window_sample(spark, spec.qt_content, window)
        return range_fluctuation(sample, prior, spec.qt_object.strip(), spec.lower_limit,
                                 spec.upper_limit)
    if method == "nullCheck":
        return null_check(sample, spec.qt_object.strip())
    if method == "outliersCheck":
        return outlier_iqr(sample, spec.qt_object.strip())
    if method == "duplicateDataCheck" and scene == "scene1":
        return duplicate_rows(sample)
    if method == "duplicateDataCheck" and scene == "scene2":
        return duplicate_keys(sample, spec.qt_object)
    if method == "deletionDateCheck":
        if spec.defaulted:
            raise RuleRejected(f"item {spec.rule_item_id}: needs_window")
        return missing_periods(sample, spec.qt_object.strip(), window)
    if method == "compareCheck":
        other = windowed_sample(spark, spec.qt_content2, window)
        return dataset_compare(sample, other, _words(spec.qt_object))
    raise RuleRejected(f"item {spec.rule_item_id}: unknown_route")


def _missing_by_window(spark: SparkSession, spec: ItemSpec, windows: Sequence[Window]) -> DataFrame:
    """The periods of every window. A sample without placeholders is read once for all of them."""
    whole = Window(min(w.start for w in windows), max(w.end for w in windows), windows[0].granularity)
    bounds = spark.createDataFrame([(i, w.start, w.end) for i, w in enumerate(windows)], f"{WINDOW} int, __from string, __to string")
    if uses_window(spec.qt_content):
        samples = windowed_samples(spark, spec.qt_content, windows)
        parts = [missing_periods(samples.where(F.col(WINDOW) == i), spec.qt_object.strip(), w).withColumn(WINDOW, F.lit(i))
                 for i, w in enumerate(windows)]
        return reduce(DataFrame.unionByName, parts)
    periods = missing_periods(sql_sample(spark, spec.qt_content), spec.qt_object.strip(), whole)
    return periods.join(F.broadcast(bounds), F.col("period").between(F.col("__from"), F.col("__to"))).drop("__from", "__to")


def plan_item_windows(
    spark: SparkSession, spec: ItemSpec, windows: Sequence[Window], relative_error: float = 0.0
) -> DataFrame:
    """The checked tables of one item for all windows, told apart by ``__window``.

    Outliers are judged by their window's quartiles, with this rank error.
    """
    method, scene, target = spec.qt_method, spec.scene, (spec.qt_object or "").strip()
    if method == "deletionDateCheck":
        return _missing_by_window(spark, spec, windows)
    sample = windowed_samples(spark, spec.qt_content, windows)
    if method == "rangeCheck" and scene == "scene1":
        return range_constant(sample, target.split(), float(spec.lower_limit), float(spec.upper_limit))
    if method == "rangeCheck" and scene == "scene2":
        return range_expression(sample, *target.split(), spec.lower_limit, spec.upper_limit)
    if method == "rangeCheck":
        prior = windowed_samples(spark, spec.qt_content, [w.shifted(-1) for w in windows])
        return range_fluctuation(sample, prior, target, spec.lower_limit, spec.upper_limit, [WINDOW])
    if method == "nullCheck":
        return null_check(sample, target)
    if method == "outliersCheck":
        return outlier_iqr_by(sample, target, [WINDOW], relative_error)
    if method == "duplicateDataCheck" and scene == "scene1":
        return duplicate_rows(sample)
    if method == "duplicateDataCheck":
        return duplicate_keys(sample, f"{WINDOW}, {target}")
    other = windowed_samples(spark, spec.qt_content2, windows)
    return dataset_compare(sample, other, target.split(), group_cols=[WINDOW])


def item_details(spec: ItemSpec, checked: DataFrame, clock: RunClock) -> DataFrame:
    """The detail records of one planned item."""
    return detail_records(checked, spec.qt_hc, clock, spec.start_date, spec.end_date)


_META_SCHEMA = T.StructType(
    [
        T.StructField("qt_hc", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("qt_category", T.StringType()),
        T.StructField("qt_method", T.StringType()),
        T.StructField("scene", T.StringType()),
        T.StructField("qt_content", T.StringType()),
        T.StructField("qt_object", T.StringType()),
        T.StructField("rule_item_id", T.LongType()),
        T.StructField("rule_id", T.LongType()),
    ]
)


def item_frame(spark: SparkSession, specs: Sequence[ItemSpec]) -> DataFrame:
    rows = [
        (s.qt_hc, s.rule_name, s.qt_category, s.qt_method, s.scene, s.qt_content, s.qt_object,
         int(s.rule_item_id), int(s.rule_id))
        for s in specs
    ]
    return spark.createDataFrame(rows, _META_SCHEMA)


def finished_items(store: ResultStore, hcs: Iterable[str]) -> set[str]:
    """Run ids that already have an overview record (those items are done)."""
    ids = list(hcs)
    if not ids:
        return set()
    rows = store.overview(ids).select("qt_hc").distinct().collect()
    return {r["qt_hc"] for r in rows}


# Items written per job: bounds the size of one plan (and driver memory) for large catalogs.
ITEMS_PER_WRITE = 16
#: Checks of a catalog planned at the same time.
PLANNED_AT_ONCE = 8
# Spark reports a damaged input file as the Java error itself.
RUN_ERRORS = (PySparkException, Py4JJavaError)


def _write_batch(
    spark: SparkSession,
    planned: Sequence[tuple[ItemSpec, DataFrame]],
    store: ResultStore,
    clock: RunClock,
) -> None:
    """Details of several items in one job, then their verdicts and overview records."""
    details = reduce(
        DataFrame.unionByName, [item_details(s, checked, clock) for s, checked in planned]
    )
    _write_records(spark, [s for s, _ in planned], details, store, clock)


def _write_records(
    spark: SparkSession, specs: Sequence[ItemSpec], details: DataFrame, store: ResultStore, clock: RunClock
) -> None:
    hcs = [s.qt_hc for s in specs]
    store.write_details(details, hcs)
    counts = store.details(hcs).groupBy("qt_hc").agg(*assessment_columns(F.col("qt_result")))
    verdicts = counts.select("qt_hc", verdict(F.col("total"), F.col("failed")).alias("qt_summary"))
    store.write_overview(overview_records(item_frame(spark, specs), verdicts, clock), hcs)


def _same_checks(specs: Iterable[ItemSpec]) -> list[list[ItemSpec]]:
    """Items grouped by what they check; those of a group differ in their rules' windows only."""
    groups: dict[tuple, list[ItemSpec]] = {}
    for s in specs:
        check = (s.route, s.qt_content, s.qt_object, s.lower_limit, s.upper_limit, s.qt_content2, s.window.granularity)
        groups.setdefault(check, []).append(s)
    return list(groups.values())


def _windows(specs: Iterable[ItemSpec]) -> list[Window]:
    return list(dict.fromkeys(s.window for s in specs))


def _write_checks(
    spark: SparkSession, planned: Sequence[tuple[list[ItemSpec], DataFrame]], store: ResultStore, clock: RunClock
) -> None:
    """Details, verdicts and overview records of several checks over all their items' windows."""
    number = "__check"
    stamps = spark.createDataFrame(
        [(i, windows.index(s.window), s.qt_hc, s.start_date, s.end_date)
         for i, (specs, _) in enumerate(planned) for windows in [_windows(specs)] for s in specs],
        f"{number} int, {WINDOW} int, qt_hc string, start_date string, end_date string")
    rows = reduce(DataFrame.unionByName, [
        checked.select(F.lit(i).alias(number), WINDOW, sample_json(checked, (WINDOW, RESULT, BASIS)).alias("qt_sample"),
                       F.col(RESULT).alias("qt_result"), F.col(BASIS).alias("judgment_basis"))
        for i, (_, checked) in enumerate(planned)])
    details = rows.join(F.broadcast(stamps), [number, WINDOW]).withColumns(
        {"qt_version": F.lit(clock.version), "qt_date": F.lit(clock.date)}).select(*DETAIL_COLUMNS)
    _write_records(spark, [s for specs, _ in planned for s in specs], details, store, clock)


def run_items(
    spark: SparkSession,
    specs: Sequence[ItemSpec],
    store: ResultStore,
    clock: RunClock,
    resume: bool = False,
    planned: Sequence[tuple[ItemSpec, DataFrame]] | None = None,
) -> DataFrame:
    """Run items and write their records; returns this run's overview records.

    With ``resume`` items that already have an overview record are skipped and the
    rest are rerun, replacing their partial detail records.
    """
    done = finished_items(store, [s.qt_hc for s in specs]) if resume else set()
    if planned is None:
        planned = [(s, plan_item(spark, s)) for s in specs if s.qt_hc not in done]
    for start in range(0, len(planned), ITEMS_PER_WRITE):
        _write_batch(spark, planned[start : start + ITEMS_PER_WRITE], store, clock)
    return written_overview(spark, store, specs)


def written_overview(spark: SparkSession, store: ResultStore, specs: Sequence[ItemSpec]) -> DataFrame:
    """The stored overview records of the given items, with their item and rule ids."""
    ids = item_frame(spark, specs).select("qt_hc", "rule_item_id", "rule_id")
    written = store.overview([s.qt_hc for s in specs])
    return written.join(ids, "qt_hc").select("rule_item_id", *written.columns, "rule_id")


def recorded_items(spark: SparkSession, store: ResultStore, specs: Sequence[ItemSpec]) -> DataFrame:
    """What the store holds for each item: detail records, failed ones, overview records and verdict."""
    hcs = [s.qt_hc for s in specs]
    details = store.details(hcs).groupBy("qt_hc").agg(*assessment_columns(F.col("qt_result")))
    overview = store.overview(hcs).groupBy("qt_hc").agg(F.count("*").alias("overview_rows"), F.max("qt_summary").alias("qt_summary"))
    known = item_frame(spark, specs).select("qt_hc", "rule_item_id").join(details, "qt_hc", "left").join(overview, "qt_hc", "left")
    counts = {"detail_rows": "total", "failed": "failed", "overview_rows": "overview_rows"}
    return known.select(
        "rule_item_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()], "qt_summary")


def _rule_ids(catalog: RuleCatalog, rule_name: str) -> DataFrame:
    return catalog.rules.where(F.col("rule_name") == F.lit(rule_name)).select("rule_id")


def rule_specs(
    catalog: RuleCatalog, rule_name: str, clock: RunClock, window: Window | None = None
) -> list[ItemSpec]:
    """The items of the rule(s) named exactly ``rule_name``, if all of them may run.

    ``window`` takes the place of the stored windows.
    """
    ids = _rule_ids(catalog, rule_name)
    windows = None if window is None else ids.select(
        "rule_id", F.lit(window.start).alias("start_date"), F.lit(window.end).alias("end_date"), F.lit(False).alias("defaulted"))
    checks, specs = rule_plan(catalog, clock, ids, windows)
    if not checks:
        raise RuleRejected(f"no rule is named {rule_name!r}")
    refused = [f"rule {r['rule_id']}: {r['problem']}" for r in checks if not r["runnable"]]
    if refused:
        raise RuleRejected("; ".join(refused))
    return specs


def run_rule(
    spark: SparkSession,
    catalog: RuleCatalog,
    rule_name: str,
    store: ResultStore,
    clock: RunClock | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run every item of the rule(s) named exactly ``rule_name`` and write the records.

    The rule must pass preflight (valid items, usable window, placeholders) and every
    item must plan; otherwise :class:`RuleRejected` is raised before any write.
    """
    clock = clock or RunClock.now()
    specs = rule_specs(catalog, rule_name, clock)
    return run_items(spark, specs, store, clock, resume)


def run_catalog(
    spark: SparkSession,
    catalog: RuleCatalog,
    store: ResultStore,
    clock: RunClock | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run every runnable rule over its own window, as a nightly sweep.

    Items of different rules that make the same check over other windows share one pass over their
    sample. Checks are written in batches of ``ITEMS_PER_WRITE`` per job. Rules that fail
    preflight are reported and skipped; an item whose sample query cannot be planned
    (for example it names a missing column) or fails while running is reported as an
    error, and the other items still run. One row per item run, plus one per skipped rule:
    ``rule_id``, ``rule_item_id``, ``qt_hc``, ``status``, ``problem``, ``qt_summary``.
    """
    clock = clock or RunClock.now()
    checks = rule_preflight(catalog)
    runnable = checks.where(F.col("runnable")).select("rule_id")
    specs = item_specs(catalog, clock, runnable)
    done = finished_items(store, [s.qt_hc for s in specs]) if resume else set()
    report_schema = (
        "rule_id long, rule_item_id long, qt_hc string, status string, problem string, qt_summary string"
    )
    planned, alone, errors = [], [], []

    def plan(same: list[ItemSpec]) -> DataFrame | None:
        try:
            return plan_item_windows(spark, same[0], _windows(same), RELATIVE_ERROR)
        except (*RUN_ERRORS, ValueError):
            return None

    # Without a window of its own an item that looks for missing periods is refused.
    refused = [s for s in specs if s.qt_method == "deletionDateCheck" and s.defaulted and s.qt_hc not in done]
    alone += refused
    groups = _same_checks(s for s in specs if s.qt_hc not in done and s not in refused)
    # Ranking a sample takes small jobs, which leave most of a cluster idle one at a time.
    with ThreadPoolExecutor(PLANNED_AT_ONCE) as pool:
        for same, task in [(same, pool.submit(inheritable_thread_target(spark)(plan), same)) for same in groups]:
            checked = task.result()
            if checked is None:
                alone += same
            else:
                planned.append((same, checked))
    batches = [planned[at:at + ITEMS_PER_WRITE] for at in range(0, len(planned), ITEMS_PER_WRITE)]
    while batches:
        batch = batches.pop(0)
        try:
            _write_checks(spark, batch, store, clock)
        except RUN_ERRORS:
            # Run the checks of this batch one by one, and then the failing ones' items.
            if len(batch) > 1:
                batches += [[check] for check in batch]
            else:
                alone += batch[0][0]
    for spec in alone:
        try:
            _write_batch(spark, [(spec, plan_item(spark, spec))], store, clock)
        except (*RUN_ERRORS, ValueError) as err:
            errors.append((int(spec.rule_id), int(spec.rule_item_id), spec.qt_hc, "error", str(err), None))
    failed = {e[2] for e in errors}
    ok = [s for s in specs if s.qt_hc not in failed]
    parts = [spark.createDataFrame(errors, report_schema)]
    if ok:
        parts.append(written_overview(spark, store, ok).select(
            "rule_id", "rule_item_id", "qt_hc", F.lit("done").alias("status"),
            F.lit(None).cast("string").alias("problem"), "qt_summary"))
    skipped = checks.where(~F.col("runnable")).select(
        "rule_id", F.lit(None).cast("long").alias("rule_item_id"), F.lit(None).cast("string").alias("qt_hc"),
        F.lit("skipped").alias("status"), "problem", F.lit(None).cast("string").alias("qt_summary"))
    parts.append(skipped)
    return reduce(DataFrame.unionByName, parts)
