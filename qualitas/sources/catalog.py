"""The rule catalog: named rules, their check items (JSON text) and date windows.

Three tables make up a catalog:

* rules (``rule_id``, ``rule_name``),
* items (``rule_item_id``, ``rule_id``, ``method_text``), one check per row, and
* periods (``rule_id``, ``start_date``, ``end_date``), zero or more windows per rule.

Everything here runs as DataFrame jobs over whole catalog tables: decoding,
validation and window choice never loop over rows on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.dates import (
    DEFAULT_WINDOW,
    key_granularity,
    normalize_date_key,
)
from qualitas.functions.formulas import is_formula_text, is_number_text
from qualitas.sources.warehouse import load_table

# Item JSON keys and the snake_case columns they decode into.
METHOD_FIELDS = (
    ("qtCategory", "qt_category"),
    ("qtMethod", "qt_method"),
    ("scene", "scene"),
    ("qtContent", "qt_content"),
    ("qtObject", "qt_object"),
    ("lowerLimit", "lower_limit"),
    ("upperLimit", "upper_limit"),
    ("qtContent2", "qt_content2"),
)
REQUIRED_FIELDS = ("qt_category", "qt_method", "scene", "qt_content", "qt_object")

# The nine (category, method, scene) routes a check item may take.
ROUTES = (
    ("BasicKind", "rangeCheck", "scene1"),
    ("BasicKind", "rangeCheck", "scene2"),
    ("BasicKind", "rangeCheck", "wave"),
    ("BasicKind", "nullCheck", "scene1"),
    ("BasicKind", "outliersCheck", "scene1"),
    ("BasicKind", "duplicateDataCheck", "scene1"),
    ("BasicKind", "duplicateDataCheck", "scene2"),
    ("BasicKind", "deletionDateCheck", "scene1"),
    ("DataKind", "compareCheck", "scene1"),
)

_SCHEMA = ", ".join(f"{key} string" for key, _ in METHOD_FIELDS)
_TWO_NAMES = r"\A[^ ]+ [^ ]+\z"


@dataclass(frozen=True)
class RuleCatalog:
    """The three catalog tables as DataFrames."""

    rules: DataFrame
    items: DataFrame
    periods: DataFrame

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        base_dir: str,
        rules: str = "rule_sets",
        items: str = "rule_entries",
        periods: str = "rule_periods",
    ) -> RuleCatalog:
        return cls(
            load_table(spark, base_dir, rules),
            load_table(spark, base_dir, items),
            load_table(spark, base_dir, periods),
        )


def catalog_from_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    rules: str = "rule",
    items: str = "rule_item",
    periods: str = "date_parameter",
) -> RuleCatalog:
    """A catalog read through JDBC from an operational database (tables or subqueries)."""
    from qualitas.sources.jdbc import jdbc_scan

    def read(table: str) -> DataFrame:
        df = jdbc_scan(spark, url, table, properties)
        return df.toDF(*[c.lower() for c in df.columns])

    return RuleCatalog(read(rules), read(items), read(periods))


def rule_items(catalog: RuleCatalog, rule_name: str) -> DataFrame:
    """Items of every rule whose name equals ``rule_name`` exactly (case and spaces count).

    Output: ``rule_item_id``, ``rule_id``, ``method_text`` as stored.
    """
    ids = catalog.rules.where(F.col("rule_name") == F.lit(rule_name)).select("rule_id").distinct()
    return catalog.items.join(ids, "rule_id", "left_semi").select(
        "rule_item_id", "rule_id", "method_text"
    )


def is_json_object(text: Column) -> Column:
    """Column test: the whole text is one JSON object.

    Spark's JSON functions stop after the first value and accept single quotes. Read as the inside
    of an array, the text must be valid throughout and give exactly one element. Text that closes
    the array itself fails as the inside of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one_object = F.schema_of_variant(listed).startswith("ARRAY<OBJECT")
    nested = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.coalesce(one_object & nested.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))


def decode_columns(method_text: Column) -> list[Column]:
    """The eight item fields, exactly as written; all NULL unless the text is a JSON object."""
    is_object = is_json_object(method_text)
    parsed = F.from_json(method_text, _SCHEMA)
    return [F.when(is_object, parsed.getField(key)).alias(name) for key, name in METHOD_FIELDS]


def rule_decode(items: DataFrame) -> DataFrame:
    """One row per item: ids plus the decoded fields. Bad JSON gives NULL fields, never an error."""
    return items.select("rule_item_id", "rule_id", *decode_columns(F.col("method_text")))


def _route_known(cat: Column, method: Column, scene: Column) -> Column:
    known = F.lit(False)
    for c, m, s in ROUTES:
        known = known | ((cat == c) & (method == m) & (scene == s))
    return F.coalesce(known, F.lit(False))


def item_problem(decoded: DataFrame, known_rule: Column) -> Column:
    """The first problem of a decoded item, or NULL when it can run.

    Order: no_text, bad_json, missing_field, unknown_route, bad_limits, bad_object, orphan.
    """
    text = F.col("method_text")
    method, scene = F.col("qt_method"), F.col("scene")
    lower, upper = F.col("lower_limit"), F.col("upper_limit")
    is_range = method == "rangeCheck"
    is_compare = method == "compareCheck"
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col(name).isNull()
    bad_limits = is_range & (
        lower.isNull()
        | upper.isNull()
        | ((scene == "scene1") & ~(is_number_text(lower) & is_number_text(upper)))
        | ((scene != "scene1") & ~(is_formula_text(lower) & is_formula_text(upper)))
    )
    two_names = F.coalesce(F.col("qt_object").rlike(_TWO_NAMES), F.lit(False))
    bad_object = ((is_range & (scene == "scene2")) | is_compare) & ~two_names
    bad_object = bad_object | (is_compare & F.col("qt_content2").isNull())
    return (
        F.when(text.isNull(), "no_text")
        .when(~is_json_object(text), "bad_json")
        .when(missing, "missing_field")
        .when(~_route_known(F.col("qt_category"), method, scene), "unknown_route")
        .when(bad_limits, "bad_limits")
        .when(bad_object, "bad_object")
        .when(~known_rule, "orphan")
    )


def validated_items(catalog: RuleCatalog) -> DataFrame:
    """Decoded items with ``valid`` and ``problem`` (and ``method_text`` kept)."""
    known = catalog.rules.select("rule_id").distinct().withColumn("__known", F.lit(True))
    decoded = catalog.items.select(
        "rule_item_id", "rule_id", "method_text", *decode_columns(F.col("method_text"))
    ).join(known, "rule_id", "left")
    problem = item_problem(decoded, F.coalesce(F.col("__known"), F.lit(False)))
    return decoded.withColumn("problem", problem).withColumn(
        "valid", F.col("problem").isNull()
    ).drop("__known")


def validate_rule_catalog(catalog: RuleCatalog) -> DataFrame:
    """Every item checked in one pass: ``rule_item_id``, ``rule_id``, ``valid``, ``problem``."""
    return validated_items(catalog).select("rule_item_id", "rule_id", "valid", "problem")


def validate_rule_windows(periods: DataFrame) -> DataFrame:
    """Every stored window row with its normalized keys, granularity and first problem.

    Problems: null_bound, bad_format, mixed_granularity, reversed. White space is kept.
    """
    start, end = normalize_date_key(F.col("start_date")), normalize_date_key(F.col("end_date"))
    g_start, g_end = key_granularity(start), key_granularity(end)
    start_key = F.when(g_start.isNotNull(), start)
    end_key = F.when(g_end.isNotNull(), end)
    return periods.select(
        "rule_id",
        "start_date",
        "end_date",
        start_key.alias("start_key"),
        end_key.alias("end_key"),
        F.when(g_start == g_end, g_start).alias("granularity"),
    ).withColumn(
        "problem",
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), "null_bound")
        .when(F.col("start_key").isNull() | F.col("end_key").isNull(), "bad_format")
        .when(F.col("granularity").isNull(), "mixed_granularity")
        .when(F.col("start_key") > F.col("end_key"), "reversed"),
    )


def rule_window(catalog: RuleCatalog) -> DataFrame:
    """Each rule's window: its earliest valid stored window, else 20200101 to 99991231.

    Output: ``rule_id``, ``start_date``, ``end_date`` (normalized keys), ``defaulted``.
    """
    candidates = validate_rule_windows(catalog.periods).where(F.col("problem").isNull())
    earliest = candidates.groupBy("rule_id").agg(
        F.min(F.struct("start_key", "end_key")).alias("__w")
    )
    joined = catalog.rules.select("rule_id").join(earliest, "rule_id", "left")
    chosen = F.col("__w").isNotNull()
    return joined.select(
        "rule_id",
        F.when(chosen, F.col("__w.start_key")).otherwise(F.lit(DEFAULT_WINDOW[0])).alias("start_date"),
        F.when(chosen, F.col("__w.end_key")).otherwise(F.lit(DEFAULT_WINDOW[1])).alias("end_date"),
        (~chosen).alias("defaulted"),
    )


def rule_catalog_integrity(catalog: RuleCatalog) -> DataFrame:
    """Per rule: item count, valid items, stored windows, and whether its name is shared."""
    items = validated_items(catalog).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_valid"),
    )
    windows = catalog.periods.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_windows"))
    shared = (
        catalog.rules.where(F.col("rule_name").isNotNull())
        .groupBy("rule_name")
        .agg(F.countDistinct("rule_id").alias("__ids"))
        .where(F.col("__ids") > 1)
        .select("rule_name", F.lit(True).alias("__shared"))
    )
    rules = catalog.rules.select("rule_id", "rule_name").join(shared, "rule_name", "left").select(
        "rule_id", "rule_name", F.coalesce(F.col("__shared"), F.lit(False)).alias("name_shared")
    )
    joined = rules.join(items, "rule_id", "left").join(windows, "rule_id", "left")
    return joined.select(
        "rule_id",
        "rule_name",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
        "name_shared",
    )


def rule_preflight(
    catalog: RuleCatalog, items: DataFrame | None = None, chosen: DataFrame | None = None
) -> DataFrame:
    """Whether each rule may run: ``rule_id``, ``runnable``, ``problem``.

    Problems, first that applies: no_items, invalid_item, bad_window (windows stored
    but none usable), needs_window (a missing-period item on the default window),
    no_placeholder (a fluctuation item whose SQL never names the window start).
    ``items`` and ``chosen`` may pass in already computed :func:`validated_items` and
    :func:`rule_window` results.
    """
    items = validated_items(catalog) if items is None else items
    placeholder = F.col("qt_content").contains(":startDate") | F.col("qt_content").contains(
        "${startDate}"
    )
    per_rule = items.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_invalid"),
        F.count(F.when(F.col("qt_method") == "deletionDateCheck", F.lit(1))).alias("n_periodic"),
        F.count(
            F.when(
                (F.col("qt_method") == "rangeCheck") & (F.col("scene") == "wave") & ~placeholder,
                F.lit(1),
            )
        ).alias("n_unbound"),
    )
    windows = catalog.periods.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_windows"))
    chosen = rule_window(catalog) if chosen is None else chosen
    joined = (
        catalog.rules.select("rule_id")
        .join(per_rule, "rule_id", "left")
        .join(windows, "rule_id", "left")
        .join(chosen, "rule_id", "left")
    )
    problem = (
        F.when(F.coalesce(F.col("n_items"), F.lit(0)) == 0, "no_items")
        .when(F.col("n_invalid") > 0, "invalid_item")
        .when((F.coalesce(F.col("n_windows"), F.lit(0)) > 0) & F.col("defaulted"), "bad_window")
        .when((F.col("n_periodic") > 0) & F.col("defaulted"), "needs_window")
        .when(F.col("n_unbound") > 0, "no_placeholder")
    )
    return joined.select("rule_id", problem.alias("problem")).select(
        "rule_id", F.col("problem").isNull().alias("runnable"), "problem"
    )
