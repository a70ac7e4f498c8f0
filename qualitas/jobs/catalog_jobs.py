"""Jobs over the rule catalog (``rule_sets``, ``rule_entries``, ``rule_periods``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.plans.drafts import draft_items
from qualitas.plans.records import RunClock, run_stamp
from qualitas.plans.runner import ItemSpec, item_specs
from qualitas.sources import catalog as cat
from qualitas.sources.sample import prior_window_sample, sql_sample, windowed_sample
from qualitas.sources.warehouse import WAREHOUSE_TABLES, load_table, register_tables

AUDIT_RULE = "trade_daily_audit"
SYNC_RULE_ITEM = 14
WATCH_WAVE_ITEM = 9
# Audit reports are stamped with one fixed run time, so reruns reproduce their run ids.
AUDIT_RUN_TIME = "2024-01-15T00:00:00Z"


def load_catalog(spark: SparkSession, base_dir: str) -> cat.RuleCatalog:
    return cat.RuleCatalog.from_parquet(spark, base_dir)


def catalog_item(spark: SparkSession, base_dir: str, item_id: int, clock: RunClock) -> ItemSpec:
    """One stored item, decoded, stamped and given its rule's window."""
    catalog = load_catalog(spark, base_dir)
    owner = catalog.items.where(F.col("rule_item_id") == item_id).select("rule_id")
    specs = [s for s in item_specs(catalog, clock, owner) if s.rule_item_id == item_id]
    if not specs:
        raise LookupError(f"no stored item {item_id}")
    return specs[0]


def audit_rule_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the rule named exactly 'trade_daily_audit', with their stored JSON."""
    return cat.rule_items(load_catalog(spark, base_dir), AUDIT_RULE).select("rule_item_id", "method_text")


def catalog_rule_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's window: earliest valid stored window, else the default."""
    return cat.rule_window(load_catalog(spark, base_dir))


def catalog_decoded_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored item's JSON decoded into check parameters in one pass."""
    return cat.rule_decode(load_catalog(spark, base_dir).items)


def catalog_item_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored item with a validity flag and its first problem."""
    return cat.validate_rule_catalog(load_catalog(spark, base_dir))


def catalog_window_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored window with its keys, granularity and first problem."""
    return cat.validate_rule_windows(load_catalog(spark, base_dir).periods)


def catalog_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: items, valid items, stored windows and whether its name is shared."""
    return cat.rule_catalog_integrity(load_catalog(spark, base_dir))


def catalog_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: may a run start, and if not, the first reason."""
    return cat.rule_preflight(load_catalog(spark, base_dir))


def catalog_run_stamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run id, version and date of every stampable item at the audit run time."""
    catalog = load_catalog(spark, base_dir)
    decoded = cat.rule_decode(catalog.items).where(
        F.col("qt_method").isNotNull() & F.col("scene").isNotNull()
    )
    named = decoded.join(catalog.rules.select("rule_id", "rule_name"), "rule_id", "inner")
    stamped = run_stamp(named, RunClock.at_utc(AUDIT_RUN_TIME))
    return stamped.select("rule_item_id", "qt_hc", "qt_version", "qt_date")


def march_trade_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows a March audit inspects, from plain sample SQL over the feed."""
    register_tables(spark, base_dir, WAREHOUSE_TABLES)
    return sql_sample(
        spark,
        "select trade_id, amount, fee from trade_flow where dt between '20240301' and '20240331'",
    )


def sync_rule_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item 14's stored sample SQL run with its rule's window bound as parameters."""
    register_tables(spark, base_dir, WAREHOUSE_TABLES)
    spec = catalog_item(spark, base_dir, SYNC_RULE_ITEM, RunClock.at_utc(AUDIT_RUN_TIME))
    return windowed_sample(spark, spec.qt_content, spec.window)


def watch_prior_window_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item 9's stored sample SQL over its window moved back one calendar period."""
    register_tables(spark, base_dir, WAREHOUSE_TABLES)
    spec = catalog_item(spark, base_dir, WATCH_WAVE_ITEM, RunClock.at_utc(AUDIT_RUN_TIME))
    return prior_window_sample(spark, spec.qt_content, spec.window)


def warehouse_item_drafts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule items for the warehouse tables, drafted from their data."""
    return draft_items({name: load_table(spark, base_dir, name) for name in WAREHOUSE_TABLES})
