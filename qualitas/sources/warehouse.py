"""Loading warehouse tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

TRADE_FLOW = "trade_flow"
TRADE_MIRROR = "trade_mirror"
MERCHANT_PROFILE = "merchant_profile"
MERCHANT_DAILY = "merchant_daily"
WAREHOUSE_TABLES = (TRADE_FLOW, TRADE_MIRROR, MERCHANT_PROFILE, MERCHANT_DAILY)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def register_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] = WAREHOUSE_TABLES
) -> None:
    """Expose tables under their own names so stored sample SQL can refer to them."""
    for name in names:
        load_table(spark, base_dir, name).createOrReplaceTempView(name)
