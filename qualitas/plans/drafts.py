"""Drafting rule items from the data, so that nobody needs to write each check's JSON by hand.

Every column gets a null check, every BIGINT column a check for repeated keys, and every DOUBLE
column a range check whose limits leave out about 1% of its finite values at each end. Only items
that pass on the whole table are drafted. Rule items name columns as plain words, so columns whose
names need quotes get none.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.labels import PASS
from qualitas.operators.ranking import rank_runs
from qualitas.plans.assessment import verdict

_ITEM = ("table_name", "qt_object")


def _columns(df: DataFrame, kind: str | None = None) -> list[str]:
    return [f.name for f in df.schema if f.name.isidentifier() and kind in (None, f.dataType.simpleString())]


def _stacked(tables: Mapping[str, DataFrame], kind: str) -> DataFrame | None:
    """All values of the columns of one type: table_name, qt_object and ``value``."""
    parts = []
    for table, df in tables.items():
        if names := _columns(df, kind):
            cells = F.array(*[F.struct(F.lit(n).alias("qt_object"), F.col(n).alias("value")) for n in names])
            parts.append(df.select(F.lit(table).alias("table_name"), F.inline(cells)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _null_counts(table: str, df: DataFrame) -> DataFrame:
    counted = [F.struct(F.lit(n).alias("qt_object"), F.count("*").alias("total"), F.count_if(F.col(n).isNull()).alias("failed"))
               for n in _columns(df)]
    return df.agg(F.array(*counted).alias("counted")).select(F.lit(table).alias("table_name"), F.inline("counted"))


def _repeats(values: DataFrame) -> DataFrame:
    """Rows of each column whose value occurs in several rows."""
    copies = values.groupBy(*_ITEM, "value").agg(F.count("*").alias("n"))
    return copies.groupBy(*_ITEM).agg(F.sum("n").alias("total"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("failed"))


def _ranges(values: DataFrame) -> DataFrame:
    """Limits at 1% and 99% of each column's finite values, and how many values lie ``inside``."""
    finite = values.where(F.abs("value") < float("inf"))
    runs = rank_runs(finite, "value", _ITEM)
    sizes = runs.groupBy(*_ITEM).agg(F.sum("__count").alias("n"))
    end = F.col("__start") + F.col("__count")
    first = lambda percent, found: F.min(F.when(100 * end >= percent * F.col("n"), found))
    return runs.join(sizes, list(_ITEM)).groupBy(*_ITEM).agg(
        first(1, F.col("value")).alias("lower_limit"), first(99, F.col("value")).alias("upper_limit"),
        (first(99, end) - first(1, F.col("__start"))).alias("inside"))


def _method_text(scene: Column) -> Column:
    """The item as JSON of strings; limits that are NULL are left out."""
    sample = F.concat(F.lit("select "), "qt_object", F.lit(" from "), "table_name")
    return F.to_json(F.struct(
        F.lit("BasicKind").alias("qtCategory"), F.col("qt_method").alias("qtMethod"), scene.alias("scene"), sample.alias("qtContent"),
        F.col("qt_object").alias("qtObject"), F.col("lower_limit").cast("string").alias("lowerLimit"),
        F.col("upper_limit").cast("string").alias("upperLimit")))


def draft_items(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Items that pass on the given tables: table_name, qt_method, qt_object, limits, and ``method_text`` for a catalog."""
    tables = {t: df for t, df in tables.items() if _columns(df)}
    if not tables:
        raise ValueError("no table has a column that a rule item can name")
    no_limit = F.lit(None).cast("double")
    nulls = reduce(DataFrame.unionByName, [_null_counts(t, df) for t, df in tables.items()])
    found = [nulls.withColumns({"qt_method": F.lit("nullCheck"), "lower_limit": no_limit, "upper_limit": no_limit})]
    if (keys := _stacked(tables, "bigint")) is not None:
        found.append(_repeats(keys).withColumns({"qt_method": F.lit("duplicateDataCheck"), "lower_limit": no_limit, "upper_limit": no_limit}))
    if (numbers := _stacked(tables, "double")) is not None:
        ranges = _ranges(numbers).join(nulls.select(*_ITEM, "total"), list(_ITEM))
        found.append(ranges.withColumns({"failed": F.col("total") - F.col("inside"), "qt_method": F.lit("rangeCheck")}).drop("inside"))
    passed = reduce(DataFrame.unionByName, found).where(verdict(F.col("total"), F.col("failed")) == PASS)
    scene = F.when(F.col("qt_method") == "duplicateDataCheck", "scene2").otherwise("scene1")
    return passed.select("table_name", "qt_method", "qt_object", "lower_limit", "upper_limit", _method_text(scene).alias("method_text"))
