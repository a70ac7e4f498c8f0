"""Null checks: per row, and a one-pass profile of every column."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.labels import NOT_NULL, NULL_VALUE
from qualitas.operators.common import is_fractional, labelled
from qualitas.plans.assessment import verdict


def null_check(df: DataFrame, column: str, include_nan: bool = False) -> DataFrame:
    """``null_value`` where ``column`` is NULL (or NaN with ``include_nan``), else ``not_null``.

    Empty strings, blanks and the text 'NULL' are values, not NULL.
    """
    value = F.col(quote(column))
    missing = value.isNull()
    if include_nan and is_fractional(df, column):
        missing = missing | F.isnan(value)
    return labelled(df, F.when(missing, NULL_VALUE).otherwise(NOT_NULL))


def null_profile(df: DataFrame, threshold: Decimal = Decimal("0.1")) -> DataFrame:
    """One row per column: ``column_name`` (lower case), ``total``, ``nulls``, ``qt_summary``.

    All columns are counted in one aggregate pass; the verdict passes a column when
    at most ``threshold`` of the rows are NULL.
    """
    counted = [
        F.struct(
            F.lit(c.lower()).alias("column_name"),
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col(quote(c)).isNull(), F.lit(1))).alias("nulls"),
        )
        for c in df.columns
    ]
    long = df.agg(F.array(*counted).alias("columns")).select(F.inline("columns"))
    return long.select(
        "column_name",
        F.col("total").cast("long").alias("total"),
        F.col("nulls").cast("long").alias("nulls"),
        verdict(F.col("total"), F.col("nulls"), threshold, require_rows=False).alias("qt_summary"),
    )
