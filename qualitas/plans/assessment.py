"""Verdicts: a checked table passes when at most 10% of its rows failed.

Unknown rows (NULL result) count in the total but never as failures, and an empty
table fails, because a check that saw nothing proves nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.labels import FAIL, PASS, RESULT, is_failure

THRESHOLD = Decimal("0.1")


def verdict(
    total: Column, failed: Column, threshold: Decimal = THRESHOLD, require_rows: bool = True
) -> Column:
    """'pass' when failed <= threshold * total (exact decimal arithmetic), else 'fail'."""
    ok = failed <= total * F.lit(threshold)
    if require_rows:
        ok = ok & (total > 0)
    return F.when(F.coalesce(ok, F.lit(False)), PASS).otherwise(FAIL)


def assessment_columns(result: Column | None = None) -> list[Column]:
    """Aggregates ``total``, ``failed`` and ``unknown`` over a result column."""
    result = F.col(RESULT) if result is None else result
    return [
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_failure(result), F.lit(1))).alias("failed"),
        F.count(F.when(result.isNull(), F.lit(1))).alias("unknown"),
    ]


def overall_assessment(checked: DataFrame, threshold: Decimal = THRESHOLD) -> DataFrame:
    """One row: ``total``, ``failed``, ``unknown`` and ``qt_summary`` for a checked table."""
    counts = checked.agg(*assessment_columns())
    return counts.select(
        "total", "failed", "unknown",
        verdict(F.col("total"), F.col("failed"), threshold).alias("qt_summary"),
    )


def assessment_by(
    checked: DataFrame, group_cols: Sequence[str], threshold: Decimal = THRESHOLD
) -> DataFrame:
    """The verdict per group: group columns, ``total``, ``failed``, ``unknown``, ``qt_summary``."""
    counts = checked.groupBy(*[quote(g) for g in group_cols]).agg(*assessment_columns())
    return counts.select(
        *[quote(g) for g in group_cols], "total", "failed", "unknown",
        verdict(F.col("total"), F.col("failed"), threshold).alias("qt_summary"),
    )
