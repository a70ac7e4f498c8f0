"""Helpers shared by the checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions.formulas import quote
from qualitas.labels import BASIS, RESULT, judgment_basis


def require_free(df: DataFrame, names: Iterable[str]) -> None:
    """Refuse inputs that already carry a column the check would add."""
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"input already has column(s) {clash}; rename them before checking")


def labelled(df: DataFrame, result: Column) -> DataFrame:
    """Append ``result`` and its ``basis`` after the sample (and helper) columns."""
    require_free(df, [RESULT, BASIS])
    out = df.withColumn(RESULT, result)
    return out.withColumn(BASIS, judgment_basis(F.col(RESULT)))


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it: at most ``max_rows`` rows.

    Larger inputs are returned unmarked, and the join falls back to a shuffle join in
    which adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def comparable(df: DataFrame, name: str) -> Column:
    """The column in a form Spark can group, join and sort on.

    Maps can be neither compared nor ordered, so a map becomes the array of its entries
    sorted by key; two maps with the same entries then compare equal.
    """
    col = F.col(quote(name))
    if isinstance(df.schema[name].dataType, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def restored(df: DataFrame, name: str, col: Column) -> Column:
    """Undo :func:`comparable` for output: sorted entries become a map again."""
    if isinstance(df.schema[name].dataType, T.MapType):
        return F.map_from_entries(col)
    return col
