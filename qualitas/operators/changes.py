"""What a stored copy of a table needs to agree with its source, and the copy with that applied."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote

INSERT, UPDATE, DELETE = "insert", "update", "delete"
ACTION = "action"


def table_changes(wanted: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key to change: ``key``, ``action`` and the ``columns`` to store (NULL for a delete).

    Keys are unique and never NULL on both sides. Only ``columns`` are compared, NULL equal to NULL.
    """
    side = lambda df, name: df.select(quote(key), F.struct(*[quote(c) for c in columns]).alias(name))
    both = side(wanted, "__new").join(side(stored, "__old"), key, "full")
    new, old = F.col("__new"), F.col("__old")
    same = reduce(and_, [new.getField(c).eqNullSafe(old.getField(c)) for c in columns])
    action = F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).when(~same, UPDATE)
    changed = both.withColumn(ACTION, action).where(F.col(ACTION).isNotNull())
    return changed.select(quote(key), ACTION, *[new.getField(c).alias(c) for c in columns])


def with_changes(stored: DataFrame, changes: DataFrame, key: str, others: Mapping[str, Column]) -> DataFrame:
    """``stored`` after ``changes``; rows without a change stay exactly as they are.

    ``others`` gives new and updated rows their values of the columns that ``changes`` lacks.
    """
    kept = stored.join(changes.select(quote(key)), key, "left_anti")
    new = changes.where(F.col(ACTION) != DELETE).withColumns(dict(others))
    typed = [F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in stored.schema]
    return kept.select(*[quote(c) for c in stored.columns]).unionByName(new.select(*typed))
