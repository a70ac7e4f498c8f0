"""Global row positions in sort order, computed without a single-partition window.

Ranking every row of a table with ``row_number().over(Window.orderBy(...))`` sends all
rows to one task. Here the work is split instead:

1. Rows are first collapsed to their distinct sort keys with a weight (the copy
   count), so a value held by a third of the table becomes one row after map-side
   aggregation.
2. The distinct keys are range-partitioned and sorted on the real sort columns, as a
   global sort would do, and written once to the shared folder
   (``spark.checkpoint.dir``) with their partition and place in it.
3. A running sum inside each partition, begun at the total weight of all earlier partitions,
   gives every key the number of rows that sort before it.

Positions then follow from the offsets: a key with offset ``o`` and weight ``c`` holds
ranks ``o + 1`` to ``o + c``. Ties between equal keys are interchangeable by
construction, so results never depend on task order. Every type that Spark can sort is
ranked in Spark's own order, and tables of all sizes take the same path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.operators.common import comparable, restored
from qualitas.session import shared_dir

#: Ranks that one task expands from a single key.
RANK_CHUNK = 1_000_000

_PLACE = "__place"
_PART = "__part"
_WEIGHT = "__count"
_START = "__start"


def _ascending(cols: Sequence[str]) -> list[Column]:
    return [F.col(quote(c)).asc_nulls_first() for c in cols]


def order_offsets(
    keyed: DataFrame, order: Sequence[Column], offsets: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add, for each weight column in ``offsets``, its total over the rows that sort before each row.

    ``offsets`` maps weight columns to the names of their totals. ``order`` sorts the rows within each
    group, and totals restart in every group. ``keyed`` should hold one row per distinct key, since
    equal keys stay in one task.
    """
    groups = [quote(g) for g in group_cols]
    shared_dir(keyed.sparkSession)
    ranges = [*_ascending(group_cols), *order]
    # The id counts a partition's rows in its lower 33 bits. It is fixed by the checkpoint,
    # because another run could cut the ranges elsewhere.
    placed = (
        keyed.repartitionByRange(*ranges)
        .sortWithinPartitions(*ranges)
        .withColumn(_PLACE, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(_PLACE, 33).cast("int"))
        .checkpoint()
    )
    added = {weight: f"__added{i}" for i, weight in enumerate(offsets)}
    placed = placed.select("*", *[F.col(w).cast("long").alias(a) for w, a in added.items()])
    # One row per partition, and one more for each further group in it.
    totals = placed.groupBy(*groups, _PART).agg(*[F.sum(a).alias(a) for a in added.values()])
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # The weight of all earlier partitions goes in front of a partition's rows, as a row of its own.
    starts = totals.select(
        *groups, _PART, F.lit(-1).cast("long").alias(_PLACE),
        *[F.coalesce(F.sum(a).over(before), F.lit(0)).alias(a) for a in added.values()],
    )
    within = Window.partitionBy(*groups, _PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    running = placed.unionByName(starts, allowMissingColumns=True).select(
        *[quote(c) for c in keyed.columns], _PLACE, *[F.sum(added[w]).over(within).alias(o) for w, o in offsets.items()]
    )
    return running.where(F.col(_PLACE) >= 0).drop(_PLACE)


def rank_runs(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (group, value): its copy count and the ranks before it."""
    keyed = df.groupBy(*[quote(g) for g in group_cols], quote(value)).agg(
        F.count(F.lit(1)).alias(_WEIGHT)
    )
    return order_offsets(keyed, _ascending([value]), {_WEIGHT: _START}, group_cols)


def explode_ranks(
    runs: DataFrame, value: str, group_cols: Sequence[str] = (), rank_col: str = "rn"
) -> DataFrame:
    """One row per rank: the run's value repeated over the ranks it holds.

    Runs are cut into chunks of ``RANK_CHUNK`` ranks that are spread over tasks before
    they are expanded, so a value held by a third of the table is expanded by many tasks.
    """
    groups = [quote(g) for g in group_cols]
    last = F.col(_START) + F.col(_WEIGHT)
    chunks = runs.select(
        *groups, quote(value), last.alias("__last"),
        F.explode(F.sequence(F.col(_START), last - 1, F.lit(RANK_CHUNK).cast("long"))).alias("__from"),
    ).repartition(*groups, "__from")
    ranks = F.sequence(F.col("__from") + 1, F.least(F.col("__from") + RANK_CHUNK, F.col("__last")))
    return chunks.select(*groups, F.explode(ranks).alias(rank_col), quote(value))


def ranked_values(
    df: DataFrame, value: str, group_cols: Sequence[str] = (), rank_col: str = "rn"
) -> DataFrame:
    """Every row's ``value`` with its 1-based ascending rank (within each group)."""
    return explode_ranks(rank_runs(df, value, group_cols), value, group_cols, rank_col)


_SIDE = "__side"
_APART = "__apart"
_VALUE = "__value"


def rank_align(
    current: DataFrame,
    prior: DataFrame,
    value: str,
    prior_value: str = "x",
    group_cols: Sequence[str] = (),
    rank_col: str = "rn",
) -> DataFrame:
    """Pair two samples of one column by ascending rank, keeping unpaired ranks.

    Output: (groups,) ``rn``, ``value`` (current side) and ``prior_value``; the shorter
    side is NULL at the ranks it lacks. Ranks sort NULLs first and NaN last. Both
    sides are ranked in one pass, as two groups of one table.
    """
    groups = [quote(g) for g in group_cols]
    tagged = current.select(*groups, F.col(quote(value)).alias(_VALUE), F.lit(0).alias(_SIDE)).unionByName(
        prior.select(*groups, F.col(quote(value)).alias(_VALUE), F.lit(1).alias(_SIDE))
    )
    ranked = ranked_values(tagged, _VALUE, [*group_cols, _SIDE], rank_col)
    cur = ranked.where(F.col(_SIDE) == 0).select(*groups, rank_col, F.col(_VALUE).alias(value))
    pri = ranked.where(F.col(_SIDE) == 1).select(*groups, rank_col, F.col(_VALUE).alias(prior_value))
    return cur.join(pri, [*group_cols, rank_col], "full")


def positions_by_side(
    left: DataFrame, right: DataFrame, positions: Sequence[str], group_cols: Sequence[str] = (), null_safe: bool = True
) -> DataFrame:
    """:func:`distinct_with_positions` of two tables with the same columns, in one pass.

    A row of both tables has its positions in each, and a row of one table has NULL for the other.
    Positions restart in every group. Without ``null_safe`` a row holding a NULL is listed once per table.
    """
    values = [c for c in left.columns if c not in group_cols]
    tagged = left.withColumn(_SIDE, F.lit(0)).unionByName(right.withColumn(_SIDE, F.lit(1)))
    apart = F.lit(False)
    if not null_safe:
        for c in left.columns:
            apart = apart | F.col(quote(c)).isNull()
    keyed = tagged.groupBy(
        *[quote(g) for g in group_cols], *[comparable(tagged, c).alias(c) for c in values],
        F.when(apart, F.col(_SIDE)).alias(_APART),
    ).agg(*[F.count_if(F.col(_SIDE) == side).alias(f"{_WEIGHT}{side}") for side in (0, 1)])
    weights = {f"{_WEIGHT}{side}": f"{_START}{side}" for side in (0, 1)}
    offsets = order_offsets(keyed, _ascending([*values, _APART]), weights, group_cols)
    return offsets.select(
        *[(F.col(quote(c)) if c in group_cols else restored(tagged, c, F.col(quote(c)))).alias(c) for c in left.columns],
        *[F.when(F.col(w) > 0, F.sequence(F.col(o) + 1, F.col(o) + F.col(w))).alias(p)
          for (w, o), p in zip(weights.items(), positions)],
    )


def distinct_with_positions(
    df: DataFrame, columns: Sequence[str] | None = None, positions: str = "rn"
) -> DataFrame:
    """Collapse equal rows; list the 1-based positions their copies hold in sort order.

    Rows are numbered ascending by ``columns`` in order (NULLs first, NaN after
    numbers, strings in binary order). The arrays of all distinct rows together hold
    1..n once each, and an array's length is that row's copy count.
    """
    cols = list(columns or df.columns)
    keyed = df.groupBy(*[comparable(df, c).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias(_WEIGHT))
    offsets = order_offsets(keyed, _ascending(cols), {_WEIGHT: _START})
    return offsets.select(
        *[restored(df, c, F.col(quote(c))).alias(c) for c in cols],
        F.sequence(F.col(_START) + 1, F.col(_START) + F.col(_WEIGHT)).alias(positions),
    )
