"""Where failures come from: failing rows of several checks by the values of several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.session import shared_dir


def failure_hotspots(flagged: DataFrame, checks: Sequence[str], dimensions: Sequence[str]) -> DataFrame:
    """One row per check, dimension and value: rows with the value (``total``), ``failed`` ones, and their ``place``.

    ``checks`` are boolean columns, true where a row fails. ``place`` is 1 for the value with most
    failed rows; ties share a place. All counts come from one pass over the rows.
    """
    shared_dir(flagged.sparkSession)
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(quote(d)).cast("string").alias("value")) for d in dimensions])
    rows = flagged.select(*[quote(c) for c in checks], F.inline(values))
    sums = rows.groupBy("dimension", "value").agg(F.count("*").alias("total"), *[F.count_if(quote(c)).alias(c) for c in checks])
    per_check = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(quote(c)).alias("failed")) for c in checks])
    counts = sums.select("dimension", "value", "total", F.inline(per_check)).checkpoint()
    # Many values share a number of failures. The different numbers are few: they add up to the failed rows at most.
    tied = counts.groupBy("check_name", "dimension", "failed").agg(F.count("*").alias("values"))
    worse = Window.partitionBy("check_name", "dimension").orderBy(F.desc("failed")).rowsBetween(Window.unboundedPreceding, -1)
    places = tied.select("check_name", "dimension", "failed", (1 + F.coalesce(F.sum("values").over(worse), F.lit(0))).alias("place"))
    return counts.join(places, ["check_name", "dimension", "failed"]).select("check_name", "dimension", "value", "total", "failed", "place")
