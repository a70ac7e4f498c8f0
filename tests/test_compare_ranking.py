"""Distributed ranking against brute force, and dataset comparison laws."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from qualitas.operators import ranking
from qualitas.operators.ranking import distinct_with_positions, rank_align, ranked_values

NAN = float("nan")


def sort_key(v):
    # NULL first, numbers ascending, NaN last: Spark's ascending order.
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def canon(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def brute_ranks(values):
    return [(i + 1, canon(v)) for i, v in enumerate(sorted(values, key=sort_key))]


def sample_values(rng, n):
    hot = 42.0  # one value held by a third of the rows
    out = []
    for _ in range(n):
        r = rng.random()
        out.append(hot if r < 0.33 else None if r < 0.38 else NAN if r < 0.41 else -0.0 if r < 0.43
                   else round(rng.uniform(-100, 100), 1))
    return out


@pytest.fixture(params=["one_range", "many_ranges"])
def ranges(request, monkeypatch, spark):
    """Small tables usually end up in one range; keeping all partitions apart gives one range each."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    if request.param == "many_ranges":
        monkeypatch.setattr(ranking, "RANK_CHUNK", 5)
        spark.conf.set(coalesce, "false")
    yield request.param
    spark.conf.unset(coalesce)


def test_ranked_values_match_brute_force(spark, ranges):
    values = sample_values(random.Random(3), 400)
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    got = sorted((r.rn, canon(r.v)) for r in ranked_values(df, "v").collect())
    assert got == [(rn, 0.0 if v == 0 else v) for rn, v in brute_ranks(values)]


def test_grouped_ranks_restart_per_group(spark, ranges):
    rng = random.Random(5)
    rows = [(rng.choice(["d1", "d2", "d3"]), v) for v in sample_values(rng, 300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g, r.rn, canon(r.v)) for r in ranked_values(df, "v", ["g"]).collect())
    want = sorted(
        (g, rn, 0.0 if v == 0 else v)
        for g in ("d1", "d2", "d3")
        for rn, v in brute_ranks([v for gg, v in rows if gg == g])
    )
    assert got == want


def test_rank_align_keeps_unpaired_ranks(spark, ranges):
    cur = spark.createDataFrame([(v,) for v in [3.0, 1.0, None, 2.0, 2.0]], "v double")
    pri = spark.createDataFrame([(v,) for v in [9.0, 8.0]], "v double")
    got = sorted(tuple(r) for r in rank_align(cur, pri, "v", "x").select("rn", "v", "x").collect())
    assert got == [(1, None, 8.0), (2, 1.0, 9.0), (3, 2.0, None), (4, 2.0, None), (5, 3.0, None)]


def test_positions_cover_one_to_n(spark, ranges):
    rng = random.Random(11)
    rows = [(rng.randint(1, 40), rng.choice(["A", "B", None, "é"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, s string")
    out = distinct_with_positions(df, ["k", "s"]).collect()
    flat = sorted(p for r in out for p in r.rn)
    assert flat == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda t: (t[0], t[1] is not None, (t[1] or "").encode()))
    for r in out:
        assert all(ordered[p - 1] == (r.k, r.s) for p in r.rn)
        assert r.rn == sorted(r.rn)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_ranks_of_strings_with_a_common_prefix_and_of_zone_free_times(spark, ranges, zone):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Hours around the change to summer time, which New York's clocks skip.
        df = spark.range(2000).select(
            F.format_string("merchant_%06d", F.col("id") * 7919 % 2000).alias("s"),
            F.expr("timestamp_ntz '2024-03-09 00:00:00' + make_dt_interval(0, 0, id * 7919 % 2000)").alias("t"),
        )
        for column in ("s", "t"):
            got = [r[0] for r in ranked_values(df, column).orderBy("rn").select(F.col(column).cast("string")).collect()]
            assert got == sorted(r[0] for r in df.select(F.col(column).cast("string")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def lhs_rhs(spark):
    lhs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (4, None)], "k int, v string")
    rhs = spark.createDataFrame([(1, "a"), (3, "c"), (4, None)], "k int, v string")
    return lhs, rhs


def test_composite_keys_with_a_hot_leading_value(spark, ranges):
    rng = random.Random(23)
    # Half the rows share the leading value, so only the second column can split them.
    rows = [("hot" if rng.random() < 0.5 else rng.choice(["a", "b", None]), rng.choice([None, NAN, 1.0, 2.5]),
             __import__("datetime").datetime(2024, 3, 10, rng.randint(0, 23))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, t timestamp_ntz")
    out = distinct_with_positions(df, ["g", "v", "t"]).collect()
    assert sorted(p for r in out for p in r.rn) == list(range(1, len(rows) + 1))

    def order(t):
        g, v, ts = t
        return (g is not None, (g or "").encode(), sort_key(v), ts)

    ordered = sorted(rows, key=order)
    for r in out:
        want = tuple(canon(x) for x in (r.g, r.v, r.t))
        assert all(tuple(canon(x) for x in ordered[p - 1]) == want for p in r.rn)
