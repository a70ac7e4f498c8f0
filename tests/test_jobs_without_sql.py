"""Jobs whose result SQL cannot state exactly: checked against brute force or tolerances."""

from __future__ import annotations

import hashlib
import json
import math

import duckdb

from qualitas.jobs import merchant_checks, trade_checks


def _amounts(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select amount from read_parquet('{folder}/trade_flow.parquet') where amount is not null and not isnan(amount)"
    ).fetchall()
    return sorted(r[0] for r in rows)


def admissible(ordered, value, p, error=0.05):
    n = len(ordered)
    return any(abs((i + 1) - p * n) <= error * n for i, v in enumerate(ordered) if v == value)


def test_approximate_outliers_follow_one_admissible_quartile_pair(spark, sf001):
    ordered = _amounts(sf001)
    checked = trade_checks.trade_amount_outliers(spark, sf001).collect()
    flagged = [r.amount for r in checked if r.result == "outlier"]
    inliers = [r.amount for r in checked if r.result == "inlier" and r.amount is not None and not math.isnan(r.amount)]
    assert all(r.result is None for r in checked if r.amount is None)
    assert all(r.result == "inlier" for r in checked if r.amount is not None and math.isnan(r.amount))
    # One admissible (Q1, Q3) pair must reproduce every label: the lower fence lies above
    # every low outlier and at or below the smallest inlier, the upper fence likewise.
    low = [v for v in flagged if v < min(inliers)]
    high = [v for v in flagged if v > max(inliers)]
    assert len(low) + len(high) == len(flagged)
    lo_min, lo_max = (max(low) if low else -math.inf), min(inliers)
    hi_min, hi_max = max(inliers), (min(high) if high else math.inf)
    candidates = sorted(set(ordered))
    q1s = [v for v in candidates if admissible(ordered, v, 0.25)]
    q3s = [v for v in candidates if admissible(ordered, v, 0.75)]
    assert any(
        lo_min < q1 - 1.5 * (q3 - q1) <= lo_max and hi_min <= q3 + 1.5 * (q3 - q1) < hi_max
        for q1 in q1s for q3 in q3s
    )


def test_gmv_quartiles_are_values_of_admissible_rank(spark, sf001):
    con = duckdb.connect()
    ordered = sorted(r[0] for r in con.execute(
        f"select gmv from read_parquet('{sf001}/merchant_daily.parquet') where gmv is not null and not isnan(gmv)"
    ).fetchall())
    q = merchant_checks.merchant_gmv_quartiles(spark, sf001).collect()[0]
    assert q.q1 <= q.q2 <= q.q3
    for p, value in zip((0.25, 0.5, 0.75), (q.q1, q.q2, q.q3)):
        assert admissible(ordered, value, p)
