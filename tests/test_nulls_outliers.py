"""Null checks, quartiles and the IQR outlier check."""

from __future__ import annotations

import random

from qualitas.operators.nulls import null_check, null_profile

NAN = float("nan")


def test_null_check_nan_and_text(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, None, ""), (3, NAN, "NULL"), (4, 0.0, None)], "id int, a double, s string")
    plain = {r.id: r.result for r in null_check(df, "a").collect()}
    assert plain == {1: "not_null", 2: "null_value", 3: "not_null", 4: "not_null"}
    with_nan = {r.id: r.result for r in null_check(df, "a", include_nan=True).collect()}
    assert with_nan[3] == "null_value"
    text = {r.id: r.result for r in null_check(df, "s", include_nan=True).collect()}
    assert text == {1: "not_null", 2: "not_null", 3: "not_null", 4: "null_value"}


def test_null_profile_one_row_per_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "ID int, s string")
    out = {r.column_name: (r.total, r.nulls, r.qt_summary) for r in null_profile(df).collect()}
    assert out == {"id": (3, 1, "fail"), "s": (3, 2, "fail")}


SPREAD = [-10.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 14.0, 15.0, None]
