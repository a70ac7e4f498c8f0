"""Range checks on small tables built here, odd rows included."""

from __future__ import annotations

import math

from qualitas.functions.formulas import bound_columns
from qualitas.operators.range import range_constant, range_expression, range_fluctuation

NAN = float("nan")


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_constant_bounds_inclusive_and_null_nan_fail(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 10.0), (2, 5.0, 10.5), (3, 0.5, 5.0), (4, None, 5.0), (5, NAN, 5.0), (6, -0.0, 1.0)],
        "id int, a double, b double",
    )
    out = rows_by(range_constant(df, ["a", "b"], 1.0, 10.0), "id")
    assert [out[i].result for i in range(1, 7)] == [
        "in_range", "out_of_range", "out_of_range", "out_of_range", "out_of_range", "out_of_range"]
    assert out[1].basis == "" and out[2].basis != ""
    zero = rows_by(range_constant(df, ["a", "b"], 0.0, 10.0), "id")
    assert zero[4].result == "out_of_range" and zero[6].result == "in_range"
    as_zero = rows_by(range_constant(df, ["a", "b"], 0.0, 10.0, null_as=0.0), "id")
    assert as_zero[4].result == "in_range" and as_zero[4].a is None
    assert as_zero[5].result == "out_of_range"


def test_constant_swapping_columns_changes_nothing(spark):
    df = spark.createDataFrame([(1, 3.0, None), (2, 4.0, 2.0)], "id int, a double, b double")
    one = sorted(r.result for r in range_constant(df, ["a", "b"], 0.0, 5.0).collect())
    two = sorted(r.result for r in range_constant(df, ["b", "a"], 0.0, 5.0).collect())
    assert one == two


def test_expression_bounds_from_driving_column(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 10.0), (2, 20.0, 10.0), (3, 21.0, 10.0), (4, 5.0, None),
         (5, None, 10.0), (6, -10.0, -10.0), (7, NAN, NAN)],
        "id int, y double, x double",
    )
    out = rows_by(range_expression(df, "y", "x", "y>=x*0.5", "y<=x*2"), "id")
    assert [out[i].result for i in range(1, 8)] == [
        "in_range", "in_range", "out_of_range", None, "out_of_range", "out_of_range", "out_of_range"]
    assert out[4].basis == ""
    assert df.columns + ["result", "basis"] == range_expression(df, "y", "x", "x", "x").columns


def test_bound_columns_ignore_a_sample_column_named_x(spark):
    df = spark.createDataFrame([(1, 100.0, 7.0), (2, None, 7.0), (3, -5.0, 7.0)], "id int, amount double, x double")
    out = rows_by(bound_columns(df, "amount", "y>=x*0.001", "y<=x*0.01"), "id")
    assert math.isclose(out[1].lower, 0.1) and math.isclose(out[1].upper, 1.0)
    assert out[2].lower is None and out[3].lower > out[3].upper
    assert out[1].x == 7.0


def test_fluctuation_pairs_by_rank(spark):
    current = spark.createDataFrame([(11.0,), (30.0,), (31.0,), (50.0,)], "v double")
    prior = spark.createDataFrame([(10.0,), (20.0,), (30.0,)], "v double")
    out = rows_by(range_fluctuation(current, prior, "v", "y>=x*0.8", "y<=x*1.2"), "rn")
    assert [(out[i].v, out[i].result) for i in range(1, 5)] == [
        (11.0, "in_range"), (30.0, "out_of_range"), (31.0, "in_range"), (50.0, None)]
    swapped = rows_by(range_fluctuation(prior, current, "v", "y>=x*0.8", "y<=x*1.2"), "rn")
    assert swapped[4].v is None and swapped[4].result == "out_of_range"


def test_text_values_that_are_not_numbers_fail_instead_of_aborting(spark):
    df = spark.createDataFrame([(1, "5"), (2, "abc"), (3, None)], "id int, v string")
    out = {r.id: r.result for r in range_constant(df, ["v"], 0.0, 10.0).collect()}
    assert out == {1: "in_range", 2: "out_of_range", 3: "out_of_range"}
