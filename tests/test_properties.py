"""Properties that hold for any input, checked on generated tables."""

from __future__ import annotations

import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from qualitas.operators import ranking
from qualitas.operators.duplicates import duplicate_keys, duplicate_rows
from qualitas.operators.range import range_constant, range_expression

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False, width=32))
rows = st.lists(st.tuples(st.integers(0, 5), values, st.sampled_from(["a", "b", None])), min_size=0, max_size=40)


def frame(spark, data):
    return spark.createDataFrame(data, "k int, v double, s string")


def canon(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@SETTINGS
@given(data=rows)
def test_row_checks_keep_the_row_count(spark, data):
    df = frame(spark, data)
    n = len(data)
    assert range_constant(df, ["v"], 0.0, 10.0).count() == n
    assert range_expression(df.withColumn("x", F.col("k").cast("double")), "v", "x", "x*0.5", "x*2").count() == n
    assert duplicate_rows(df).count() == n and duplicate_keys(df, "k, s").count() == n


@SETTINGS
@given(data=rows, parts=st.integers(1, 6))
def test_exact_results_do_not_depend_on_partitioning(spark, data, parts):
    df = frame(spark, data)
    again = df.repartition(parts)
    one = sorted((canon(r) for r in ranking.distinct_with_positions(df, ["k", "v", "s"]).collect()), key=repr)
    two = sorted((canon(r) for r in ranking.distinct_with_positions(again, ["k", "v", "s"]).collect()), key=repr)
    assert one == two
