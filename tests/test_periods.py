"""Date keys, calendar spines and missing periods across leap days and midnights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qualitas.functions.dates import make_window, normalize_date_key, shift_date_key, shift_key


def test_windows_are_validated():
    for bad in [("20240302", "20240301"), ("20240301", "2024030100"), ("2024-02-30", "20240301"), ("TBD", None)]:
        with pytest.raises(ValueError):
            make_window(*bad)
    assert make_window("2024/03/01", "2024-03-02").periods == 2


def test_key_columns(spark):
    df = spark.createDataFrame([("2024/02/27",), ("20240301",), ("2024030100",), ("2023123100",), ("TBD",)], "k string")
    out = {r.k: (r.n, r.p) for r in df.select(
        "k", normalize_date_key(F.col("k")).alias("n"), shift_date_key(normalize_date_key(F.col("k"))).alias("p")
    ).collect()}
    assert out["2024/02/27"] == ("20240227", "20240226")
    assert out["20240301"] == ("20240301", "20240229")
    assert out["2024030100"] == ("2024030100", "2024022923")
    assert out["2023123100"] == ("2023123100", "2023123023")
    assert out["TBD"] == ("TBD", None)
    assert shift_key("20240301", -1) == "20240229" and shift_key("2024010100", -1) == "2023123123"
