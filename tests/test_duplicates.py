"""Duplicate rows and keys, NULL equal to NULL and NaN equal to NaN."""

from __future__ import annotations

from qualitas.operators.duplicates import duplicate_key_groups, duplicate_keys, duplicate_rows

NAN = float("nan")


def copies(spark):
    return spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), ("x", "y"), ("x", "y"), (None, "p"), (None, "q")], "a string, b string")


def test_duplicate_rows_compare_column_by_column(spark):
    out = sorted((r.a or "", r.b, r.num, r.result) for r in duplicate_rows(copies(spark)).collect())
    assert out == [("", "p", 1, "unique"), ("", "q", 1, "unique"), ("a", "bc", 1, "unique"),
                   ("ab", "c", 1, "unique"), ("x", "y", 2, "duplicate"), ("x", "y", 2, "duplicate")]


def test_duplicate_keys_null_keys_match(spark):
    out = sorted((r.a or "", r.b, r.num, r.result) for r in duplicate_keys(copies(spark), "a").collect())
    assert [o[3] for o in out] == ["duplicate", "duplicate", "unique", "unique", "duplicate", "duplicate"]


def test_duplicate_keys_accept_expressions_and_nan(spark):
    df = spark.createDataFrame([(1, NAN, " CNY"), (2, NAN, "cny"), (3, 1.0, "usd")], "id int, v double, c string")
    by_expr = {r.id: r.num for r in duplicate_keys(df, "lower(trim(c))").collect()}
    assert by_expr == {1: 2, 2: 2, 3: 1}
    by_nan = {r.id: r.num for r in duplicate_keys(df, ["v"]).collect()}
    assert by_nan == {1: 2, 2: 2, 3: 1}


def test_duplicate_key_groups_versions(spark):
    df = spark.createDataFrame(
        [(1, "SUCCESS"), (1, "SUCCESS"), (2, "PENDING"), (2, "SUCCESS"), (2, "SUCCESS"), (3, None)],
        "trade_id long, status string")
    out = {r.trade_id: (r.num, r.versions) for r in duplicate_key_groups(df, "trade_id").collect()}
    assert out == {1: (2, 1), 2: (3, 2)}


def test_row_count_is_kept(spark):
    df = copies(spark)
    assert duplicate_rows(df).count() == df.count() == duplicate_keys(df, "a, b").count()
