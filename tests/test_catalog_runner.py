"""The rule catalog and the rule runner, end to end on small tables built here."""

from __future__ import annotations

import json

import pytest
from qualitas.sources.catalog import (
    RuleCatalog,
    rule_decode,
    rule_items,
    rule_preflight,
    rule_window,
    validate_rule_catalog,
    validate_rule_windows,
)

ITEMS = [
    {"qtCategory": "BasicKind", "qtMethod": "rangeCheck", "scene": "scene1", "qtContent": "select * from readings", "qtObject": "a b", "lowerLimit": "1", "upperLimit": "10"},
    {"qtCategory": "BasicKind", "qtMethod": "rangeCheck", "scene": "scene2", "qtContent": "select * from pairs", "qtObject": "y x", "lowerLimit": "y>=x*0.5", "upperLimit": "y<=x*2"},
    {"qtCategory": "BasicKind", "qtMethod": "rangeCheck", "scene": "wave", "qtContent": "select v from daily where dt between :startDate and :endDate", "qtObject": "v", "lowerLimit": "y>=x*0.8", "upperLimit": "y<=x*1.2"},
    {"qtCategory": "BasicKind", "qtMethod": "nullCheck", "scene": "scene1", "qtContent": "SELECT * FROM readings", "qtObject": "a"},
    {"qtCategory": "BasicKind", "qtMethod": "outliersCheck", "scene": "scene1", "qtContent": "select * from spread", "qtObject": "v"},
    {"qtCategory": "BasicKind", "qtMethod": "duplicateDataCheck", "scene": "scene1", "qtContent": "select * from copies", "qtObject": ""},
    {"qtCategory": "BasicKind", "qtMethod": "duplicateDataCheck", "scene": "scene2", "qtContent": "select * from copies", "qtObject": "a"},
    {"qtCategory": "BasicKind", "qtMethod": "deletionDateCheck", "scene": "scene1", "qtContent": "select * from loads", "qtObject": "dt"},
    {"qtCategory": "DataKind", "qtMethod": "compareCheck", "scene": "scene1", "qtContent": "select * from lhs", "qtContent2": "select * from rhs", "qtObject": "src dst"},
]


@pytest.fixture(scope="module")
def catalog(spark):
    rules = spark.createDataFrame(
        [(1, "all_routes"), (2, "no_window"), (3, "broken"), (4, "All_Routes "), (5, "empty")],
        "rule_id long, rule_name string")
    rows = [(i + 1, 1, json.dumps(item)) for i, item in enumerate(ITEMS)]
    rows += [(10, 2, json.dumps(ITEMS[0])), (11, 3, "{oops"), (12, 3, None),
             (13, 3, json.dumps({**ITEMS[0], "qtMethod": " rangeCheck"})),
             (14, 3, json.dumps({**ITEMS[0], "lowerLimit": "low"})),
             (15, 3, json.dumps({**ITEMS[1], "qtObject": "y"})),
             (16, 99, json.dumps(ITEMS[3])), (17, 3, json.dumps({"qtCategory": "BasicKind"})),
             (18, 3, "[1, 2]"), (19, 3, json.dumps({**ITEMS[2], "lowerLimit": "x*"}))]
    items = spark.createDataFrame(rows, "rule_item_id long, rule_id long, method_text string")
    periods = spark.createDataFrame(
        [(1, "20240301", "20240301"), (3, "20240420", "20240401"), (3, "TBD", None), (4, "2024-03-12", "2024-03-12"),
         (4, "2024-03-10", "2024-03-10"), (2, "2024030100", "20240302")],
        "rule_id long, start_date string, end_date string")
    return RuleCatalog(rules, items, periods)


@pytest.fixture(scope="module")
def samples(spark):
    nan = float("nan")
    spark.createDataFrame([(1, 1.0, 10.0), (2, 5.0, 10.5), (3, 0.5, 5.0), (4, None, 5.0), (5, nan, 5.0)],
                          "id int, a double, b double").createOrReplaceTempView("readings")
    spark.createDataFrame([(1, 5.0, 10.0), (2, 20.0, 10.0), (3, 21.0, 10.0), (4, 5.0, None)],
                          "id int, y double, x double").createOrReplaceTempView("pairs")
    spark.createDataFrame([("20240229", 10.0), ("20240229", 20.0), ("20240229", 30.0), ("20240301", 11.0),
                           ("20240301", 30.0), ("20240301", 31.0), ("20240301", 50.0)],
                          "dt string, v double").createOrReplaceTempView("daily")
    spark.createDataFrame([(v,) for v in [-10.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 14.0, 15.0, None]],
                          "v double").createOrReplaceTempView("spread")
    spark.createDataFrame([("ab", "c"), ("a", "bc"), ("x", "y"), ("x", "y"), (None, "p"), (None, "q")],
                          "a string, b string").createOrReplaceTempView("copies")
    spark.createDataFrame([("20240227",), ("20240227",), ("20240301",), ("20240305",)],
                          "dt string").createOrReplaceTempView("loads")
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (4, None)], "k int, v string").createOrReplaceTempView("lhs")
    spark.createDataFrame([(1, "a"), (3, "c"), (4, None)], "k int, v string").createOrReplaceTempView("rhs")


def test_decode_is_exact_and_never_fails(catalog):
    out = {r.rule_item_id: r for r in rule_decode(catalog.items).collect()}
    assert out[13].qt_method == " rangeCheck"
    assert all(getattr(out[i], f) is None for i in (11, 12, 18) for f in ("qt_category", "qt_method", "qt_content"))
    assert out[9].qt_content2 == "select * from rhs"


def test_validation_problems(catalog):
    out = {r.rule_item_id: r.problem for r in validate_rule_catalog(catalog).collect()}
    assert all(out[i] is None for i in range(1, 11))
    assert out[11] == "bad_json" and out[12] == "no_text" and out[13] == "unknown_route"
    assert out[14] == "bad_limits" and out[15] == "bad_object" and out[16] == "orphan"
    assert out[17] == "missing_field" and out[18] == "bad_json" and out[19] == "bad_limits"


def test_windows(catalog):
    problems = sorted((r.rule_id, r.problem or "") for r in validate_rule_windows(catalog.periods).collect())
    assert problems == [(1, ""), (2, "mixed_granularity"), (3, "null_bound"), (3, "reversed"), (4, ""), (4, "")]
    chosen = {r.rule_id: (r.start_date, r.end_date, r.defaulted) for r in rule_window(catalog).collect()}
    assert chosen[4] == ("20240310", "20240310", False) and chosen[5] == ("20200101", "99991231", True)


def test_rule_items_match_name_exactly(catalog):
    assert sorted(r.rule_item_id for r in rule_items(catalog, "all_routes").collect()) == list(range(1, 10))


def test_preflight(catalog):
    out = {r.rule_id: r.problem for r in rule_preflight(catalog).collect()}
    assert out == {1: None, 2: "bad_window", 3: "invalid_item", 4: "no_items", 5: "no_items"}
