"""Records stored exactly once, and many windows checked in one pass."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from qualitas.sources.catalog import RuleCatalog, is_json_object

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


@pytest.fixture
def catalog(spark):
    rows = [(1, "20240301", 5.0), (1, "20240302", None), (2, "20240302", 9.0), (2, "20240302", 9.0), (3, "20240303", 50.0)]
    spark.createDataFrame(rows, "id int, dt string, v double").createOrReplaceTempView("readings")
    sample = "select id, v from readings -- the day's rows, :startDate on\nwhere dt between :startDate and '${endDate}'"
    item = {"qtCategory": "BasicKind", "qtMethod": "duplicateDataCheck", "scene": "scene2", "qtContent": sample, "qtObject": "id"}
    texts = [item, item | {"qtMethod": "nullCheck", "scene": "scene1", "qtObject": "v"}]
    items = spark.createDataFrame([(i, 1, json.dumps(t)) for i, t in enumerate(texts)], "rule_item_id long, rule_id long, method_text string")
    rules = spark.createDataFrame([(1, "watch")], "rule_id long, rule_name string")
    return RuleCatalog(rules, items, spark.createDataFrame([(1, "20240301", "20240303")], "rule_id long, start_date string, end_date string"))


def test_text_after_a_json_object_is_refused(spark):
    texts = ['{"qtMethod":"x"}', '{"qtMethod":"x"}] xyz', '{"qtMethod":"x"}} xyz', '{"qtMethod":"x"}, {}', "[]", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True] + [False] * 6
