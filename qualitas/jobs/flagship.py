"""Line-item discount and tax check on the order warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitas.operators.range import range_constant
from qualitas.plans.assessment import overall_assessment
from qualitas.sources.warehouse import load_table


def lineitem_discount_tax_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are l_discount and l_tax both within [0, 0.08] on at least 90% of line items?"""
    items = load_table(spark, base_dir, "lineitem").select("l_discount", "l_tax")
    return overall_assessment(range_constant(items, ["l_discount", "l_tax"], 0.0, 0.08))
