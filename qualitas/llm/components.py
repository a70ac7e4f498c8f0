"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest reachable node, for every node in ``links`` (a, b).

    Links are redrawn towards smaller nodes, first those to larger neighbours, then those to
    smaller ones, until every node hangs on the smallest of its component. No node's neighbours
    are ever gathered; only their minimum is.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").filter("a <> b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Each node now links to smaller ones only.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
