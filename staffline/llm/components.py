"""Connected components of a large graph, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise; paths shrink until each component is a star
    around its smallest node. A node with many neighbours is a hot join key,
    which adaptive execution splits. Links of a node to itself keep it in the
    result.
    """
    loops = links.filter("a = b").select("a", "b")
    stars = stage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        smallest = smallest.select("of", F.least("of", "least").alias("least"))
        larger = both.filter("b > a").join(smallest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stage(larger.distinct(), "component-links")
        smallest = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, F.col("a") == F.col("of")).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = stage(smaller.select("link.*").filter("a != b").distinct(), "component-links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
