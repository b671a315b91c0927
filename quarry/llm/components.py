"""Connected components of a link table, by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node of its component.

    Returns ``node, component``. Alternates two steps until nothing changes:
    every node links its larger neighbours to its smallest one, then links its
    smaller neighbours to the smallest. Each step shrinks the depth of the
    trees, so the number of rounds grows with the logarithm of the longest
    chain. Links stay in Spark; only two totals reach the driver each round.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi"))
        least = both.groupBy("hi").agg(F.min(F.least("hi", "lo")).alias("root"))
        large = (
            both.where(F.col("lo") > F.col("hi"))
            .join(least, "hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
            .union(least.where(F.col("root") < F.col("hi")).select("hi", F.col("root").alias("lo")))
            .distinct()
        )
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        edges = (
            large.join(least, "hi")
            .where(F.col("lo") != F.col("root"))
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
            .union(least.select("hi", F.col("root").alias("lo")))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
