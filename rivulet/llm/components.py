"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def _attach(links: DataFrame, to_larger: bool) -> DataFrame:
    """Hang neighbours onto the smallest one: the larger neighbours of each node, or its smaller ones."""
    if to_larger:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
        moved = both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = (links.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.withColumnRenamed("least", "low")))
    return moved.distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is connected with.

    Nodes are numbers; those without an edge to another node don't appear. Alternating star steps keep
    the number of edges from growing and need a few rounds even for long chains. A node with very many
    edges is handled by partial aggregation and by joins that Spark can split. Each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(high, low) as decimal(38, 0)))")).first()
        if state == before or not state[0]:
            break
        before = state
        links = _attach(_attach(links, True), False).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
