"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.sources.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of nodes, in any direction and with repeats.  A node is a value of any type that has an
    order, such as a number or a struct.  Returns node, component.

    Each round links neighbours to the smallest node they share until every component is a star around its smallest
    node, which takes a number of rounds in the order of the logarithm of the longest path.  Every round is one
    aggregation with a map-side step and one join, and is written before the next one starts.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "component-links")
    seen = _signature(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        links = stored(_towards_smallest(both, larger_only=True), "component-links")
        links = stored(_towards_smallest(links, larger_only=False), "component-links")
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select("lo").distinct().select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace the links of each node by links from its neighbours (and itself) to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
    joined = links.join(smallest, "hi")
    if larger_only:
        moved = joined.where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    else:
        moved = joined.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).unionByName(
            smallest.select("hi", F.col("least").alias("lo")))
    return moved.where("hi <> lo").distinct()


def _signature(links: DataFrame) -> tuple:
    """A value that changes when the links change: their number and an order-free hash."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
