"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.storage import saved


def _mark(edges: DataFrame) -> tuple:
    """Row count and order-free digest of an edge table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the integer edges ``a, b``; a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest one (large star), then every node hands its smaller
    neighbours the smallest of them (small star).  The edge table does not
    grow, and ends as one star per component after a number of rounds that
    grows with the logarithm of the graph's size.  Smallest neighbours are
    stored before they are joined back, so that the partition of a node with
    very many neighbours can be split.  Edges with a null end are ignored; a
    node linked only with itself is a component of its own.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    own = known.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
    current = known.where(F.col("a") != F.col("b"))
    current = current.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = saved(current, "components")
    mark = _mark(current)
    while True:
        both = current.union(current.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.min("b").alias("least")), "components")
        large = both.join(least, "a").where(F.col("b") > F.col("a"))
        large = saved(large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "components")
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "components")
        small = large.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = saved(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        before, mark = mark, _mark(current)
        if mark == before:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    heads = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    linked = stars.union(heads)
    return linked.union(own.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))
