"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.common import saved


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``edges (node, other)`` with the lowest of each node's neighbours and itself."""
    lowest = (edges.groupBy("node").agg(F.min("other").alias("lowest"))
              .withColumn("lowest", F.least("node", "lowest")))
    return edges.join(lowest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest one."""
    both = edges.union(edges.select("other", "node"))
    return (_with_lowest(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
            .where("node <> other").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    down = edges.select(F.greatest("node", "other").alias("node"),
                        F.least("node", "other").alias("other"))
    near = _with_lowest(down)
    return (near.select(F.col("other").alias("node"), F.col("lowest").alias("other"))
            .union(near.select("node", F.col("lowest").alias("other")))
            .where("node <> other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node that has an edge, with the lowest node
    it is connected to.

    ``edges`` has two bigint columns.  Alternates two star steps until the
    edges no longer change; each round is written to the shared folder, and
    the number of rounds grows with the logarithm of the longest chain.  No
    node's neighbours are gathered in one place.
    """
    a, b = edges.columns
    now = saved(edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
                .where("node <> other").distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                        F.sum(F.xxhash64("other", "node").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = saved(_small_star(_large_star(now)), "components")
    return (now.select("node", F.col("other").alias("component"))
            .union(now.select(F.col("other"), F.col("other")).distinct()))
