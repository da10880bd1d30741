"""Connected components of links between any two keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, write: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b); roots are shared within a component.

    Each round, every node joins the neighbour that a fresh hash puts first, and
    the links are redrawn between the joined nodes.  The number of links shrinks
    geometrically, also along chains, until none is left.  `write(df, name)`
    stores a round's table and returns it read back.
    """
    edges = links.select("a", "b")
    member = write(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
                   .withColumn("root", F.col("node")), f"{name}_members_0")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        joined = write(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                       .select("a", F.least("best", rank("a")).getField("node").alias("to")), f"{name}_joined_{turn}")
        edges = write(edges.join(joined, "a").select(F.col("to").alias("x"), "b")
                      .join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                      .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                      f"{name}_links_{turn}")
        member = write(member.join(joined.withColumnRenamed("a", "root"), "root", "left")
                       .select("node", F.coalesce("to", "root").alias("root")), f"{name}_members_{turn}")
    return member
