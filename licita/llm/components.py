"""Connected components of a link table, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.tables import staged


def connected(links: DataFrame) -> DataFrame:
    """Columns `node` and `root` for every node of `links` (`a`, `b`): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on its smallest neighbour. Each pair of steps
    shortens paths by half or more, and no node's neighbours are gathered in a
    task. Nodes whose only links lead to themselves don't appear.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = staged(smaller.where("a != b").distinct())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                after.select("b", "b").distinct()
            )
        edges = after
