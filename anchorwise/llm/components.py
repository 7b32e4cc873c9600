"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links a and b.

    Alternates two steps: every node passes its smallest neighbour on to its larger ones,
    then to its smaller ones, until all links of a component end at its smallest node
    (Kiveris et al., 2014).  Each step is an aggregate and a join, and written before the next.
    Nodes without links do not appear.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        met = pairs.join(least, "a")
        moved = met.where("b > a" if larger else "b < a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved if larger else moved.unionByName(least.select("a", F.col("m").alias("b")))

    def both(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        spread = star(both(current), True)
        current = stored(star(spread.where("a > b"), False).where("a > b").distinct(), "links")
        total = current.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if tuple(total) == state:
            break
        state = tuple(total)
    pairs = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component")).distinct()
