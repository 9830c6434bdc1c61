"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: each linked node of `links` (a, b) with the smallest node it can reach.

    Links are replaced by links to ever smaller neighbours until all nodes of a
    component point to its smallest one. The number of links never grows, and it takes
    about as many steps as the logarithm of the component's size. Links of a node to
    itself, repeated links and links with null ends count for nothing.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = links.where("a <> b").select(high, low).distinct().checkpoint()
    state = None
    while True:
        # Each node's larger neighbours are linked to its smallest neighbour, or to itself.
        both = links.union(links.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = links.select(F.col("low").alias("node"), "high").join(least, "node")
        larger = larger.select("high", F.col("least").alias("low")).distinct()
        # Each node's smaller neighbours, and the node, are linked to the smallest of them.
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = smaller.union(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
