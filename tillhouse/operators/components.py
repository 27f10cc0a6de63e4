"""Connected components of a graph whose nodes are numbers or texts.

Alternates two steps until the links stand still. First every node links its larger neighbours
to its smallest one, then every node links its smaller neighbours to the smallest of them. Each
component shrinks to a star around its smallest node in a number of rounds that grows with the
logarithm of its size. Neighbours are never gathered: a step is an aggregate and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b) but the roots, the smallest of each component."""
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = stars.where("node > root").distinct().checkpoint()
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars
        state = now
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        upper = both.join(smallest, "node").where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("root")
        )
        lowest = upper.groupBy("node").agg(F.min("root").alias("low"))
        lower = upper.join(lowest, "node").where("root > low").select(
            F.col("root").alias("node"), F.col("low").alias("root")
        )
        stars = lower.union(lowest).distinct().checkpoint()
