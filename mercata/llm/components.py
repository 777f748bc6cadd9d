"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link (a, b) names.

    Rounds of two steps turn every component into a star: larger neighbours of a node are linked to
    its smallest neighbour, then smaller ones are. Each round is checkpointed, so a lost executor
    costs one round at most.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("root"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("root", "node").alias("root"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        stars = (large.join(least, "node").where("root != least").select("root", "least")
                 .union(least).toDF("node", "root").distinct().checkpoint())
        new = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if new == state:
            return stars.withColumnRenamed("root", "component")
        state = new
