"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.sources.lake import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Name each node's component by its smallest node.

    ``links`` has two bigint columns, ``a`` and ``b``; links with a null end
    are left out.  Returns ``node`` and ``component`` for every node that has a link to
    another one.  Each pass hangs all neighbours of a node under the smallest
    of them, first those above the node, then those below it, so long chains
    shorten by a factor per pass.  Neighbour lists are never gathered, only
    their minimum, and each pass is cut off by a written table.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a <> b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(
            below.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
