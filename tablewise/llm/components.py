"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links of ``a`` and ``b``.

    Every round links each node's neighbours to the smallest of them and then lets links point
    to the smallest neighbour alone, which shortens long chains by half and keeps the number of
    links from growing.  Nothing is collected; a node with very many links is pre-aggregated.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(small_least, "a").where("b <> least").select("b", "least")
                 .union(small_least.select("a", "least")).toDF("a", "b").where("a <> b").distinct())
        new = cut_lineage(small)
        # Done when all links are stars: every node has one smaller neighbour, and that one has none.
        if (new.count() == edges.count() and not new.exceptAll(edges).take(1)) or not new.take(1):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = new
