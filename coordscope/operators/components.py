"""Connected components of a graph given as a table of links.

Alternates two steps that pull every node towards the smallest node it can see: first each node
hands its smallest neighbour to its larger neighbours, then each node and its smaller neighbours
attach to the smallest of them. The links shrink to one star per component within a few
passes, also for long chains, and no pass runs once they have. Every pass is a set of joins and
aggregations; a node with very many links is pre-aggregated, and adaptive execution splits its
side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.operators.stats import shuffled, splittable


def _are_stars(edges: DataFrame) -> bool:
    """True when every node has one link at most to a smaller node, and that one has none: nothing is left to do."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end")).select("end.*")
    links = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return links.where("down > 1 or (down = 1 and least = 0)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, of one type).

    ``component`` is the smallest node reachable. Links of a node to itself, repeated links and
    links with a null end are ignored; an empty table gives an empty result.
    """
    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(shuffled(splittable(lowest)), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(shuffled(splittable(lowest)), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
        edges = settle(small, "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.union(hubs)
