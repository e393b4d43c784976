"""Connected components of a graph held as an edge table.

Alternates two steps until the edges form stars. The large star links every
larger neighbour of a node to the smallest node it knows; the small star does
the same for the smaller neighbours. Both keep reachability as it is, and the
graph ends as one star per component, centred on its smallest node. The number
of rounds follows the logarithm of the longest chain (none if the edges are stars
already), and each round's edges are at most those of the round before plus one
per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import saved


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has either one edge to a smaller node or only edges to larger ones."""
    ends = edges.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.col("down") + F.col("up") > 1)).first()[0] == 0


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node reachable.

    Edges may repeat, run in either direction or join a node to itself; those
    with a null end link nothing. Nodes may be of any type that Spark orders.
    """
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                         F.col(left).isNotNull() & F.col(right).isNotNull()).toDF("u", "v", "_whole")
    loops = saved(pairs.filter("_whole").select("u", "v").distinct(), "components")
    current = loops.filter("u <> v")
    while not _are_stars(current):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
        large = (both.filter("v > u").join(nearest, "u")
                 .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())
        large = saved(large, "components")
        smallest = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = (large.join(smallest, "u").filter("v <> _m").select(F.col("v").alias("u"), F.col("_m").alias("v"))
                 .unionByName(smallest.select("u", F.col("_m").alias("v"))).distinct())
        current = saved(small, "components")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.filter("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
