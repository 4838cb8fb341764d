"""Connected components of a graph given as links, however long its chains.

Every round replaces links by links to smaller nodes: first each node hands its larger
neighbours to its smallest one, then its smaller neighbours. Distances shrink
geometrically, so a chain of n nodes needs about log n rounds, and the loop runs until
nothing changes. No round emits pairs within a group; a hub's links are spread over
tasks by its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours (as given, v per u) to its smallest neighbour or itself."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest node.

    Links with a null end are ignored; a node linked only with itself is its own component.
    """
    checkpoint_root(links.sparkSession)
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    edges = given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_stars(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(edges.where("u = v")).distinct())
        small = _stars(large)
        edges = (small.select("u", F.col("m").alias("v"))
                 .union(small.where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select("u", "v").union(edges.select("v", "v")).groupBy(F.col("u").alias("node")).agg(
        F.min("v").alias("component"))
