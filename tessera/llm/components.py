"""Connected components of an edge table, by alternating large and small stars.

Each round is two grouped minima and two joins, so a node with very many links is split
like any other skewed join key, and the edge table shrinks towards one edge per node.  The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Self-links, repeated links and links with a null end are ignored.  Nodes may be of any
    ordered type.  The lineage is cut each round by a checkpoint in the shared folder.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    state = _state(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = _state(links)
        if now == state:
            return links
        state = now


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal only when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select(F.explode(F.array(F.struct(F.col("node").alias("u"), F.col("component").alias("v")),
                                          F.struct(F.col("component").alias("u"), F.col("node").alias("v")))).alias("e")
                        ).select("e.*")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("m"))
    moved = links.join(least, "node").where("component > m").select(F.col("component").alias("node"),
                                                                    F.col("m").alias("component"))
    return moved.union(least.select("node", "m")).distinct()
