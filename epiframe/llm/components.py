"""Connected components of a large edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.sources.workspace import stored


def _with_least(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Each edge with the least node among its source and the source's neighbours.

    The least nodes are written first, so that the join reads two plain tables and Spark can
    split a source that holds a large part of all edges.
    """
    least = edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return edges.join(stored(least, folder, name), "src")


def _large_star(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Link every larger neighbour of a node to the least node of the neighbourhood."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        _with_least(both, folder, name)
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    linked = _with_least(edges, folder, name)
    smaller = linked.where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return smaller.union(linked.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of an edge table ``(src, dst)``.

    The root is the least node of the component.  Edges may repeat, point
    either way or loop; edges with a null end are ignored, and a node that has only loops is not
    returned.  Every step's edges are written below ``folder``; nothing but a
    count and a checksum reaches the driver.
    """
    current = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        edges["src"].isNotNull() & edges["dst"].isNotNull() & (edges["src"] != edges["dst"])
    )
    current = stored(current.distinct(), folder, "edges-0")
    before, step = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(
                current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
            )
        before, step = state, step + 1
        large = stored(_large_star(current, folder, f"large-low-{step}"), folder, f"large-{step}")
        current = stored(_small_star(large, folder, f"small-low-{step}"), folder, f"edges-{step}")
