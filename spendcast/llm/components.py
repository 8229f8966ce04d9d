"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, root), one row per node that has an edge to another node.
    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours too. The
    number of steps grows with the logarithm of the graph, and no step needs a
    node's neighbours in one place. Rows with a null or with a = b link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _distinct(edges.select("a", "b")).checkpoint()
    before = None
    while True:
        links = _to_smallest(links, larger=True)
        links = _to_smallest(links, larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to the smallest among it and its neighbours."""
    if larger:
        seen = links.union(links.select("b", "a"))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return _distinct(seen.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(least.select("a", F.col("m").alias("b"))))
