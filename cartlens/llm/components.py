"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import staged


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it.

    ``edges`` has ``a`` and ``b``.  With ``larger_only`` a node hands on its
    larger neighbours, seen from both ends; otherwise the smaller ones and itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    joined = both.join(smallest, "a")
    if larger_only:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    links = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return links.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, long).

    ``component`` is the smallest node reachable.  Alternating large-star and
    small-star steps shrink every component to a star around it; each
    round is written to the shared work folder.  Self-links are ignored.
    """
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = staged(links, "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        # Every edge of the large-star step leads from a larger to a smaller node.
        links = staged(_point_to_smallest(_point_to_smallest(links, True), False), "links")
