"""Groups of nodes that are tied together by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import staged


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b`` of one orderable type).

    ``root`` is the smallest node that can be reached.  Every node points at a smaller one; in each pass
    its neighbours are pointed at the smallest node among them, which about halves the length of
    chains.  A hub's links are pre-aggregated, and every pass is written to the work folder.
    Links with a null end, or from a node to itself, are passed over.
    """
    def downward(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def gathered(df: DataFrame) -> DataFrame:
        """Each node's smaller neighbours pointed at the smallest of them."""
        least = df.groupBy("a").agg(F.min("b").alias("least"))
        return downward(df.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))

    def spread(df: DataFrame) -> DataFrame:
        """Each node's larger neighbours pointed at its smallest neighbour."""
        least = df.groupBy("a").agg(F.min("b").alias("least"))
        held = df.join(least.withColumnRenamed("a", "b"), "b", "left")
        return downward(held.select("a", F.coalesce("least", "b").alias("b")))

    current, before = staged(downward(links), "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        current = staged(gathered(spread(current)), "links")
