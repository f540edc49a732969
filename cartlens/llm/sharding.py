"""Split documents into shards of near-equal bytes, keeping equal texts together.

Documents with equal texts form an atomic group.  Groups are ordered by a
hash of their text and folded into a fixed number of units, so the driver
plans over at most ``units`` sums whatever the size of the corpus.  The
smallest shard capacity for which a greedy left-to-right fill needs no more
than the wanted number of shards is found by binary search, and the units
are cut there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

UNITS = 1 << 16
ROWS_PER_CELL = 1 << 16
MIN_CELLS = 256


def fill_shards(sizes: np.ndarray, capacity: int) -> list[int]:
    """End positions of shards filled from the left with at most ``capacity`` each."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends, at = [], 0
    while at < len(sizes):
        at = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
        ends.append(at)
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """End positions of at most ``shards`` contiguous parts whose largest sum is smallest."""
    if not len(sizes):
        return []
    low, high = int(sizes.max()), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(fill_shards(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return fill_shards(sizes, low)


@dataclass
class ShardPlan:
    """Which shard every unit goes to: a few heavy units by name, the others by range."""

    heavy: dict[int, int]
    starts: list[int]  # first unit of every shard after the heavy ones, in order

    def shard(self, unit: Column) -> Column:
        first = len(self.heavy)
        by_range = F.lit(first)
        for start in self.starts[1:]:
            by_range = by_range + (unit >= start).cast("int")
        out = by_range
        for heavy, shard in self.heavy.items():
            out = F.when(unit == heavy, F.lit(shard)).otherwise(out)
        return out.cast("int")


def plan_shards(units: np.ndarray, sizes: np.ndarray, shards: int) -> ShardPlan:
    """Plan over unit numbers and their sizes.

    A unit larger than an even share of what is left gets a shard of its own,
    largest first, so that one very large group leaves no shard empty.
    """
    order = np.argsort(-sizes, kind="stable")
    left, heavy = int(sizes.sum()), {}
    for i in order:
        if len(heavy) == shards - 1 or sizes[i] * (shards - len(heavy)) <= left:
            break
        heavy[int(units[i])] = len(heavy)
        left -= int(sizes[i])
    rest = ~np.isin(units, list(heavy))
    by_number = np.argsort(units[rest])
    ordered, ordered_sizes = units[rest][by_number], sizes[rest][by_number]
    cuts = minimax_cuts(ordered_sizes, shards - len(heavy))
    return ShardPlan(heavy, [int(ordered[start]) for start in [0, *cuts[:-1]]] if cuts else [])


def shard_documents(docs: DataFrame, shards: int = 16, units: int = UNITS) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every document.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), shard
    sizes are near equal, and ``slot`` numbers the rows of a shard from 0
    without gaps.  Equal texts, null ones too, share a shard.  Columns of ``docs`` with one of
    these three names are replaced; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = (docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
             .withColumn("__unit", F.pmod(F.xxhash64("text"), F.lit(units)).cast("int")))
    sums = sized.groupBy("__unit").agg(F.sum("size"), F.count(F.lit(1))).collect()
    numbers = np.array([r[0] for r in sums], dtype=np.int64)
    plan = plan_shards(numbers, np.array([r[1] for r in sums], dtype=np.int64), shards)
    cells = max(MIN_CELLS, sum(r[2] for r in sums) // ROWS_PER_CELL)
    placed = (sized.withColumn("shard", plan.shard(F.col("__unit")))
              .withColumn("__cell", F.pmod(F.xxhash64("doc_id", "text"), F.lit(cells)).cast("int"))
              .drop("__unit"))
    # Rows are numbered inside small cells of a shard, after the rows of the cells before.
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "__cell").agg(F.count(F.lit(1)).alias("__rows"))
               .select("shard", "__cell", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")))
    inside = F.row_number().over(Window.partitionBy("shard", "__cell").orderBy("doc_id", "size")) - 1
    numbered = placed.withColumn("__inside", inside)
    return (numbered.join(offsets, ["shard", "__cell"])
            .withColumn("slot", F.col("__before") + F.col("__inside"))
            .select(*[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents, with each text's CRC-32."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    docs = docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
