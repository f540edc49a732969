"""Operations on the address ranges of CIDR blocks.

Two aligned CIDR ranges are either disjoint or one contains the other, so
overlap questions reduce to containment, which the prefix fan-out of
:mod:`cartlens.operators.cidr` answers with an equi-join.  Unions of
ranges are merged with a windowed sweep over range starts, and merged
ranges are cut back into minimal CIDR blocks with a higher-order
``aggregate`` expression, so every step runs as built-in Spark operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import addresses as A
from .cidr import BlockIndex, expand_prefixes


def block_ranges(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Add ``size``, ``range_start`` and ``range_end`` (exclusive) of each valid block.

    Host bits of the base are ignored: the range is the base masked to its
    prefix.  Malformed networks are dropped.
    """
    net = F.col(network_col)
    size = A.network_size(net)
    start = A.range_start(net)
    width = F.pow(F.lit(2), F.lit(32) - size).cast("long")
    return (blocks.where(A.is_valid_cidr(net))
            .withColumn("size", size).withColumn("range_start", start)
            .withColumn("range_end", start + width))


def overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of distinct network strings whose ranges share an address.

    ``outer`` is the network with the smaller prefix (ties by text), so each
    unordered pair appears once.  Repeated rows give one pair.
    """
    nets = block_ranges(blocks.select("network").distinct())
    index = BlockIndex.build(
        nets.select(F.col("size").alias("network_size"), F.col("range_start").alias("network_ip"),
                    F.col("network").alias("outer"), F.col("size").alias("outer_size")), ["outer", "outer_size"])
    inner = nets.select(F.col("network").alias("inner"), F.col("size").alias("inner_size"),
                        F.col("range_start").alias("__start"))
    fan = expand_prefixes(inner, "__start", index.lengths)
    keyed = index.blocks.withColumnRenamed("network_ip", "masked_ip")
    keyed = F.broadcast(keyed) if index.broadcast else keyed
    pairs = fan.join(keyed, ["network_size", "masked_ip"])
    # The outer range contains the inner one; keep it only when it is the
    # smaller prefix, or the same prefix with a smaller text.
    keep = (F.col("outer") != F.col("inner")) & (
        (F.col("outer_size") < F.col("inner_size"))
        | ((F.col("outer_size") == F.col("inner_size")) & (F.col("outer") < F.col("inner"))))
    return pairs.where(keep).select("outer", "inner").distinct()


def merged_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[range_start, range_end)`` per key.

    A sweep in start order: a range opens a new island when it starts after
    the furthest end seen so far within its key.
    """
    keys = list(keys)
    distinct = ranges.select(*keys, "range_start", "range_end").distinct()
    order = Window.partitionBy(*keys).orderBy("range_start", "range_end")
    seen = F.max("range_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = distinct.withColumn("__new", F.when(seen.isNull() | (F.col("range_start") > seen), 1).otherwise(0))
    island = F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("__island", island).groupBy(*keys, "__island")
            .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"))
            .drop("__island"))


# Greedy cut of [start, end) into aligned blocks: at each step take the
# largest block aligned at the current start that still fits.
_CUT = """
aggregate(sequence(1, 64),
  named_struct('cur', range_start, 'out', cast(array() AS array<struct<start:bigint,width:bigint>>)),
  (acc, i) -> IF(acc.cur >= range_end, acc,
    named_struct(
      'cur', acc.cur + least(IF(acc.cur = 0, 4294967296L, acc.cur & -acc.cur),
                             shiftleft(1L, length(bin(range_end - acc.cur)) - 1)),
      'out', concat(acc.out, array(named_struct(
        'start', acc.cur,
        'width', least(IF(acc.cur = 0, 4294967296L, acc.cur & -acc.cur),
                       shiftleft(1L, length(bin(range_end - acc.cur)) - 1))))))),
  acc -> acc.out)
"""


def cidr_cover(ranges: DataFrame) -> DataFrame:
    """The minimal aligned CIDR blocks covering each ``[range_start, range_end)``.

    Adds ``network`` (``a.b.c.d/n``, first address, no leading zeros) with one
    row per block.
    """
    cut = ranges.withColumn("__block", F.explode(F.expr(_CUT)))
    size = F.lit(33) - F.length(F.bin(F.col("__block.width")))
    return (cut.withColumn("network", F.concat(A.dotted(F.col("__block.start")), F.lit("/"), size.cast("string")))
            .drop("__block"))


def merge_adjacent_blocks(blocks: DataFrame, key: str = "geoname_id") -> DataFrame:
    """Collapse each key's blocks into the smallest set of CIDR blocks with the same union."""
    ranges = block_ranges(blocks.where(F.col(key).isNotNull()).select(key, "network"))
    return cidr_cover(merged_ranges(ranges, [key])).select(key, "network")


def address_space(blocks: DataFrame, key: str) -> DataFrame:
    """Per key: distinct networks and the number of distinct addresses they cover."""
    ranges = block_ranges(blocks.select(key, "network"))
    counted = ranges.groupBy(key).agg(F.count_distinct("network").alias("blocks"))
    covered = (merged_ranges(ranges, [key])
               .groupBy(key).agg(F.sum(F.col("range_end") - F.col("range_start")).alias("addresses")))
    return counted.join(covered, key)
