"""Address-in-block matching: the range join behind the country reports.

Spark has no range join, and a ``BETWEEN`` join condition is planned as a
cartesian product.  The join is rewritten as an equi-join instead: every
address is fanned out to each prefix length that occurs among the blocks
(at most 33) with its value masked at that length, and then joined to the
blocks on (prefix length, masked address), packed into one ``long``.  Only true matches come out,
so nested, overlapping and repeated blocks each give their own row.

Physical strategy, chosen from the estimated size of the prepared block side:

* **broadcast** - the blocks fit the broadcast limit: the fan-out is probed
  against a hash table on every executor and never shuffled; a hot address
  costs nothing extra.
* **shuffle** - larger block tables: the distinct addresses (combined
  map-side, so a hot address becomes one row) are fanned out and joined to
  the blocks by a shuffle join, and the rows are joined back on the address
  value.  Adaptive execution splits the partition of a hot address.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import addresses as A

# Conf key for the largest block table, in estimated bytes, that is broadcast to executors.
BROADCAST_BYTES_CONF = "cartlens.geo.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def parse_networks(blocks: DataFrame, network_col: str = "network", strict: bool = True) -> DataFrame:
    """Add ``network_ip`` (base value, not masked) and ``network_size``.

    With ``strict`` the job fails on a network that is not ``a.b.c.d/n``
    with octets 0-255 and n 0-32; otherwise such rows get nulls.
    """
    net = F.col(network_col)
    ip = A.network_base_value(net)
    size = A.network_size(net)
    if strict:
        bad = F.raise_error(F.concat(F.lit("malformed network: "), F.coalesce(net, F.lit("NULL"))))
        ip = F.when(A.is_valid_cidr(net), ip).otherwise(bad.cast("long"))
    return blocks.withColumn("network_ip", ip).withColumn("network_size", size)


def matchable_blocks(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Blocks that can match an address: well formed, no host bits in the base.

    A base with bits set below its prefix never equals a masked address, so
    such rows (and malformed strings) are dropped before the join.
    """
    parsed = parse_networks(blocks, network_col, strict=False)
    base, size = F.col("network_ip"), F.col("network_size")
    return parsed.where(base.isNotNull() & (A.masked_value(base, size) == base))


def named_country(country: str = "country_name") -> Column:
    """Predicate for a location that names a country: not null, not empty."""
    return F.col(country).isNotNull() & (F.col(country) != "")


def located_blocks(blocks: DataFrame, locations: DataFrame, location_cols: Sequence[str] = ("country_name",),
                   keep_unnamed: bool = False) -> DataFrame:
    """Matchable blocks joined to their location, by ``geoname_id``.

    Rows whose location has a null or empty ``country_name`` are dropped
    unless ``keep_unnamed``.  The location table is a fixed-size dimension.
    """
    wanted = ["geoname_id", *dict.fromkeys([*location_cols, "country_name"])]
    locs = locations.select(*wanted)
    if not keep_unnamed:
        locs = locs.where(named_country())
    return matchable_blocks(blocks).join(locs, "geoname_id", "inner")


def with_address_value(df: DataFrame, ip_col: str, name: str) -> DataFrame:
    """Add the unsigned value of an address column (null when malformed).

    The address is split once in a projection of its own, which the
    optimizer keeps separate because its result is used several times.
    """
    parts = f"{name}__octets"
    split = df.select("*", A.octets(ip_col).alias(parts))
    return split.select(*[F.col(c) for c in df.columns], A.value_of_octets(ip_col, parts).alias(name))


def expand_prefixes(df: DataFrame, value_col: str, lengths: Sequence[int]) -> DataFrame:
    """One row per input row and prefix length, with the address masked.

    Adds ``network_size`` and ``masked_ip``.  Rows whose value is null give
    no rows: they explode a null array instead of passing a filter, so the
    optimizer has no predicate on the value to push back into the parse.
    The lengths are literals, so the fan-out is a ``Generate`` of a
    constant array inside generated code.
    """
    lengths = sorted(set(lengths))
    if not lengths:
        return df.where(F.lit(False)).select(
            "*", F.lit(None).cast("int").alias("network_size"), F.lit(None).cast("long").alias("masked_ip"))
    pairs = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(A.mask_for(n)).cast("long").alias("m"))
                      for n in lengths])
    value = F.col(value_col)
    fanned = df.select("*", F.explode(F.when(value.isNotNull(), pairs)).alias("__p"))
    return fanned.select(*[F.col(c) for c in df.columns], F.col("__p.n").alias("network_size"),
                         value.bitwiseAND(F.col("__p.m")).alias("masked_ip"))


@dataclass
class BlockIndex:
    """Prepared block side of the address join.

    ``blocks`` holds ``network_size``, ``network_ip`` and any payload
    columns; ``lengths`` the prefix lengths present; ``broadcast`` whether
    the estimated bytes fit the broadcast limit.
    """

    blocks: DataFrame
    lengths: list[int]
    broadcast: bool

    @classmethod
    def build(cls, blocks: DataFrame, payload: Sequence[str], max_bytes: int | None = None) -> BlockIndex:
        """Prepare the block side and check its size.

        One small job over the block table collects the prefix lengths
        present and estimates the bytes a broadcast would hold (key, row
        overhead and payload, text by its UTF-8 length).
        """
        spark = blocks.sparkSession
        if max_bytes is None:
            max_bytes = int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
        keyed = blocks.select("network_size", "network_ip", *payload)
        types = dict(keyed.dtypes)
        width = F.lit(24).cast("long")
        for column in payload:
            width = width + (F.coalesce(F.octet_length(column), F.lit(0)) + F.lit(8)
                             if types[column] == "string" else F.lit(8))
        summary = keyed.agg(F.collect_set("network_size").alias("lengths"),
                            F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
        return cls(keyed, sorted(summary["lengths"]), int(summary["bytes"]) <= max_bytes)

    def _keyed(self) -> DataFrame:
        payload = [c for c in self.blocks.columns if c not in ("network_size", "network_ip")]
        keyed = self.blocks.select(_packed_key("network_size", "network_ip").alias("__key"), *payload)
        return F.broadcast(keyed) if self.broadcast else keyed

    def match_values(self, df: DataFrame, value_col: str) -> DataFrame:
        """Every (row, block row) pair for rows that already have a numeric address."""
        fan = _keyed_fanout(df, self.lengths, value_col)
        return fan.join(self._keyed(), "__key").drop("__key")

    def match(self, df: DataFrame, ip_col: str = "client_ip", how: str = "inner") -> DataFrame:
        """Every (row of ``df``, block row) pair whose block holds the address.

        Returns the columns of ``df`` plus the payload columns of the blocks.
        Rows with a null or malformed address match nothing; with
        ``how="left"`` rows without any match are kept once, payload null.

        Both sides are joined on one ``long`` that packs the prefix length
        and the masked address, so the hash join uses Spark's long-keyed
        hash relation.
        """
        payload = [c for c in self.blocks.columns if c not in ("network_size", "network_ip")]
        rows = with_address_value(df, ip_col, "__ip")
        if how == "inner":
            if self.broadcast or df.isStreaming:
                # A stream joins each micro-batch's fan-out to the static blocks.
                return self.match_values(rows, "__ip").select(*df.columns, *payload)
        elif how != "left":
            raise ValueError(f"unsupported join type {how!r}")
        # Match each distinct address once, then join the rows back on the
        # address value.  The distinct step combines a hot address map-side.
        # Rows without a valid address stay out of the join.
        valid = rows.where(F.col("__ip").isNotNull())
        hits = self.match_values(valid.select("__ip").distinct(), "__ip").select("__ip", *payload)
        matched = valid.join(hits, "__ip", how).select(*df.columns, *payload)
        if how == "inner":
            return matched
        types = dict(self.blocks.dtypes)
        return matched.unionByName(rows.where(F.col("__ip").isNull()).select(
            *df.columns, *[F.lit(None).cast(types[c]).alias(c) for c in payload]))


def _packed_key(size: str, value: str) -> Column:
    """Prefix length and a 32-bit masked address packed into one long."""
    return F.shiftleft(F.col(value), 6).bitwiseOR(F.col(size).cast("long"))


def _keyed_fanout(rows: DataFrame, lengths: Sequence[int], value_col: str) -> DataFrame:
    fan = expand_prefixes(rows, value_col, lengths)
    return fan.select(*[F.col(c) for c in rows.columns], _packed_key("network_size", "masked_ip").alias("__key"))


def cidr_join(df: DataFrame, blocks: DataFrame, ip_col: str = "client_ip",
              block_cols: Sequence[str] = ("network", "geoname_id")) -> DataFrame:
    """Match each row to every block containing its address.

    ``blocks`` is a raw block table with a ``network`` column; malformed
    blocks and bases with host bits set match nothing.
    """
    index = BlockIndex.build(matchable_blocks(blocks), list(block_cols))
    return index.match(df, ip_col)


def locate(df: DataFrame, blocks: DataFrame, locations: DataFrame,
           location_cols: Sequence[str] = ("country_name",), block_cols: Sequence[str] = (),
           ip_col: str = "client_ip", keep_unnamed: bool = False) -> DataFrame:
    """Match rows to blocks that lead to a named country, adding location columns.

    A row counts once per matching block row; overlapping and repeated blocks
    count again.  Rows with null or malformed addresses are dropped.
    """
    located = located_blocks(blocks, locations, location_cols, keep_unnamed)
    payload = list(dict.fromkeys([*block_cols, *location_cols]))
    return BlockIndex.build(located, payload).match(df, ip_col)
