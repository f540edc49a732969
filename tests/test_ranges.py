"""Block range jobs against brute force with Python's ipaddress module."""

from __future__ import annotations

import ipaddress
import itertools

import pandas as pd
from pyspark.sql import functions as F

from cartlens.operators import ranges
from cartlens.plans import addresses

BLOCKS = "network string, geoname_id int"


def _net(text: str) -> ipaddress.IPv4Network:
    return ipaddress.IPv4Network(text, strict=False)


def _overlaps_brute(networks: list[str]) -> set[tuple[str, str]]:
    pairs = set()
    for a, b in itertools.combinations(sorted(set(networks)), 2):
        na, nb = _net(a), _net(b)
        if na.overlaps(nb):
            outer, inner = sorted([a, b], key=lambda s: (_net(s).prefixlen, s))
            pairs.add((outer, inner))
    return pairs


def test_overlapping_blocks_small(spark):
    nets = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "10.1.2.0/24", "10.2.0.0/16", "11.0.0.0/8",
            "10.1.2.3/8", "0.0.0.0/0", "10.1.2.128/25", "192.168.0.0/16"]
    df = spark.createDataFrame([(n, 1) for n in nets], BLOCKS)
    got = {(r.outer, r.inner) for r in ranges.overlapping_blocks(df).collect()}
    assert got == _overlaps_brute(nets)


def test_overlapping_blocks_table(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/network_blocks.parquet")
    got = {(r.outer, r.inner) for r in ranges.overlapping_blocks(blocks).collect()}
    nets = [r.network for r in blocks.select("network").collect()]
    assert got == _overlaps_brute(nets)


def _merge_brute(rows: list[tuple[str, int]]) -> set[tuple[int, str]]:
    out = set()
    by_id: dict[int, list] = {}
    for net, gid in rows:
        if gid is not None:
            by_id.setdefault(gid, []).append(_net(net))
    for gid, nets in by_id.items():
        for merged in ipaddress.collapse_addresses(nets):
            out.add((gid, str(merged)))
    return out


def test_merge_adjacent_blocks_small(spark):
    rows = [("10.0.0.0/25", 1), ("10.0.0.128/25", 1), ("10.0.1.0/24", 1), ("10.0.0.0/26", 1),
            ("10.0.3.0/24", 1), ("0.0.0.0/1", 2), ("128.0.0.0/1", 2), ("10.0.2.7/24", 3),
            ("255.255.255.255/32", 4), ("255.255.255.254/32", 4), ("1.2.3.4/32", None)]
    df = spark.createDataFrame(rows, BLOCKS)
    got = {(r.geoname_id, r.network) for r in ranges.merge_adjacent_blocks(df).collect()}
    assert got == _merge_brute(rows)
    again = {(r.geoname_id, r.network) for r in ranges.merge_adjacent_blocks(ranges.merge_adjacent_blocks(df)).collect()}
    assert again == got


def test_merge_adjacent_blocks_table(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/network_blocks.parquet")
    rows = [(r.network, r.geoname_id) for r in blocks.select("network", "geoname_id").collect()]
    got = {(r.geoname_id, r.network) for r in ranges.merge_adjacent_blocks(blocks).collect()}
    assert got == _merge_brute(rows)


def test_cidr_cover_of_odd_ranges(spark):
    df = spark.createDataFrame([(1, 5, 300), (2, 0, 1 << 32), (3, 7, 8)], "k int, range_start long, range_end long")
    got = {(r.k, r.network) for r in ranges.cidr_cover(df).collect()}
    expected = set()
    for k, s, e in [(1, 5, 300), (2, 0, 1 << 32), (3, 7, 8)]:
        for n in ipaddress.summarize_address_range(ipaddress.IPv4Address(s), ipaddress.IPv4Address(e - 1)):
            expected.add((k, str(n)))
    assert got == expected


def test_country_address_space(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/network_blocks.parquet")
    locations = spark.read.parquet(f"{sf001}/locations.parquet")
    got = {r.country_name: (r.blocks, r.addresses)
           for r in addresses.country_address_space(blocks, locations).collect()}
    b = blocks.select("network", "geoname_id").toPandas()
    loc = locations.select("geoname_id", "country_name").toPandas()
    loc = loc[loc["country_name"].notna() & (loc["country_name"] != "")]
    merged = b.merge(loc, on="geoname_id")
    expected = {}
    for country, group in merged.groupby("country_name"):
        nets = [n for n in set(group["network"]) if str(_net(n)) == n]  # bases without host bits
        if nets:
            covered = sum(x.num_addresses for x in ipaddress.collapse_addresses(_net(n) for n in nets))
            expected[country] = (len(nets), covered)
    assert got == expected
