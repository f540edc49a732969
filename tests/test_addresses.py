"""Address and CIDR expressions: conversions, edge cases and properties."""

from __future__ import annotations

import ipaddress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.functions import addresses as A
from cartlens.operators.cidr import parse_networks, with_address_value

# CIDR text, unsigned base value, the same read as a signed 32-bit int: around the sign change and others.
CONVERSIONS = [(f"{ip}/{size}", int(ip), int(ip) - (1 << 32) * (int(ip) >> 31)) for ip, size in [
    (ipaddress.IPv4Address(value), size) for value, size in
    [(0, 0), (7, 32), (0x0A141E28, 9), (0x7FFFFFFE, 31), (0x80000001, 17), (0xC0A80A0A, 24), (0xFFFFFFFF, 1)]]]

# Address, prefix length, expected subnet, for every length.
MASKS = [(ip, n, str(ipaddress.ip_network(f"{ip}/{n}", strict=False).network_address))
         for ip in ("201.77.90.173", "54.219.165.86") for n in range(33)]

INVALID = ["1.2.3", "1.2.3.4.5", "a.b.c.d", "", "::1", "256.18.1.0", " 10.1.2.3", "10.1.2.3 ",
           "10.1.2.3\n", "1..2.3", "-1.2.3.4", "1.2.3.4/24", "１.2.3.4"]


def test_network_conversions(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CONVERSIONS], "network string")
    rows = parse_networks(df).select("network", "network_ip", "network_size",
                                     A.signed32("network_ip").alias("signed")).collect()
    got = {r.network: (r.network_ip, r.signed, r.network_size) for r in rows}
    for cidr, unsigned, signed in CONVERSIONS:
        assert got[cidr] == (unsigned, signed, int(cidr.split("/")[1]))


def test_prefix_sizes(spark):
    df = spark.createDataFrame([(f"9.8.7.6/{n}",) for n in (0, 5, 19, 32)], "network string")
    assert [r[0] for r in df.select(A.network_size("network")).collect()] == [0, 5, 19, 32]


def test_masks(spark):
    df = spark.createDataFrame([(ip, n) for ip, n, _ in MASKS], "ip string, n int")
    out = df.select("ip", "n", A.dotted(A.masked_value(A.address_value("ip"), F.col("n"))).alias("s")).collect()
    for row, (_, _, expected) in zip(out, MASKS):
        assert row.s == expected
    for ip, n, expected in MASKS[::11]:
        literal = spark.range(1).select(A.dotted(A.masked_value(A.address_value(F.lit(ip)), n))).first()[0]
        assert literal == expected


def test_malformed_addresses_are_invalid_and_null_is_null(spark):
    rows = [(s,) for s in INVALID] + [(None,)]
    df = spark.createDataFrame(rows, "ip string")
    out = with_address_value(df, "ip", "v").select("ip", "v", A.is_valid_address("ip").alias("ok")).collect()
    for r in out:
        assert r.v is None
        assert r.ok is (None if r.ip is None else False)


def test_strict_network_parse_fails_on_malformed(spark):
    df = spark.createDataFrame([("10.0.0.0/8",), ("10.300.7.0/12",)], "network string")
    with pytest.raises(Exception, match="malformed network"):
        parse_networks(df).collect()
    bad_length = spark.createDataFrame([("10.0.0.0/33",)], "network string")
    with pytest.raises(Exception, match="malformed network"):
        parse_networks(bad_length).collect()


addresses = st.integers(min_value=0, max_value=(1 << 32) - 1)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(addresses, st.integers(min_value=0, max_value=32)), min_size=1, max_size=40))
def test_value_and_mask_agree_with_ipaddress(spark, pairs):
    rows = [(str(ipaddress.IPv4Address(v)), n) for v, n in pairs]
    df = spark.createDataFrame(rows, "ip string, n int")
    out = with_address_value(df, "ip", "v").select(
        "ip", "n", "v", A.masked_value("v", F.col("n")).alias("m"),
        A.dotted("v").alias("d"), A.signed32("v").alias("s")).collect()
    for r in out:
        expected = int(ipaddress.IPv4Address(r.ip))
        assert r.v == expected and r.d == r.ip
        assert r.m == int(ipaddress.IPv4Network(f"{r.ip}/{r.n}", strict=False).network_address)
        assert r.s == (expected - (1 << 32) if expected >= 1 << 31 else expected)


blocks_strategy = st.lists(st.tuples(addresses, st.integers(min_value=0, max_value=32)), min_size=0, max_size=12)


@settings(max_examples=20, deadline=None)
@given(blocks_strategy, st.lists(addresses, min_size=1, max_size=30))
def test_address_join_agrees_with_ipaddress(spark, blocks, ips):
    from cartlens.operators.cidr import cidr_join
    nets = [f"{ipaddress.IPv4Address(v)}/{n}" for v, n in blocks]
    block_df = spark.createDataFrame([(net, i) for i, net in enumerate(nets)] or [("1.1.1.1/32", -1)],
                                     "network string, geoname_id int")
    if not nets:
        block_df = block_df.where("false")
    rows = spark.createDataFrame([(str(ipaddress.IPv4Address(v)),) for v in ips], "client_ip string")
    got = sorted((r.client_ip, r.geoname_id) for r in cidr_join(rows, block_df).collect())
    expected = sorted((str(ipaddress.IPv4Address(v)), i) for v in ips for i, net in enumerate(nets)
                      if _clean(net) and ipaddress.IPv4Address(v) in ipaddress.IPv4Network(net, strict=False))
    assert got == expected


def _clean(net: str) -> bool:
    """A block whose base has no host bits set (others hold nothing)."""
    return str(ipaddress.IPv4Network(net, strict=False)) == net
