"""Address and block-table jobs: encoding, masking, validation and block audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..operators import ranges
from ..operators.cidr import matchable_blocks, named_country, parse_networks


def encode_addresses(purchases: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Every distinct address with its unsigned value and whether it is valid."""
    ips = purchases.select(ip_col).distinct()
    return ips.select(ip_col, A.address_value(ip_col).alias("ip_value"), A.is_valid_address(ip_col).alias("valid"))


def mask_addresses(purchases: DataFrame, size: int = 24, ip_col: str = "client_ip") -> DataFrame:
    """Every distinct valid address with its subnet at prefix length ``size``."""
    ips = purchases.select(ip_col).where(A.is_valid_address(ip_col)).distinct()
    subnet = A.masked_value(A.address_value(ip_col), size)
    return ips.select(ip_col, A.dotted(subnet).alias("subnet"), subnet.alias("subnet_value"))


def invalid_address(ip_col: str = "client_ip") -> F.Column:
    """A non-null address that is not valid (null passes)."""
    return F.col(ip_col).isNotNull() & ~A.is_valid_address(ip_col)


def require_valid_addresses(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """``df`` unchanged, but evaluating it fails on the first malformed address."""
    error = F.raise_error(F.concat(F.lit("malformed address: '"), F.col(ip_col), F.lit("'")))
    checked = F.when(invalid_address(ip_col), error.cast("string")).otherwise(F.col(ip_col))
    return df.withColumn(ip_col, checked)


def split_invalid_addresses(df: DataFrame, ip_col: str = "client_ip") -> tuple[DataFrame, DataFrame]:
    """(rows with a valid or null address, rows with a malformed one)."""
    bad = invalid_address(ip_col)
    return df.where(~bad), df.where(bad)


def invalid_address_report(rejected: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """One row per distinct malformed address with its number of rows."""
    return rejected.groupBy(ip_col).agg(F.count(F.lit(1)).alias("rows"))


def distinct_prefix_lengths(blocks: DataFrame) -> DataFrame:
    """Distinct prefix lengths of the blocks with their number of rows."""
    size = F.substring_index(F.col("network"), "/", -1).try_cast("int")
    return blocks.groupBy(size.alias("network_size")).agg(F.count(F.lit(1)).alias("blocks"))


def strict_parse_networks(blocks: DataFrame) -> DataFrame:
    """Join keys of every block row; the job fails on a malformed network."""
    return parse_networks(blocks.select("network", "geoname_id"), strict=True)


def country_address_space(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country: distinct networks and distinct addresses covered, overlaps once."""
    named = locations.select("geoname_id", "country_name").where(named_country())
    clean = matchable_blocks(blocks.select("network", "geoname_id")).join(named, "geoname_id")
    return ranges.address_space(clean, "country_name")


DISTINCT_PREFIX_LENGTHS_SQL = """
SELECT CAST(split_part(network, '/', 2) AS INTEGER) AS network_size, count(*) AS blocks
FROM network_blocks GROUP BY 1
"""

_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

ENCODE_ADDRESSES_SQL = rf"""
SELECT client_ip,
       CASE WHEN regexp_full_match(client_ip, '{_ADDRESS}') THEN
         CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
         + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
         + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_value,
       regexp_full_match(client_ip, '{_ADDRESS}') AS valid
FROM (SELECT DISTINCT client_ip FROM purchases)
"""

MASK_ADDRESSES_SQL = rf"""
WITH v AS (SELECT client_ip,
                  ((CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
                   + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
                   + CAST(split_part(client_ip, '.', 4) AS BIGINT)) >> 8) << 8 AS subnet_value
           FROM (SELECT DISTINCT client_ip FROM purchases WHERE regexp_full_match(client_ip, '{_ADDRESS}')))
SELECT client_ip,
       concat_ws('.', subnet_value >> 24, (subnet_value >> 16) & 255, (subnet_value >> 8) & 255,
                 subnet_value & 255) AS subnet,
       subnet_value
FROM v
"""

VALIDATE_ADDRESSES_SQL = rf"""
SELECT client_ip, count(*) AS rows FROM purchases
WHERE client_ip IS NOT NULL AND NOT regexp_full_match(client_ip, '{_ADDRESS}')
GROUP BY client_ip
"""

PARSE_NETWORKS_SQL = """
SELECT network, geoname_id,
       CAST(split_part(network, '.', 1) AS BIGINT) * 16777216
       + CAST(split_part(network, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(network, '.', 3) AS BIGINT) * 256
       + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS network_ip,
       CAST(split_part(network, '/', 2) AS INTEGER) AS network_size
FROM network_blocks
"""

# Block ranges with host bits of the base ignored.
_RANGES_CTE = """
WITH r AS (
  SELECT network, geoname_id, CAST(split_part(network, '/', 2) AS BIGINT) AS n,
         CAST(split_part(network, '.', 1) AS BIGINT) * 16777216
         + CAST(split_part(network, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(network, '.', 3) AS BIGINT) * 256
         + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS base
  FROM network_blocks),
rng AS (SELECT *, (base >> (32 - n)) << (32 - n) AS s, ((base >> (32 - n)) << (32 - n)) + (1::BIGINT << (32 - n)) AS e
        FROM r)
"""

OVERLAPPING_BLOCKS_SQL = _RANGES_CTE + """
, d AS (SELECT DISTINCT network, n, s, e FROM rng)
SELECT a.network AS outer, b.network AS inner
FROM d a JOIN d b ON a.network <> b.network AND a.s < b.e AND b.s < a.e
WHERE a.n < b.n OR (a.n = b.n AND a.network < b.network)
"""

COUNTRY_ADDRESS_SPACE_SQL = _RANGES_CTE + """
, clean AS (SELECT rng.network, l.country_name, rng.s, rng.e FROM rng JOIN locations l USING (geoname_id)
            WHERE l.country_name IS NOT NULL AND l.country_name <> '' AND rng.s = rng.base),
pts AS (SELECT DISTINCT country_name, s, e FROM clean),
flag AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY country_name ORDER BY s, e
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s
                        THEN 0 ELSE 1 END AS fresh FROM pts),
isl AS (SELECT *, sum(fresh) OVER (PARTITION BY country_name ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM flag),
merged AS (SELECT country_name, k, min(s) AS s, max(e) AS e FROM isl GROUP BY country_name, k)
SELECT c.country_name, c.blocks, a.addresses
FROM (SELECT country_name, count(DISTINCT network) AS blocks FROM clean GROUP BY country_name) c
JOIN (SELECT country_name, CAST(sum(e - s) AS BIGINT) AS addresses FROM merged GROUP BY country_name) a
  USING (country_name)
"""
