"""Located-spend reports: place each purchase by its buyer's IPv4 address.

A purchase is placed by every network block row that contains its address
(see :mod:`cartlens.operators.cidr`).  A purchase counts once per matching
block row whose ``geoname_id`` is a location with a non-null, non-empty
``country_name``; overlapping or repeated blocks count again.  Null or
malformed addresses match nothing.  Money is summed as ``double``, nulls
ignored.

Reports aggregate the matches with partial (map-side) aggregation, so the
shuffle carries one partial row per group and task however skewed the
addresses or countries are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..operators.cidr import (BlockIndex, expand_prefixes as _expand, located_blocks, matchable_blocks,
                              named_country, parse_networks, with_address_value)
from ..operators.relational import top_k, top_k_per_group

# Addresses whose matches one task groups; it holds each of them in memory.
ADDRESSES_PER_TASK = 200_000


def _rows():
    return F.count(F.lit(1))


def _spend():
    return F.sum("product_price")


def located_matches(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                    purchase_cols=("product_price",), location_cols=("country_name",),
                    block_cols=()) -> DataFrame:
    """One row per counted (purchase, located block) match with the chosen columns."""
    located = located_blocks(blocks, locations, location_cols)
    payload = list(dict.fromkeys([*block_cols, *location_cols]))
    index = BlockIndex.build(located, payload)
    rows = purchases.select(*dict.fromkeys([*purchase_cols, "client_ip"]))
    return index.match(rows).select(*dict.fromkeys([*purchase_cols, *payload]))


def country_networks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Every block row paired with its location's country name.

    Inner join on ``geoname_id``; rows whose country name is null or empty
    are dropped; the base address is not masked.
    """
    named = locations.select("geoname_id", "country_name").where(named_country())
    parsed = parse_networks(blocks.select("network", "geoname_id"), strict=False)
    return parsed.join(named, "geoname_id").select("network_size", "network_ip", "country_name")


def price_matches(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per counted match: the country and that purchase's price."""
    return (located_matches(purchases, blocks, locations)
            .select("country_name", F.col("product_price").alias("money_spent")))


def country_spend(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend and number of counted matches of every country."""
    return (located_matches(purchases, blocks, locations).groupBy("country_name")
            .agg(_spend().alias("money_spent"), _rows().alias("matches")))


def top_spending_countries(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                           k: int = 10) -> DataFrame:
    """The k countries whose located buyers spent the most."""
    totals = (located_matches(purchases, blocks, locations).groupBy("country_name")
              .agg(_spend().alias("money_spent")))
    return top_k(totals, [F.desc_nulls_last("money_spent"), F.asc("country_name")], k)


def country_category_spend(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend and matches for every (country, category) pair."""
    matches = located_matches(purchases, blocks, locations, ("product_price", "product_category"))
    return (matches.groupBy("country_name", "product_category")
            .agg(_spend().alias("money_spent"), _rows().alias("matches")))


def country_top_categories(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                           k: int = 3) -> DataFrame:
    """The k categories with the highest located spend in each country."""
    totals = (located_matches(purchases, blocks, locations, ("product_price", "product_category"))
              .groupBy("country_name", "product_category").agg(_spend().alias("money_spent")))
    return top_k_per_group(totals, ["country_name"],
                           [F.desc_nulls_last("money_spent"), F.asc_nulls_first("product_category")], k)


def top_clients_per_country(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                            k: int = 5) -> DataFrame:
    """The k buyer addresses with the highest located spend in each country."""
    totals = (located_matches(purchases, blocks, locations, ("product_price", "client_ip"))
              .groupBy("country_name", "client_ip").agg(_spend().alias("money_spent")))
    return top_k_per_group(totals, ["country_name"],
                           [F.desc_nulls_last("money_spent"), F.asc("client_ip")], k)


def city_spend(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend and matches per (country, city); city is null for country-level blocks."""
    matches = located_matches(purchases, blocks, locations, location_cols=("country_name", "city_name"))
    return (matches.groupBy("country_name", "city_name")
            .agg(_spend().alias("money_spent"), _rows().alias("matches")))


def spend_by_continent(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend and matches rolled up to continents."""
    matches = located_matches(purchases, blocks, locations, location_cols=("country_name", "continent_name"))
    return (matches.groupBy("continent_name")
            .agg(_spend().alias("money_spent"), _rows().alias("matches")))


def spend_rollup(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Spend per (continent, country), per continent and in total, in one result.

    ``level`` is 2, 1 and 0 for the three kinds of rows, so a subtotal row
    is never confused with a real null name.
    """
    matches = located_matches(purchases, blocks, locations, location_cols=("country_name", "continent_name"))
    rolled = (matches.rollup("continent_name", "country_name")
              .agg(_spend().alias("money_spent"), F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "continent_name", "country_name", "money_spent")


def top_spending_countries_per_day(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                                   k: int = 3) -> DataFrame:
    """For each landing date, the k countries with the highest located spend."""
    dated = purchases.where(F.col("purchase_date").isNotNull())
    totals = (located_matches(dated, blocks, locations, ("product_price", "purchase_date"))
              .groupBy("purchase_date", "country_name").agg(_spend().alias("money_spent")))
    return top_k_per_group(totals, ["purchase_date"],
                           [F.desc_nulls_last("money_spent"), F.asc("country_name")], k)


def daily_country_spend(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend per landing date and country, with the change from the
    country's previous landing date that had spend.

    The day-over-day step is a window over the already aggregated rows (one
    per country and date), never over purchases.
    """
    dated = purchases.where(F.col("purchase_date").isNotNull())
    totals = (located_matches(dated, blocks, locations, ("product_price", "purchase_date"))
              .groupBy("purchase_date", "country_name").agg(_spend().alias("money_spent")))
    previous = F.lag("money_spent").over(Window.partitionBy("country_name").orderBy("purchase_date"))
    return (totals.withColumn("previous_spent", previous)
            .withColumn("change", F.col("money_spent") - F.col("previous_spent")))


def country_hourly_spend(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Located spend and matches per country and hour of day as written.

    Only purchases whose ``tstmp`` starts with a real
    ``yyyy-MM-ddTHH:mm:ss.SSS`` count; the hour is read as written, offset
    ignored.
    """
    prefix = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
    written = F.regexp_extract("tstmp", prefix, 0)
    timed = (purchases.where((written != "") & F.translate(written, "T", " ").try_cast("timestamp_ntz").isNotNull())
             .select("product_price", "client_ip", F.substring("tstmp", 12, 2).cast("int").alias("hour")))
    return (located_matches(timed, blocks, locations, ("product_price", "hour"))
            .groupBy("country_name", "hour").agg(_spend().alias("money_spent"), _rows().alias("matches")))


def approx_distinct_clients_per_country(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer addresses per country from HyperLogLog++ sketches."""
    matches = located_matches(purchases, blocks, locations, ("client_ip",))
    return matches.groupBy("country_name").agg(F.approx_count_distinct("client_ip", rsd).alias("clients"))


def proxy_spend_share(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Matches and spend through proxy and satellite blocks, located or not."""
    flags = ["is_anonymous_proxy", "is_satellite_provider"]
    index = BlockIndex.build(matchable_blocks(blocks), flags)
    matches = index.match(purchases.select("product_price", "client_ip"))
    totals = matches.groupBy(*flags).agg(_rows().alias("matches"), _spend().alias("money_spent"))
    share = F.col("money_spent") / F.sum("money_spent").over(Window.partitionBy())
    return totals.withColumn("share", share)


def block_purchase_stats(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Purchases, spend and distinct buyers per matched network string."""
    distinct_blocks = matchable_blocks(blocks.select("network").distinct())
    index = BlockIndex.build(distinct_blocks, ["network"])
    matches = index.match(purchases.select("product_price", "client_ip"))
    return matches.groupBy("network").agg(
        _rows().alias("purchases"), _spend().alias("money_spent"),
        F.count_distinct("client_ip").alias("clients"))


def cidr_join(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every (purchase, block row) pair whose block contains the address."""
    index = BlockIndex.build(matchable_blocks(blocks), ["network", "geoname_id"])
    return index.match(purchases.select("client_ip", "product_price"))


def expand_prefixes(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Each purchase with a valid address, once per prefix length of the located blocks."""
    named = locations.select("geoname_id").where(named_country())
    parsed = parse_networks(blocks.select("network", "geoname_id"), strict=False)
    lengths = BlockIndex.build(parsed.where(F.col("network_ip").isNotNull()).join(named, "geoname_id"), []).lengths
    rows = with_address_value(purchases.select("client_ip", "product_price"), "client_ip", "__ip")
    return (_expand(rows, "__ip", lengths)
            .select("client_ip", "product_price", "network_size", "masked_ip"))


def _dealt_addresses(addresses: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct addresses of ``purchases`` dealt over as many tasks as their number needs.

    Adaptive execution sizes tasks by compressed bytes, and short addresses compress so well that
    a task would get millions of them, to be held once more for each step that groups their matches.
    """
    return addresses.repartition(purchases.count() // ADDRESSES_PER_TASK + 1, "client_ip")


def client_country_lookup(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Every distinct valid buyer address with each country its blocks place it in.

    Repeated blocks are counted before the join, so an address meets each network and country once.
    """
    addresses = purchases.select("client_ip").where(A.is_valid_address("client_ip")).distinct()
    counted = (located_blocks(blocks, locations).groupBy("network_size", "network_ip", "country_name")
               .agg(_rows().alias("blocks")))
    index = BlockIndex.build(counted, ["country_name", "blocks"])
    return (index.match(_dealt_addresses(addresses, purchases)).groupBy("client_ip", "country_name")
            .agg(F.sum("blocks").alias("blocks")))


def multi_match_addresses(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Valid buyer addresses inside two or more block rows, with their purchase count."""
    per_address = (purchases.select("client_ip").where(A.is_valid_address("client_ip"))
                   .groupBy("client_ip").agg(_rows().alias("purchases")))
    counted = matchable_blocks(blocks).groupBy("network_size", "network_ip").agg(_rows().alias("blocks"))
    hits = BlockIndex.build(counted, ["blocks"]).match(_dealt_addresses(per_address, purchases))
    return (hits.groupBy("client_ip").agg(F.sum("blocks").alias("matches"), F.first("purchases").alias("purchases"))
            .where(F.col("matches") >= 2))


def _address_status(addresses: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Per distinct address value ``ip`` that a block holds: whether one leads to a named country."""
    named = locations.select("geoname_id", F.lit(True).alias("named")).where(named_country())
    index = BlockIndex.build(matchable_blocks(blocks), ["geoname_id"])
    hits = index.match_values(addresses.distinct(), "ip").join(named, "geoname_id", "left")
    return hits.groupBy("ip").agg(F.max(F.coalesce("named", F.lit(False))).alias("located"))


def unlocated_purchases(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Purchases the country report cannot place, with the reason."""
    cols = ["product_name", "product_category", "product_price", "tstmp", "client_ip"]
    valued = with_address_value(purchases.select(*cols), "client_ip", "ip")
    valid = valued.where(F.col("ip").isNotNull())
    unlocated = valid.join(_address_status(valid.select("ip"), blocks, locations), "ip", "left").select(
        *cols, F.when(F.col("located").isNull(), "no_block").when(~F.col("located"), "no_country").alias("reason"))
    invalid = valued.where(F.col("ip").isNull()).select(*cols, F.lit("invalid_address").alias("reason"))
    return unlocated.where(F.col("reason").isNotNull()).unionByName(invalid)


def geo_enrich(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Purchases with the location of every block holding them; unmatched rows kept once."""
    cols = ["product_name", "product_category", "product_price", "client_ip", "purchase_date"]
    index = BlockIndex.build(matchable_blocks(blocks), ["network", "geoname_id"])
    matched = index.match(purchases.select(*cols), how="left")
    locs = locations.select("geoname_id", "country_name", "city_name", "continent_name")
    return matched.join(locs, "geoname_id", "left").select(
        *cols, "network", "geoname_id", "country_name", "city_name", "continent_name")


def dangling_block_locations(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Block rows that lead to no named country, with the reason."""
    locs = locations.select("geoname_id", F.col("country_name").alias("__name"), F.lit(True).alias("__found"))
    joined = blocks.select("network", "geoname_id").join(locs, "geoname_id", "left")
    reason = (F.when(F.col("geoname_id").isNull(), "null_id")
              .when(F.col("__found").isNull(), "no_location")
              .when(F.col("__name").isNull() | (F.col("__name") == ""), "no_country"))
    return joined.select("network", "geoname_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for the located reports.  It matches addresses
# differently from the library on purpose: every valid address is fanned
# out to all 33 prefix lengths and masked with shifts.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

MATCHES_CTE = rf"""
WITH blk AS (
  SELECT b.*, CAST(split_part(network, '/', 2) AS BIGINT) AS n,
         CAST(split_part(network, '.', 1) AS BIGINT) * 16777216
         + CAST(split_part(network, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(network, '.', 3) AS BIGINT) * 256
         + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS base
  FROM network_blocks b
  WHERE regexp_full_match(network, '{_ADDRESS}/(3[0-2]|[12]?[0-9])')),
good AS (SELECT * FROM blk WHERE (base >> (32 - n)) << (32 - n) = base),
p AS (
  SELECT *, CASE WHEN regexp_full_match(client_ip, '{_ADDRESS}') THEN
         CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
         + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
         + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS v
  FROM purchases),
fan AS (SELECT p.*, r.range AS n, (v >> (32 - r.range)) << (32 - r.range) AS masked
        FROM p CROSS JOIN range(0, 33) r WHERE v IS NOT NULL),
m AS (SELECT fan.* EXCLUDE (n), good.network, good.geoname_id, good.is_anonymous_proxy,
             good.is_satellite_provider
      FROM fan JOIN good ON fan.n = good.n AND fan.masked = good.base),
lm AS (SELECT m.*, l.country_name, l.city_name, l.continent_name
       FROM m JOIN locations l ON m.geoname_id = l.geoname_id
       WHERE l.country_name IS NOT NULL AND l.country_name <> '')
"""

COUNTRY_SPEND_SQL = MATCHES_CTE + """
SELECT country_name, sum(product_price) AS money_spent, count(*) AS matches FROM lm GROUP BY country_name
"""

TOP_SPENDING_COUNTRIES_SQL = MATCHES_CTE + """
SELECT country_name, sum(product_price) AS money_spent FROM lm GROUP BY country_name
ORDER BY money_spent DESC NULLS LAST, country_name LIMIT 10
"""

MATERIALIZE_PRICE_MATCHES_SQL = MATCHES_CTE + """
SELECT country_name, product_price AS money_spent FROM lm
"""

COUNTRY_CATEGORY_SPEND_SQL = MATCHES_CTE + """
SELECT country_name, product_category, sum(product_price) AS money_spent, count(*) AS matches
FROM lm GROUP BY country_name, product_category
"""

COUNTRY_TOP_CATEGORIES_SQL = MATCHES_CTE + """
SELECT country_name, product_category, money_spent FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name
                               ORDER BY money_spent DESC NULLS LAST, product_category ASC NULLS FIRST) rn
  FROM (SELECT country_name, product_category, sum(product_price) AS money_spent
        FROM lm GROUP BY country_name, product_category) t) r WHERE rn <= 3
"""

TOP_CLIENTS_PER_COUNTRY_SQL = MATCHES_CTE + """
SELECT country_name, client_ip, money_spent FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name
                               ORDER BY money_spent DESC NULLS LAST, client_ip) rn
  FROM (SELECT country_name, client_ip, sum(product_price) AS money_spent
        FROM lm GROUP BY country_name, client_ip) t) r WHERE rn <= 5
"""

CITY_SPEND_SQL = MATCHES_CTE + """
SELECT country_name, city_name, sum(product_price) AS money_spent, count(*) AS matches
FROM lm GROUP BY country_name, city_name
"""

SPEND_BY_CONTINENT_SQL = MATCHES_CTE + """
SELECT continent_name, sum(product_price) AS money_spent, count(*) AS matches FROM lm GROUP BY continent_name
"""

SPEND_ROLLUP_SQL = MATCHES_CTE + """
SELECT 2 AS level, continent_name, country_name, sum(product_price) AS money_spent
FROM lm GROUP BY continent_name, country_name
UNION ALL
SELECT 1, continent_name, NULL, sum(product_price) FROM lm GROUP BY continent_name
UNION ALL
SELECT 0, NULL, NULL, sum(product_price) FROM lm HAVING count(*) > 0
"""

TOP_SPENDING_COUNTRIES_PER_DAY_SQL = MATCHES_CTE + """
SELECT purchase_date, country_name, money_spent FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_date
                               ORDER BY money_spent DESC NULLS LAST, country_name) rn
  FROM (SELECT purchase_date, country_name, sum(product_price) AS money_spent
        FROM lm WHERE purchase_date IS NOT NULL GROUP BY purchase_date, country_name) t) r WHERE rn <= 3
"""

PROXY_SPEND_SHARE_SQL = MATCHES_CTE + """
SELECT is_anonymous_proxy, is_satellite_provider, count(*) AS matches, sum(product_price) AS money_spent,
       sum(product_price) / sum(sum(product_price)) OVER () AS share
FROM m GROUP BY is_anonymous_proxy, is_satellite_provider
"""

BLOCK_PURCHASE_STATS_SQL = MATCHES_CTE + """
SELECT g.network, count(*) AS purchases, sum(product_price) AS money_spent,
       count(DISTINCT client_ip) AS clients
FROM fan JOIN (SELECT DISTINCT network, n, base FROM good) g ON fan.n = g.n AND fan.masked = g.base
GROUP BY g.network
"""

CIDR_JOIN_SQL = MATCHES_CTE + """
SELECT client_ip, product_price, network, geoname_id FROM m
"""

EXPAND_PREFIXES_SQL = MATCHES_CTE + """
, lengths AS (SELECT DISTINCT blk.n FROM blk JOIN locations l ON blk.geoname_id = l.geoname_id
              WHERE l.country_name IS NOT NULL AND l.country_name <> '')
SELECT client_ip, product_price, CAST(fan.n AS INTEGER) AS network_size, masked AS masked_ip
FROM fan JOIN lengths ON fan.n = lengths.n
"""

CLIENT_COUNTRY_LOOKUP_SQL = MATCHES_CTE + """
, a AS (SELECT DISTINCT client_ip, v FROM p WHERE v IS NOT NULL)
SELECT a.client_ip, l.country_name, count(*) AS blocks
FROM a CROSS JOIN range(0, 33) r
JOIN good ON good.n = r.range AND good.base = (a.v >> (32 - r.range)) << (32 - r.range)
JOIN locations l ON good.geoname_id = l.geoname_id
WHERE l.country_name IS NOT NULL AND l.country_name <> ''
GROUP BY a.client_ip, l.country_name
"""

MULTI_MATCH_ADDRESSES_SQL = MATCHES_CTE + """
, a AS (SELECT client_ip, v, count(*) AS purchases FROM p WHERE v IS NOT NULL GROUP BY client_ip, v),
hits AS (SELECT a.client_ip, a.purchases FROM a CROSS JOIN range(0, 33) r
         JOIN good ON good.n = r.range AND good.base = (a.v >> (32 - r.range)) << (32 - r.range))
SELECT client_ip, count(*) AS matches, any_value(purchases) AS purchases FROM hits
GROUP BY client_ip HAVING count(*) >= 2
"""

UNLOCATED_PURCHASES_SQL = MATCHES_CTE + """
, a AS (SELECT DISTINCT client_ip, v FROM p WHERE v IS NOT NULL),
hits AS (SELECT a.client_ip, good.geoname_id FROM a CROSS JOIN range(0, 33) r
         JOIN good ON good.n = r.range AND good.base = (a.v >> (32 - r.range)) << (32 - r.range)),
st AS (SELECT h.client_ip,
              bool_or(l.geoname_id IS NOT NULL AND l.country_name IS NOT NULL AND l.country_name <> '') AS located
       FROM hits h LEFT JOIN locations l ON h.geoname_id = l.geoname_id GROUP BY h.client_ip)
SELECT p.product_name, p.product_category, p.product_price, p.tstmp, p.client_ip,
       CASE WHEN p.v IS NULL THEN 'invalid_address' WHEN st.located IS NULL THEN 'no_block'
            ELSE 'no_country' END AS reason
FROM p LEFT JOIN st ON p.client_ip = st.client_ip
WHERE p.v IS NULL OR st.located IS NULL OR NOT st.located
"""

DANGLING_BLOCK_LOCATIONS_SQL = """
SELECT b.network, b.geoname_id,
       CASE WHEN b.geoname_id IS NULL THEN 'null_id' WHEN l.geoname_id IS NULL THEN 'no_location'
            ELSE 'no_country' END AS reason
FROM network_blocks b LEFT JOIN locations l ON b.geoname_id = l.geoname_id
WHERE b.geoname_id IS NULL OR l.geoname_id IS NULL OR l.country_name IS NULL OR l.country_name = ''
"""

COUNTRY_NETWORKS_SQL = rf"""
SELECT CAST(split_part(b.network, '/', 2) AS INTEGER) AS network_size,
       CAST(split_part(b.network, '.', 1) AS BIGINT) * 16777216
       + CAST(split_part(b.network, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(b.network, '.', 3) AS BIGINT) * 256
       + CAST(split_part(split_part(b.network, '/', 1), '.', 4) AS BIGINT) AS network_ip,
       l.country_name
FROM network_blocks b JOIN locations l ON b.geoname_id = l.geoname_id
WHERE l.country_name IS NOT NULL AND l.country_name <> ''
"""

DAILY_COUNTRY_SPEND_SQL = MATCHES_CTE + """
, t AS (SELECT purchase_date, country_name, sum(product_price) AS money_spent
        FROM lm WHERE purchase_date IS NOT NULL GROUP BY purchase_date, country_name)
SELECT purchase_date, country_name, money_spent,
       lag(money_spent) OVER (PARTITION BY country_name ORDER BY purchase_date) AS previous_spent,
       money_spent - lag(money_spent) OVER (PARTITION BY country_name ORDER BY purchase_date) AS change
FROM t
"""

# Located spend over raw lines: the price and address fields of each line
# stand in for the purchase table of the match step.
STREAMING_COUNTRY_SPEND_SQL = (
    "WITH purchases AS (SELECT CASE WHEN regexp_full_match(NULLIF(split_part(b, ',', 3), ''),"
    " '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(split_part(b, ',', 3) AS DOUBLE) END"
    " AS product_price, NULLIF(split_part(b, ',', 5), '') AS client_ip"
    " FROM (SELECT regexp_replace(line, '\"[^\"]*\"', 'Q', 'g') AS b FROM purchase_log) t),\n"
    + MATCHES_CTE.replace("WITH blk AS", "blk AS", 1)
    + "SELECT country_name, sum(product_price) AS money_spent FROM lm GROUP BY country_name\n")

COUNTRY_HOURLY_SPEND_SQL = MATCHES_CTE + r"""
SELECT country_name, CAST(substr(tstmp, 12, 2) AS INTEGER) AS hour, sum(product_price) AS money_spent,
       count(*) AS matches
FROM lm
WHERE regexp_matches(tstmp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
  AND try_cast(replace(substr(tstmp, 1, 23), 'T', ' ') AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2
"""

GEO_ENRICH_PURCHASES_SQL = MATCHES_CTE + """
, a AS (SELECT DISTINCT v FROM p WHERE v IS NOT NULL),
hits AS (SELECT a.v, good.network, good.geoname_id FROM a CROSS JOIN range(0, 33) r
         JOIN good ON good.n = r.range AND good.base = (a.v >> (32 - r.range)) << (32 - r.range))
SELECT p.product_name, p.product_category, p.product_price, p.client_ip, p.purchase_date,
       hits.network, hits.geoname_id, l.country_name, l.city_name, l.continent_name
FROM p LEFT JOIN hits ON p.v = hits.v LEFT JOIN locations l ON hits.geoname_id = l.geoname_id
"""
