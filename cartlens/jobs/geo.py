"""Ready-to-run located-spend and block jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sql as sql_surface
from ..operators import ranges
from ..plans import addresses, geo
from ..session import new_work_dir
from ..sources import files, tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.purchases(spark, tables_dir), tables.network_blocks(spark, tables_dir),
            tables.locations(spark, tables_dir))


def top_spending_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten countries with the most located spend."""
    return geo.top_spending_countries(*_inputs(spark, tables_dir), k=10)


def country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend and matches per country."""
    return geo.country_spend(*_inputs(spark, tables_dir))


def country_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend per (country, category)."""
    return geo.country_category_spend(*_inputs(spark, tables_dir))


def country_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three top-spend categories per country."""
    return geo.country_top_categories(*_inputs(spark, tables_dir), k=3)


def top_clients_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five top-spending buyer addresses per country."""
    return geo.top_clients_per_country(*_inputs(spark, tables_dir), k=5)


def city_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend per (country, city)."""
    return geo.city_spend(*_inputs(spark, tables_dir))


def spend_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend per continent."""
    return geo.spend_by_continent(*_inputs(spark, tables_dir))


def spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend by continent and country with subtotals and total."""
    return geo.spend_rollup(*_inputs(spark, tables_dir))


def top_spending_countries_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three top-spend countries per landing date."""
    return geo.top_spending_countries_per_day(*_inputs(spark, tables_dir), k=3)


def daily_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend per landing date and country with the day-over-day change."""
    return geo.daily_country_spend(*_inputs(spark, tables_dir))


def country_hourly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located spend per country and written hour of day."""
    return geo.country_hourly_spend(*_inputs(spark, tables_dir))


def approx_distinct_clients_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyer addresses per country."""
    return geo.approx_distinct_clients_per_country(*_inputs(spark, tables_dir))


def proxy_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend through proxy and satellite blocks."""
    purchases, blocks, _ = _inputs(spark, tables_dir)
    return geo.proxy_spend_share(purchases, blocks)


def block_purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, spend and buyers per network."""
    purchases, blocks, _ = _inputs(spark, tables_dir)
    return geo.block_purchase_stats(purchases, blocks)


def cidr_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase matched to every block holding its address."""
    purchases, blocks, _ = _inputs(spark, tables_dir)
    return geo.cidr_join(purchases, blocks)


def expand_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases fanned out to the prefix lengths of located blocks."""
    return geo.expand_prefixes(*_inputs(spark, tables_dir))


def client_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyer addresses with the countries that place them."""
    return geo.client_country_lookup(*_inputs(spark, tables_dir))


def multi_match_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses counted more than once because several blocks hold them."""
    purchases, blocks, _ = _inputs(spark, tables_dir)
    return geo.multi_match_addresses(purchases, blocks)


def unlocated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases the country report cannot place, with the reason."""
    return geo.unlocated_purchases(*_inputs(spark, tables_dir))


def dangling_block_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows that lead to no named country."""
    _, blocks, locations = _inputs(spark, tables_dir)
    return geo.dangling_block_locations(blocks, locations)


def country_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks with their country name, stored as a columnar table for the match step."""
    _, blocks, locations = _inputs(spark, tables_dir)
    path = new_work_dir(spark, "country_network")
    return tables.materialize(geo.country_networks(blocks, locations), "country_network", "orc", path)


def materialize_price_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per located match: country and price."""
    path = new_work_dir(spark, "price_with_countries")
    return tables.materialize(geo.price_matches(*_inputs(spark, tables_dir)), "price_with_countries", "orc", path)


def geo_enrich_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with the location of every block holding them, written by date."""
    enriched = geo.geo_enrich(*_inputs(spark, tables_dir))
    path = new_work_dir(spark, "enriched_purchases")
    (files.by_folder(enriched, "purchase_date").write.mode("overwrite").partitionBy("purchase_date").parquet(path))
    # Read with the written schema so the date folders come back as text.
    return spark.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def parse_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join keys of every block; fails on a malformed network."""
    return addresses.strict_parse_networks(tables.network_blocks(spark, tables_dir))


def encode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyer addresses with their unsigned value."""
    return addresses.encode_addresses(tables.purchases(spark, tables_dir))


def mask_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid buyer addresses with their /24 subnet."""
    return addresses.mask_addresses(tables.purchases(spark, tables_dir), 24)


def validate_addresses(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """Write purchases with valid and with malformed addresses to tables of their own; report the latter.

    Without ``quarantine`` the job fails on the first malformed address and
    returns the checked purchases otherwise.
    """
    purchases = tables.purchases(spark, tables_dir)
    if not quarantine:
        return tables.staged(addresses.require_valid_addresses(purchases), "checked-purchases")
    good, rejected = addresses.split_invalid_addresses(purchases)
    tables.staged(good, "valid-purchases")
    return addresses.invalid_address_report(tables.staged(rejected, "rejected-purchases"))


def distinct_prefix_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix lengths of the blocks with their counts."""
    return addresses.distinct_prefix_lengths(tables.network_blocks(spark, tables_dir))


def country_address_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks and covered addresses per country."""
    _, blocks, locations = _inputs(spark, tables_dir)
    return addresses.country_address_space(blocks, locations)


def overlapping_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of networks whose ranges overlap."""
    return ranges.overlapping_blocks(tables.network_blocks(spark, tables_dir))


def merge_adjacent_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's blocks collapsed to a minimal CIDR cover."""
    return ranges.merge_adjacent_blocks(tables.network_blocks(spark, tables_dir))


def sql_address_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL address functions applied to every distinct block."""
    purchases, blocks, locations = _inputs(spark, tables_dir)
    sql_surface.register_sql_surface(
        spark, {"purchases": purchases, "network_blocks": blocks, "locations": locations})
    return spark.sql(sql_surface.BLOCK_FUNCTIONS_QUERY)
