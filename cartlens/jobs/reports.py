"""Ready-to-run count reports over a folder of Parquet tables.

Each job takes the session and the folder holding ``purchases.parquet``
(and the other tables it names) and returns the report as a DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational, sketches
from ..plans import reports
from ..sources import tables


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.purchases(spark, tables_dir)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten categories with the most purchases."""
    return reports.top_categories(_purchases(spark, tables_dir), 10)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most purchased products of every category."""
    return reports.top_products_per_category(_purchases(spark, tables_dir), 10)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per category, no cut-off."""
    return reports.category_counts(_purchases(spark, tables_dir))


def product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per (category, product), no cut-off."""
    return reports.product_counts(_purchases(spark, tables_dir))


def top_products_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most purchased product names across categories."""
    return reports.top_products_overall(_purchases(spark, tables_dir), 10)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of all purchases."""
    return reports.category_share(_purchases(spark, tables_dir))


def with_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the size of its (category, product) group."""
    return reports.with_group_count(_purchases(spark, tables_dir))


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per landing date and category."""
    return reports.daily_category_counts(_purchases(spark, tables_dir))


def top_categories_for_dates(spark: SparkSession, tables_dir: str,
                             first: date = date(2025, 3, 6), last: date = date(2025, 3, 13)) -> DataFrame:
    """Top ten categories over the landing dates 2025-03-06 to 2025-03-13."""
    return reports.top_categories_for_dates(_purchases(spark, tables_dir), f"{first:%Y-%m-%d}",
                                            f"{last:%Y-%m-%d}", 10)


def price_stats_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price count, range, mean and spread per category."""
    return reports.price_stats_per_category(_purchases(spark, tables_dir))


def distinct_clients_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct buyer addresses per category."""
    return reports.distinct_clients_per_category(_purchases(spark, tables_dir))


def products_in_many_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names seen under two or more categories."""
    return reports.products_in_many_categories(_purchases(spark, tables_dir))


def unsold_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list entries never purchased."""
    return reports.unsold_list_entries(tables.read_table(spark, tables_dir, "category_list"),
                                       tables.read_table(spark, tables_dir, "product_list"),
                                       _purchases(spark, tables_dir))


def distinct_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with redelivered exact repeats removed."""
    return reports.distinct_purchases(_purchases(spark, tables_dir))


def repeated_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows occurring more than once, with copies."""
    return reports.repeated_purchase_rows(_purchases(spark, tables_dir))


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, undated rows and misdated rows per landing folder."""
    return reports.landing_audit(_purchases(spark, tables_dir))


def hourly_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and spend per written hour of day."""
    return reports.hourly_purchase_profile(_purchases(spark, tables_dir))


def approx_price_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per category."""
    return reports.approx_price_quantiles_per_category(_purchases(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter categories from one bounded-memory pass."""
    return sketches.heavy_hitters(_purchases(spark, tables_dir).select("product_category"), "product_category", 10)


def cluster_and_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases laid out one category per partition, sorted inside it."""
    rows = _purchases(spark, tables_dir).select("product_category", "product_name", "product_price")
    return relational.cluster_and_sort(
        rows, ["product_category"],
        [F.asc_nulls_first("product_category"), F.asc_nulls_first("product_name"), F.desc("product_price")])


def address_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer addresses holding at least 0.5% of all purchases."""
    return reports.address_concentration(_purchases(spark, tables_dir), 0.005)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer addresses seen on two or more landing dates."""
    return reports.repeat_buyers(_purchases(spark, tables_dir))
