"""Jobs on buyers and the quality of their purchases, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import buyer_links, buyers, cleaning, forecast
from ..session import new_work_dir
from ..sources import files, tables


def buyer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every buyer address, half an hour or more apart."""
    return buyers.buyer_sessions(tables.purchases(spark, tables_dir, with_date=False))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five companions of every product, for cross-selling."""
    return buyers.products_bought_together(tables.purchases(spark, tables_dir))


def buyer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of buyer addresses by recency, frequency and spend."""
    return buyers.buyer_segments(tables.purchases(spark, tables_dir))


def unusual_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases priced far outside their product's usual range."""
    return cleaning.unusual_prices(tables.purchases(spark, tables_dir))


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis-ready purchase table, written by date."""
    clean = cleaning.clean_purchases(tables.purchases(spark, tables_dir),
                                     tables.read_table(spark, tables_dir, "category_list"),
                                     tables.read_table(spark, tables_dir, "product_list"))
    path = new_work_dir(spark, "clean_purchases")
    files.by_folder(clean, "purchase_date").write.partitionBy("purchase_date").parquet(path)
    return spark.read.schema(clean.schema).parquet(path).select(*clean.columns)


def buyers_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different buyers in the week up to every date, from one stored summary per date."""
    summaries = tables.staged(buyer_links.daily_buyer_summaries(tables.purchases(spark, tables_dir)), "daily-buyers")
    weeks = summaries.select(F.date_sub("purchase_date", 6).alias("first_date"), F.col("purchase_date").alias("last_date"))
    return buyer_links.buyers_in_ranges(summaries, weeks)


def linked_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses tied together by products that hardly anyone else bought."""
    return buyer_links.linked_addresses(tables.purchases(spark, tables_dir, with_date=False))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more products that one basket in two hundred holds, to sell as bundles."""
    return buyer_links.frequent_product_sets(tables.purchases(spark, tables_dir))


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new buyers came back in later weeks."""
    return buyer_links.buyer_retention(tables.purchases(spark, tables_dir))


def products_with_similar_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share at least half of their buyers."""
    return buyer_links.products_with_similar_buyers(tables.purchases(spark, tables_dir, with_date=False))


def category_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily sales per category, with last week's forecast beside what was sold."""
    return forecast.category_forecast(tables.purchases(spark, tables_dir))
