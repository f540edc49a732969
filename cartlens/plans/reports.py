"""Purchase-count reports: categories, products and their shares.

Every function takes the purchase table as a DataFrame and returns a
DataFrame.  Grouping compares text exactly (case, blanks and Unicode
matter; empty string and null are different groups) and every row counts,
redelivered repeats included.  Ties are broken by the group key ascending,
null first, so results are deterministic.

Counts are hash aggregates with map-side combining: a category holding a
large share of all rows is reduced to one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lines as L
from ..operators.relational import distinct_rows, repeated_rows, sort_rows, top_k, top_k_per_group
from ..operators.relational import with_group_count as _with_group_count


def _rows():
    return F.count(F.lit(1))


def category_counts(purchases: DataFrame) -> DataFrame:
    """Number of purchases in every category (null is its own group)."""
    return purchases.groupBy("product_category").agg(_rows().alias("products_sold"))


def product_counts(purchases: DataFrame) -> DataFrame:
    """Number of purchases of every (category, product) pair."""
    return purchases.groupBy("product_category", "product_name").agg(_rows().alias("products_sold"))


def top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most purchases."""
    return top_k(category_counts(purchases),
                 [F.desc("products_sold"), F.asc_nulls_first("product_category")], k)


def top_products_per_category(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased products of every category, ordered by category and rank."""
    ranked = top_k_per_group(product_counts(purchases), ["product_category"],
                             [F.desc("products_sold"), F.asc_nulls_first("product_name")], k)
    return sort_rows(ranked, [F.asc_nulls_first("product_category"), F.desc("products_sold"),
                              F.asc_nulls_first("product_name")])


def top_products_overall(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased product names across all categories."""
    counts = purchases.groupBy("product_name").agg(_rows().alias("products_sold"))
    return top_k(counts, [F.desc("products_sold"), F.asc_nulls_first("product_name")], k)


def category_share(purchases: DataFrame) -> DataFrame:
    """Each category's count and share of all purchases.

    The total is a scalar subquery (a global count, partial per task), so no
    step gathers the per-category rows into one partition.
    """
    total = purchases.select(_rows()).scalar()
    return category_counts(purchases).withColumn("share", F.col("products_sold") / total)


def with_group_count(purchases: DataFrame) -> DataFrame:
    """Every purchase with the number of purchases of its (category, product)."""
    keyed = purchases.select("product_category", "product_name")
    return _with_group_count(keyed, ["product_category", "product_name"], "group_rows")


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per landing date and category; late rows count under their own date."""
    return purchases.groupBy("purchase_date", "product_category").agg(_rows().alias("products_sold"))


def top_categories_for_dates(purchases: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """Top k categories over landing dates in ``[first, last]``.

    The date filter is a plain predicate on ``purchase_date``, so on a
    date-partitioned table only the folders in range are listed and read,
    and on Parquet it is pushed into the scan.
    """
    date = F.col("purchase_date")
    in_range = purchases.where(date.isNotNull() & (date >= F.lit(first)) & (date <= F.lit(last)))
    return top_categories(in_range, k)


def price_stats_per_category(purchases: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and sample standard deviation of prices per category."""
    price = F.col("product_price")
    return purchases.groupBy("product_category").agg(
        _rows().alias("rows"), F.count(price).alias("priced"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"), F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("stddev_price"))


def distinct_clients_per_category(purchases: DataFrame) -> DataFrame:
    """Exact distinct buyer addresses (as written) and rows per category."""
    return purchases.groupBy("product_category").agg(
        F.count_distinct("client_ip").alias("clients"), _rows().alias("rows"))


def products_in_many_categories(purchases: DataFrame) -> DataFrame:
    """Product names recorded under two or more distinct categories."""
    named = purchases.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull())
    per_pair = named.groupBy("product_name", "product_category").agg(_rows().alias("pair_rows"))
    return (per_pair.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("categories"), F.sum("pair_rows").alias("rows"))
            .where(F.col("categories") >= 2))


def unsold_list_entries(category_list: DataFrame, product_list: DataFrame, purchases: DataFrame) -> DataFrame:
    """Word-list entries that never occur in purchases, compared exactly.

    The distinct purchased values are found first (a map-side combined
    aggregate, small however many purchases there are), so the anti-joins
    never shuffle the purchase rows themselves.
    """
    def unsold(words: DataFrame, word: str, column: str, kind: str) -> DataFrame:
        listed = words.select(F.col(word).alias("value")).where(F.col("value") != "").distinct()
        sold = purchases.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
        return listed.join(sold, "value", "left_anti").select(F.lit(kind).alias("kind"), "value")

    return (unsold(category_list, "category", "product_category", "category")
            .unionByName(unsold(product_list, "product", "product_name", "product")))


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows with exact repeats (all columns equal, null equal null) removed."""
    return distinct_rows(purchases)


def repeated_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Purchase rows occurring more than once, with their number of copies."""
    return repeated_rows(purchases, "copies", 2)


def landing_audit(purchases: DataFrame) -> DataFrame:
    """Rows, undated rows and rows dated differently from their landing folder.

    The written date is the date of the first ``yyyy-MM-ddTHH:mm:ss.SSS`` in
    ``tstmp`` that is a real calendar time.
    """
    written = F.to_date(L.first_real_local_time("tstmp"))
    folder = F.col("purchase_date")
    return (purchases.select(folder, written.alias("written"))
            .groupBy("purchase_date").agg(
                _rows().alias("rows"),
                F.count_if(F.col("written").isNull()).alias("undated"),
                F.count_if(F.col("written").isNotNull()
                           & ~F.col("written").cast("string").eqNullSafe(folder)).alias("mismatched")))


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and spend by hour of day as written, offset ignored."""
    prefix = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
    tstmp = F.col("tstmp")
    written = F.regexp_extract(tstmp, prefix, 0)
    stamped = purchases.where(written != "").where(
        F.regexp_replace(written, "T", " ").try_cast("timestamp_ntz").isNotNull())
    return (stamped.groupBy(F.substring(tstmp, 12, 2).cast("int").alias("hour"))
            .agg(_rows().alias("purchases"), F.sum("product_price").alias("money")))


def approx_price_quantiles_per_category(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile price per category from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    its rank error is at most ``n / accuracy``.
    """
    price = F.col("product_price")
    q = F.percentile_approx(price, [0.5, 0.9], accuracy)
    return (purchases.where(price.isNotNull()).groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
            .select("product_category", "prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def address_concentration(purchases: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Buyer addresses (as written) holding at least ``min_share`` of all purchases.

    A monitor for the skew that hot addresses put on jobs keyed by address.
    The total is a scalar subquery, so the per-address counts are never
    gathered into one partition.
    """
    counts = purchases.groupBy("client_ip").agg(_rows().alias("purchases"))
    share = F.col("purchases") / purchases.select(_rows()).scalar()
    return counts.withColumn("share", share).where(F.col("share") >= min_share)


def repeat_buyers(purchases: DataFrame) -> DataFrame:
    """Buyer addresses (as written) seen on two or more landing dates.

    For each: the number of distinct dates, the first and last date and the
    purchases on dated rows.  One aggregate per address, combined map-side.
    """
    dated = purchases.where(F.col("client_ip").isNotNull() & F.col("purchase_date").isNotNull())
    day = F.col("purchase_date").cast("date")
    return (dated.groupBy("client_ip").agg(
        F.count_distinct(day).alias("dates"), F.min(day).alias("first"), F.max(day).alias("last"),
        _rows().alias("purchases")).where(F.col("dates") >= 2)
        .select("client_ip", "dates", F.date_format("first", "yyyy-MM-dd").alias("first_date"),
                F.date_format("last", "yyyy-MM-dd").alias("last_date"), "purchases"))


# Reference SQL (DuckDB dialect) for the count reports, over views named
# after the tables.
CATEGORY_COUNTS_SQL = """
SELECT product_category, count(*) AS products_sold FROM purchases GROUP BY product_category
"""

PRODUCT_COUNTS_SQL = """
SELECT product_category, product_name, count(*) AS products_sold
FROM purchases GROUP BY product_category, product_name
"""

TOP_CATEGORIES_SQL = """
SELECT product_category, count(*) AS products_sold FROM purchases
GROUP BY product_category ORDER BY products_sold DESC, product_category ASC NULLS FIRST LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category, product_name, products_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY products_sold DESC, product_name ASC NULLS FIRST) AS rn
  FROM (SELECT product_category, product_name, count(*) AS products_sold
        FROM purchases GROUP BY product_category, product_name) c) r
WHERE rn <= 10
"""

TOP_PRODUCTS_OVERALL_SQL = """
SELECT product_name, count(*) AS products_sold FROM purchases
GROUP BY product_name ORDER BY products_sold DESC, product_name ASC NULLS FIRST LIMIT 10
"""

CATEGORY_SHARE_SQL = """
SELECT product_category, count(*) AS products_sold,
       count(*) / sum(count(*)) OVER () AS share
FROM purchases GROUP BY product_category
"""

WITH_GROUP_COUNT_SQL = """
SELECT product_category, product_name,
       count(*) OVER (PARTITION BY product_category, product_name) AS group_rows
FROM purchases
"""

DAILY_CATEGORY_COUNTS_SQL = """
SELECT purchase_date, product_category, count(*) AS products_sold
FROM purchases GROUP BY purchase_date, product_category
"""

TOP_CATEGORIES_FOR_DATES_SQL = """
SELECT product_category, count(*) AS products_sold FROM purchases
WHERE purchase_date BETWEEN '2025-03-06' AND '2025-03-13'
GROUP BY product_category ORDER BY products_sold DESC, product_category ASC NULLS FIRST LIMIT 10
"""

PRICE_STATS_PER_CATEGORY_SQL = """
SELECT product_category, count(*) AS rows, count(product_price) AS priced,
       min(product_price) AS min_price, max(product_price) AS max_price,
       avg(product_price) AS avg_price, stddev_samp(product_price) AS stddev_price
FROM purchases GROUP BY product_category
"""

DISTINCT_CLIENTS_PER_CATEGORY_SQL = """
SELECT product_category, count(DISTINCT client_ip) AS clients, count(*) AS rows
FROM purchases GROUP BY product_category
"""

PRODUCTS_IN_MANY_CATEGORIES_SQL = """
SELECT product_name, count(DISTINCT product_category) AS categories, count(*) AS rows
FROM purchases WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT product_category) >= 2
"""

UNSOLD_LIST_ENTRIES_SQL = """
SELECT DISTINCT 'category' AS kind, category AS value FROM category_list
WHERE category <> '' AND category NOT IN (SELECT product_category FROM purchases
                                         WHERE product_category IS NOT NULL)
UNION ALL
SELECT DISTINCT 'product' AS kind, product AS value FROM product_list
WHERE product <> '' AND product NOT IN (SELECT product_name FROM purchases WHERE product_name IS NOT NULL)
"""

DISTINCT_PURCHASES_SQL = """
SELECT DISTINCT product_name, product_category, product_price, tstmp, client_ip, purchase_date
FROM purchases
"""

REPEATED_PURCHASE_ROWS_SQL = """
SELECT product_name, product_category, product_price, tstmp, client_ip, purchase_date, count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) >= 2
"""

LANDING_AUDIT_SQL = r"""
WITH t AS (
  SELECT purchase_date,
         list_filter(
           list_transform(regexp_extract_all(coalesce(tstmp, ''),
                          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}'),
                          lambda x: try_cast(replace(x, 'T', ' ') AS TIMESTAMP)),
           lambda x: x IS NOT NULL)[1]::DATE AS written
  FROM purchases)
SELECT purchase_date, count(*) AS rows, count(*) FILTER (WHERE written IS NULL) AS undated,
       count(*) FILTER (WHERE written IS NOT NULL
                        AND CAST(written AS VARCHAR) IS DISTINCT FROM purchase_date) AS mismatched
FROM t GROUP BY purchase_date
"""

HOURLY_PURCHASE_PROFILE_SQL = r"""
SELECT CAST(substr(tstmp, 12, 2) AS INTEGER) AS hour, count(*) AS purchases, sum(product_price) AS money
FROM purchases
WHERE regexp_matches(tstmp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
  AND try_cast(replace(substr(tstmp, 1, 23), 'T', ' ') AS TIMESTAMP) IS NOT NULL
GROUP BY 1
"""

ADDRESS_CONCENTRATION_SQL = """
SELECT client_ip, purchases, share FROM (
  SELECT client_ip, count(*) AS purchases, count(*) / sum(count(*)) OVER () AS share
  FROM purchases GROUP BY client_ip) t
WHERE share >= 0.005
"""

REPEAT_BUYERS_SQL = """
SELECT client_ip, count(DISTINCT purchase_date) AS dates, min(purchase_date) AS first_date,
       max(purchase_date) AS last_date, count(*) AS purchases
FROM purchases WHERE client_ip IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY client_ip HAVING count(DISTINCT purchase_date) >= 2
"""

CLUSTER_AND_SORT_SQL = """
SELECT product_category, product_name, product_price FROM purchases
"""

WRITE_PURCHASE_LOG_SQL = """
SELECT NULLIF(product_name, '') AS product_name, NULLIF(product_category, '') AS product_category,
       product_price, NULLIF(tstmp, '') AS tstmp, NULLIF(client_ip, '') AS client_ip,
       CAST(purchase_date AS DATE) AS purchase_date
FROM purchases
"""
