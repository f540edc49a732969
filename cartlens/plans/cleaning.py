"""Purchases made ready for analysis, and prices that look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..functions import lines as L
from ..operators.quantiles import exact_quantiles

PRICE_TOLERANCE = 1e-6


def clean_name(name: Column | str) -> Column:
    """A name in lower case without blanks around it; null if nothing remains."""
    return F.nullif(F.trim(F.lower(name)), F.lit(""))


def clean_purchases(purchases: DataFrame, category_list: DataFrame, product_list: DataFrame) -> DataFrame:
    """Distinct purchases with one spelling of names, times as instants and only well-formed addresses.

    ``listed`` tells whether product and category both occur in their word lists.
    """
    def known(words: DataFrame, column: str, flag: str) -> DataFrame:
        return words.select(clean_name(column).alias(f"product_{flag}")).dropna().distinct().withColumn(flag, F.lit(True))

    rows = purchases.distinct().select(
        clean_name("product_name").alias("product_name"), clean_name("product_category").alias("product_category"),
        "product_price", L.instant_of_zoned_text(L.zoned_time_text("tstmp")).alias("event_time"),
        F.when(A.is_valid_address("client_ip"), F.col("client_ip")).alias("client_ip"),
        F.to_date("purchase_date").alias("purchase_date"))
    rows = (rows.join(known(product_list, "product", "name"), "product_name", "left")
            .join(known(category_list, "category", "category"), "product_category", "left"))
    return rows.select("product_name", "product_category",
                       (F.col("name").isNotNull() & F.col("category").isNotNull()).alias("listed"),
                       "product_price", "event_time", "client_ip", "purchase_date")


def unusual_prices(purchases: DataFrame, reach: float = 3.0) -> DataFrame:
    """Purchases priced more than ``reach`` quartile distances outside their product's middle half."""
    quartiles = exact_quantiles(purchases, "product_name", "product_price", {"low_quartile": 0.25, "high_quartile": 0.75})
    distance = (F.col("high_quartile") - F.col("low_quartile")) * reach
    price = F.col("product_price")
    outside = ((price < F.col("low_quartile") - distance - PRICE_TOLERANCE)
               | (price > F.col("high_quartile") + distance + PRICE_TOLERANCE))
    return (purchases.where(~F.isnan("product_price")).join(quartiles, "product_name").where(outside)
            .select(*purchases.columns, "low_quartile", "high_quartile"))


CLEAN_PURCHASES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT NULLIF(trim(lower(product_name)), '') AS product_name, NULLIF(trim(lower(product_category)), '') AS product_category,
             product_price, regexp_extract(coalesce(tstmp, ''),
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})') AS written,
             CASE WHEN regexp_full_match(client_ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}')
                   AND client_ip NOT LIKE '%.' THEN client_ip END AS client_ip,
             CAST(purchase_date AS DATE) AS purchase_date FROM d)
SELECT product_name, product_category,
       coalesce(product_name IN (SELECT trim(lower(product)) FROM product_list WHERE product IS NOT NULL), false)
       AND coalesce(product_category IN (SELECT trim(lower(category)) FROM category_list WHERE category IS NOT NULL), false) AS listed,
       product_price,
       CAST(try_strptime(replace(NULLIF(written, ''), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMPTZ) AS event_time,
       client_ip, purchase_date
FROM c
"""

UNUSUAL_PRICES_SQL = """
WITH r AS (SELECT * FROM purchases WHERE product_name IS NOT NULL AND product_price IS NOT NULL AND NOT isnan(product_price)),
q AS (SELECT product_name, quantile_cont(product_price, 0.25) AS low_quartile, quantile_cont(product_price, 0.75) AS high_quartile
      FROM r GROUP BY product_name)
SELECT r.*, low_quartile, high_quartile FROM r JOIN q USING (product_name)
WHERE product_price < low_quartile - 3 * (high_quartile - low_quartile) - 0.000001
   OR product_price > high_quartile + 3 * (high_quartile - low_quartile) + 0.000001
"""
