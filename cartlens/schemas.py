"""Schemas of the project's tables and of the raw text they arrive as."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_COLUMNS = ("product_name", "product_category", "product_price", "tstmp", "client_ip")

# A landed purchase line: five comma-separated fields, no header.
PURCHASE_LINE = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("tstmp", T.StringType()),
    T.StructField("client_ip", T.StringType()),
])

# The network block dimension, read by header name.
NETWORK_BLOCKS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("geoname_id", T.IntegerType()),
    T.StructField("registered_country_geoname_id", T.IntegerType()),
    T.StructField("represented_country_geoname_id", T.IntegerType()),
    T.StructField("is_anonymous_proxy", T.BooleanType()),
    T.StructField("is_satellite_provider", T.BooleanType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("accuracy_radius", T.FloatType()),
])

# The location dimension, read by header name.
LOCATIONS = T.StructType([
    T.StructField("geoname_id", T.IntegerType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("continent_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("subdivision_1_iso_code", T.StringType()),
    T.StructField("subdivision_2_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("metro_code", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("is_in_european_union", T.BooleanType()),
])

# Raw stream lines as they were received.
PURCHASE_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("agent", T.StringType()),
    T.StructField("line", T.StringType()),
])
