"""Locate purchases by the block table that was valid when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cidr import BlockIndex, located_blocks

LOCATION_COLUMNS = ("country_name", "city_name")


def purchases_by_block_version(purchases: DataFrame, versions: DataFrame, locations: DataFrame) -> DataFrame:
    """Every purchase with each block row of its version that holds its address and leads to a named country.

    ``versions`` is a block table with ``valid_from`` (see ``sources.versions``).  The version of a purchase is the
    latest one valid on its date, or the first for earlier dates; purchases without a date are left out.  All
    versions are matched in one join, on the version as well as the address.
    """
    starts = sorted(r[0] for r in versions.select("valid_from").distinct().collect())
    if not starts:
        raise ValueError("there is no version of the block table")
    day = F.to_date("purchase_date")
    version = F.coalesce(*[F.when(day >= start, F.lit(start)) for start in reversed(starts)], F.lit(starts[0]))
    dated = purchases.where(day.isNotNull()).select(
        "product_name", "product_price", "client_ip", "purchase_date", version.alias("__version"))
    payload = ["valid_from", "network", "geoname_id", *LOCATION_COLUMNS]
    index = BlockIndex.build(located_blocks(versions, locations, LOCATION_COLUMNS), payload)
    return index.match(dated).where(F.col("__version") == F.col("valid_from")).drop("__version")
