"""Landed files, catalog tables, dimension CSV loads, exports and merges."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from cartlens.sources import tables
from cartlens.sources.jdbc import check_not_narrowing

PURCHASE = ("product_name string, product_category string, product_price double, tstmp string, "
            "client_ip string, purchase_date string")

# Made-up purchases, including nulls, an empty string and an undated row.
ROWS = [
    ("kettle", "kitchen", 48.95, "2025-03-06T09:26:53.000+03:00", "61.14.200.7", "2025-03-06"),
    ("kettle", "kitchen", 48.95, "2025-03-06T09:26:53.000+03:00", "61.14.200.7", "2025-03-06"),
    ("mug", None, None, "2025-03-07T01:00:00.000+00:00", "1.2.3", "2025-03-07"),
    ("lamp", "", 1.0e7, "07/03/2025 10:00:00", None, None),
    (None, "decor", 0.1, "2025-03-14T10:00:00.000+00:00", "10.0.0.1", "2025-03-14"),
    (" lamp ", "decor ", 2.0, "2025-03-07T10:00:00.000+00:00", " 10.0.0.2", "2025-03-07"),
]


def _purchases(spark):
    return spark.createDataFrame(ROWS, PURCHASE)


@pytest.mark.parametrize("source, target, fits", [
    ("double", "float", False), ("double", "decimal(30,2)", False), ("bigint", "float", False), ("bigint", "int", False),
    ("bigint", "decimal(5,0)", False), ("decimal(9,2)", "int", False), ("int", "bigint", True), ("int", "double", True),
    ("bigint", "decimal(19,0)", True), ("float", "double", True), ("string", "string", True)])
def test_narrowing_is_refused(spark, source, target, fits):
    schemas = [spark.createDataFrame([], f"v {t}").schema for t in (source, target)]
    if fits:
        check_not_narrowing(*schemas)
    else:
        with pytest.raises(ValueError, match="narrowed"):
            check_not_narrowing(*schemas)
