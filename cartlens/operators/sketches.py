"""Heavy hitters: the most frequent values from one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, counters: int = 10_000) -> DataFrame:
    """Up to k most frequent values of ``column`` with an ``estimate`` of their rows.

    A frequent-items sketch with ``counters`` counters is filled in every
    task and merged.  The estimate is never below the true count and at most
    ``3.5 / counters`` of all rows above it.  Null is its own value.
    """
    found = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(counters)).alias("top")).select(F.inline("top"))
    return found.select(F.col("item").alias(column), F.col("count").alias("estimate"))
