"""Exact quantiles per group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import staged

CELLS_PER_DOUBLING = 64


def exact_quantiles(df: DataFrame, key: str, value: str, points: Mapping[str, float]) -> DataFrame:
    """One row per ``key`` with a column for every named point (0 to 1), interpolated linearly.

    Of ``n`` sorted values numbered from 0, point ``p`` lies at position
    ``p * (n - 1)``.  Values are first counted in cells of similar size; only
    the cells that hold a wanted position are then sorted.  Rows whose key or
    value is null, or whose value is not a number, are left out.
    """
    number = F.col("value")
    cell = (F.signum(number) * F.floor(F.log2(1 + F.abs(number)) * CELLS_PER_DOUBLING)).alias("cell")
    rows = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value")).dropna()
    values = staged(rows.where(~F.isnan("value")).groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
                    .select("key", "value", cell, "n"), "value-counts")

    def before(keys: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    positions = {name: F.lit(float(p)) * (F.col("total") - 1) for name, p in points.items()}

    def holds(position: Column) -> Column:
        return (position >= F.col("first")) & (position < F.col("first") + F.col("n"))

    cells = (values.groupBy("key", "cell").agg(F.sum("n").alias("n"))
             .withColumn("first", before(["key"], "cell"))
             .withColumn("total", F.sum("n").over(Window.partitionBy("key"))))
    wanted = F.lit(False)
    for position in positions.values():
        wanted = wanted | holds(F.floor(position)) | holds(F.ceil(position))
    cells = cells.where(wanted).select("key", "cell", F.col("first").alias("cell_first"), "total")
    ranked = values.join(cells, ["key", "cell"]).withColumn(
        "first", F.col("cell_first") + before(["key", "cell"], "value"))

    def interpolated(position: Column) -> Column:
        part = position - F.floor(position)
        return F.sum(F.when(holds(F.floor(position)), number * (1 - part)).otherwise(0.0)
                     + F.when((part > 0) & holds(F.ceil(position)), number * part).otherwise(0.0))

    return ranked.groupBy(F.col("key").alias(key)).agg(*[interpolated(p).alias(name) for name, p in positions.items()])
