"""Publishing reports to a relational database over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a host or a credential.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table whole with the rows of ``df``."""
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


# Digits before and after the point that each whole-number type holds.
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _loses_values(source: T.DataType, target: T.DataType) -> bool:
    """Whether some value of a numeric source type does not fit the target type exactly."""
    whole, kept = _DIGITS.get(type(source)), _DIGITS.get(type(target))
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return source.scale > target.scale or source.precision - source.scale > target.precision - target.scale
        return isinstance(source, (T.FloatType, T.DoubleType)) or (
            whole is not None and whole > target.precision - target.scale)
    if kept is not None:
        return isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType)) or (whole is not None and whole > kept)
    if isinstance(target, (T.FloatType, T.DoubleType)):
        exact = 7 if isinstance(target, T.FloatType) else 15
        if isinstance(source, T.DecimalType):
            return source.precision > exact
        return (isinstance(source, T.DoubleType) and isinstance(target, T.FloatType)) or (
            whole is not None and whole > exact)
    return False


def check_not_narrowing(source: T.StructType, target: T.StructType) -> None:
    """Raise if a column, matched by position, could lose values in the target's type."""
    for src, dst in zip(source.fields, target.fields):
        if _loses_values(src.dataType, dst.dataType):
            raise ValueError(f"column {dst.name}: {src.dataType.simpleString()} would be narrowed "
                             f"to {dst.dataType.simpleString()}")


def publish_export(spark: SparkSession, export_path: str, export_schema: T.StructType, url: str, table: str,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Append an exported CSV folder to an existing table, matching columns by position.

    The export is read with its own schema and renamed to the target's
    column names in order.  The job fails rather than narrow a value to a
    smaller type.
    """
    target = read_jdbc(spark, url, table, properties)
    if len(target.columns) != len(export_schema.fields):
        raise ValueError(f"export has {len(export_schema.fields)} columns, table {table} has {len(target.columns)}")
    check_not_narrowing(export_schema, target.schema)
    rows = spark.read.schema(export_schema).option("mode", "FAILFAST").csv(export_path)
    renamed = rows.toDF(*target.columns)
    renamed.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
    return read_jdbc(spark, url, table, properties)
