"""Network block tables kept by the date they became valid.

Each version is a folder ``valid_from=yyyy-MM-dd`` of its own.  Adding one writes only that folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_version(blocks: DataFrame, path: str, valid_from: date) -> None:
    """Keep a block table as the one valid from a date; a date that has a version already is an error."""
    blocks.write.mode("error").parquet(f"{path.rstrip('/')}/valid_from={valid_from.isoformat()}")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all versions with their first date as ``valid_from``."""
    return spark.read.parquet(path).withColumn("valid_from", F.to_date("valid_from"))
