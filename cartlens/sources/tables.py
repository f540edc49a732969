"""Reading the project's tables and keeping managed tables up to date.

Tables live as Parquet under a folder given by the caller, one
``<name>.parquet`` per table.  Columns are selected by name so only the
needed columns are read from the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import PURCHASE_COLUMNS
from ..session import drop_work_dir, new_work_dir

UNDATED_FOLDER = "__HIVE_DEFAULT_PARTITION__"
REPLACED_DATES = "replaced-dates"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table from a folder, optionally keeping some columns."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def purchases(spark: SparkSession, tables_dir: str, with_date: bool = True) -> DataFrame:
    """The landed purchase table (five fields plus ``purchase_date``)."""
    cols = [*PURCHASE_COLUMNS, "purchase_date"] if with_date else list(PURCHASE_COLUMNS)
    return read_table(spark, tables_dir, "purchases", cols)


def network_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "network_blocks")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_log")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and return a scan of it.

    For results that several later steps read: nothing upstream is computed
    twice, nothing stays cached in the session, and a lost executor costs
    only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Replace a catalog table whole with the rows of ``df`` and return the table.

    The write goes to a table in the session catalog; with ``path`` the
    table is external and its files live at that path.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, name: str, fmt: str = "orc", path: str | None = None) -> DataFrame:
    """Drop and recreate a columnar table, insert ``df`` and return a scan of it."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = spark.createDataFrame([], df.schema).write.format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    df.write.insertInto(name)
    return spark.table(name)


def _table_detail(target: DataFrame, detail: str) -> str:
    return target.where(F.col("col_name") == detail).first().data_type


def _folder_of(root: str, date_col: str, day: str | None) -> str:
    return f"{root}/{date_col}={UNDATED_FOLDER if day is None else day}"


def _partition(date_col: str, day: str | None) -> str:
    return f"PARTITION ({date_col} = {'null' if day is None else repr(day)})"


def is_one_of(column: str, values: list) -> Column:
    """Membership that also finds null."""
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(column).isNull() & F.lit(None in values))


def point_dates_at(spark: SparkSession, target: str, root: str, days: list[str | None], date_col: str) -> None:
    """Let the partitions of ``days`` be read from their folders below ``root``; missing ones are added."""
    if not days:
        return
    places = {_partition(date_col, day): _folder_of(root, date_col, day) for day in days}
    spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS " + " ".join(f"{p} LOCATION '{f}'" for p, f in places.items()))
    for partition, folder in places.items():
        spark.sql(f"ALTER TABLE {target} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(target)


def _bring_home(spark: SparkSession, target: str, days: list[str | None], date_col: str) -> None:
    """Write dates that are read from elsewhere into the table's own folder, over the files they had there."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {target}")
    home = _table_detail(detail, "Location")
    (spark.table(target).where(is_one_of(date_col, days)).hint("rebalance", F.col(date_col))
     .write.format(_table_detail(detail, "Provider")).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).save(home))
    point_dates_at(spark, target, home, days, date_col)


def finish_replaced_dates(spark: SparkSession, target: str, date_col: str = "purchase_date") -> list[str | None]:
    """Complete what an interrupted :func:`upsert_by_date` left open; returns the dates concerned.

    Those dates are still read from the work folder, while files they replace lie in the table's own.
    """
    folder = F.col("_metadata.file_path")
    away = (spark.table(target).where(folder.contains(f"/{REPLACED_DATES}-"))
            .select(F.col(date_col).cast("string")).distinct())
    days = [row[0] for row in away.collect()]
    if days:
        _bring_home(spark, target, days, date_col)
    return days


def upsert_by_date(target: str, batch: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Replace every ``date_col`` partition of ``target`` present in ``batch``.

    ``target`` is a catalog table partitioned by ``date_col``, whose partitions lie in
    the table's own folder.  Only the dates in the batch are rewritten, and rerunning the same batch changes nothing.

    The new rows are first written whole to the work folder.  The table then reads these dates from there
    while their old files are overwritten, and is switched back afterwards.  So a run that is cut off at any point
    leaves every date whole, as it was or as it should be, and the next run completes it.
    """
    spark = batch.sparkSession
    finish_replaced_dates(spark, target, date_col)
    columns = spark.table(target).columns
    waiting = new_work_dir(spark, REPLACED_DATES)
    provider = _table_detail(spark.sql(f"DESCRIBE TABLE EXTENDED {target}"), "Provider")
    batch.select(*columns).write.format(provider).partitionBy(date_col).save(waiting)
    written = spark.read.format(provider).schema(spark.table(target).schema).load(waiting)
    days = [row[0] for row in written.select(F.col(date_col).cast("string")).distinct().collect()]
    if days:
        point_dates_at(spark, target, waiting, days, date_col)
        _bring_home(spark, target, days, date_col)
    drop_work_dir(spark, waiting)
    return spark.table(target)
