"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by the SHA-256 digest of the text.
A new batch is reduced to its distinct digests, anti-joined with the index
by sort-merge (the index side is read in order, without a shuffle), and
what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .text import join_side, staged

INDEX_COLUMNS = "digest binary, keep_id bigint, group_size bigint, keep_rows bigint"
MIN_BUCKETS = 64
ROWS_PER_BUCKET = 1 << 22


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def create_digest_index(spark: SparkSession, table: str, path: str, buckets: int = MIN_BUCKETS) -> None:
    """Create an empty index table at ``path``; choose ``buckets`` for its final size."""
    (spark.createDataFrame([], INDEX_COLUMNS).write.format("parquet").option("path", path)
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))


def add_to_index(batch: DataFrame, table: str, buckets: int = MIN_BUCKETS) -> None:
    """Append the digests of ``batch`` (``doc_id, digest``) that the index lacks.

    Of equal texts in one batch the largest ``doc_id`` is recorded, with the
    number of rows in the batch that hold the text.
    """
    spark = batch.sparkSession
    per_document = batch.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    groups = (per_document.groupBy("digest")
              .agg(F.max(F.struct("doc_id", "rows")).alias("keep"), F.sum("rows").alias("group_size"))
              .select("digest", F.col("keep.doc_id").alias("keep_id"), "group_size",
                      F.col("keep.rows").alias("keep_rows")))
    known = spark.table(table).select("digest")
    fresh = groups.repartition(buckets, "digest").join(known.hint("merge"), "digest", "left_anti")
    fresh.write.insertInto(table)


def mark_copies(docs: DataFrame, table: str, path: str, buckets: int = MIN_BUCKETS) -> DataFrame:
    """Add a batch to the index and report ``doc_id, digest, keep_id, group_size, keep_rows``.

    ``keep_id`` is the document that stays for this text: one seen in an
    earlier batch, or else the largest ``doc_id`` of this one.  Null texts
    equal empty ones, and a null ``doc_id`` stays only where no other row has the text.
    """
    batch = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    add_to_index(batch, table, buckets)
    # Read as plain files: with both sides shuffled, a digest shared by very many rows is split over tasks.
    index = docs.sparkSession.read.schema(INDEX_COLUMNS).parquet(path)
    return batch.join(index, "digest")


def _mark_in_new_index(docs: DataFrame) -> DataFrame:
    """``mark_copies`` against an index made for this batch, with buckets that one task can sort."""
    spark = docs.sparkSession
    buckets = max(MIN_BUCKETS, -(-docs.select("doc_id").count() // ROWS_PER_BUCKET))
    table, path = f"text_digests_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "digest-index")
    create_digest_index(spark, table, path, buckets)
    return mark_copies(docs, table, path, buckets)


def drop_copies(docs: DataFrame, table: str | None = None, path: str | None = None,
                buckets: int = MIN_BUCKETS) -> DataFrame:
    """The documents without exact copies: of equal texts the largest ``doc_id`` stays.

    With an index ``table`` at ``path`` (see ``create_digest_index``), texts that it holds from
    earlier batches are copies too, unless they come again under the ``doc_id`` that stayed
    then; what is new is added to it.  Without one, ``docs`` are only held against each other.
    A row repeated with the same ``doc_id`` and text comes back once.  Columns
    are those of ``docs``; an empty table stays empty.
    """
    if (table is None) != (path is None):
        raise ValueError("an index needs both its table and its path")
    marked = _mark_in_new_index(docs) if table is None else mark_copies(docs, table, path, buckets)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Counted in this batch: the index has the number of rows of the batch that brought the text.
    repeated = marked.where(stays).groupBy("doc_id", "digest").count().where("count > 1")
    copies = (marked.where(~stays).select("doc_id", "digest", F.lit(False).alias("stays"))
              .unionByName(repeated.select("doc_id", "digest", F.lit(True).alias("stays"))))
    copies = staged(copies.select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"), "stays"), "copies")
    gone = join_side(copies.drop("stays"))
    tagged = docs.withColumn("__text_digest", text_digest(F.col("text")))
    same = tagged["doc_id"].eqNullSafe(gone["__id"]) & (tagged["__text_digest"] == gone["__digest"])
    single = tagged.join(gone, same, "left_anti").drop("__text_digest")
    repeated = copies.where("stays").drop("stays")
    if repeated.isEmpty():
        return single
    same = tagged["doc_id"].eqNullSafe(repeated["__id"]) & (tagged["__text_digest"] == repeated["__digest"])
    once = (tagged.join(repeated, same, "left_semi")
            .dropDuplicates(["doc_id", "__text_digest"]).drop("__text_digest"))
    return single.unionByName(once)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text and the number of equal texts."""
    marked = _mark_in_new_index(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return marked.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
