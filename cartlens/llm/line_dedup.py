"""Remove lines that many documents share, such as menus, footers and licences.

Lines are compared by a normalised key.  A long enough key found in enough
documents stays only in the document with the largest ``doc_id`` among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import BLANKS, fold_case, join_side, staged

MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def split_lines(text: Column) -> Column:
    """Lines of a text cut at newlines; null and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id, text_hash, position, k1, k2`` of every line long enough to be compared."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    key = fold_case(F.btrim("line", F.lit(BLANKS)))
    # Two seeded hashes make one of 128 bits.
    return (lines.select("doc_id", "text_hash", "position", key.alias("key")).where(F.char_length("key") >= min_length)
            .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("k1"),
                    F.xxhash64(F.lit(1), "key").alias("k2")))


def shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``k1, k2, keep_id``: keys of lines found in at least ``min_documents`` documents."""
    per_document = _keyed_lines(docs, min_length).groupBy("k1", "k2", "doc_id").agg(F.lit(1).alias("__one"))
    return (per_document.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keep_id"))
            .where(F.col("documents") >= min_documents).select("k1", "k2", "keep_id"))


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before.  Rows with one ``doc_id`` are one document when
    sharing is counted, and rows without ``doc_id`` are one too.  A null text becomes empty.  Columns of ``docs``
    with the two added names are replaced.
    """
    shared = join_side(staged(shared_lines(docs, min_length, min_documents), "shared-lines"))
    dropped = (_keyed_lines(docs, min_length).join(shared, ["k1", "k2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
               .agg(F.collect_set("position").alias("__dropped")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    lines = split_lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
    text = F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n"))
    joined = docs.join(dropped, same, "left").withColumn("__lines", lines)
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.size("__lines").cast("long").alias("n_lines"),
                         F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document and the SHA-256 of what stays."""
    docs = drop_shared_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
