"""Build a training corpus: from raw documents to packed sequences.

``run(spark, tables_dir)`` applies the stages in order.  Each takes the documents that the
one before it kept; its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.exact_dedup import drop_copies
from cartlens.llm.mixing import mix_sources
from cartlens.llm.packing import pack_documents
from cartlens.llm.quality_rules import keep_quality_documents
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.llm.text import staged
from cartlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk documents, judged against the labelled ones."""
    return keep_quality_documents(docs, read_table(spark, tables_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group with fingerprints of three-word shingles up to two bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come to their target weights."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed layout."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
