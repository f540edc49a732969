"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is mapped to the bit counts of its 32 two-bit segments.  The
Manhattan distance of two such count vectors never exceeds the number of
bits in which the fingerprints differ, so it bounds the search from below.
The vectors are joined over grids on groups of segments: vectors within the
distance agree on all but a few groups, hence share a cell of at least one
grid.  Candidates are then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .components import connected_components
from .text import join_side, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 64
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text over word shingles, repeats counted.

    A bit is set when more than half of the shingle hashes have it.  A text
    with fewer words than a shingle is one shingle; without words, or null, it is 0.
    """
    words = (text or b"").lower().split()  # on bytes: A-Z only, and ASCII blanks only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                          for s in zip(*(words[i:] for i in range(width)))), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column, computed in batches."""
    @F.pandas_udf(T.LongType())
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")
    return compute(text.cast("binary"))


def segment_counts(value: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary (00, 01, 11) in its segment.

    The Manhattan distance of two count vectors is then the bit count of their XOR.
    """
    low, high = 0x5555555555555555, 0xAAAAAAAAAAAAAAAA - (1 << 64)
    return (value.bitwiseOR(F.shiftrightunsigned(value, 1)).bitwiseAND(F.lit(low))
            .bitwiseOR(value.bitwiseAND(F.shiftleft(value, 1)).bitwiseAND(F.lit(high))))


def grid_masks(max_bits: int) -> list[int]:
    """Masks of the segment groups that form each grid, as signed longs.

    With four more groups than ``max_bits``, vectors within that distance
    agree on at least four groups, and there is one grid for each choice of four.
    """
    groups = np.array_split(np.arange(32), max_bits + 4)
    masks = [sum(3 << 2 * int(s) for g in chosen for s in g) for chosen in combinations(groups, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``value`` within ``max_bits`` bits.

    Cells with up to ``crowded`` fingerprints are searched pair by pair.  In
    larger ones pairs would grow with the square, so there, for the usual
    distance of two bits, fingerprints are linked through the points between
    them (see ``_shared_points``).  Either way no two fingerprints within the
    distance end up in different connected classes.
    """
    points = values.select("value", segment_counts(F.col("value")).alias("counts"))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                                for i, m in enumerate(grid_masks(max_bits))]))
    placed = points.select("value", "counts", cells.alias("at")).select("value", "counts", "at.grid", "at.cell")
    sizes = placed.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = staged(placed.join(sizes, ["grid", "cell"]), "cells")
    few = shared.where(F.col("n") <= crowded) if max_bits == 2 else shared
    other = few.select("grid", "cell", F.col("value").alias("other"), F.col("counts").alias("other_counts"))
    close = ((F.col("value") < F.col("other"))
             & (F.bit_count(F.col("counts").bitwiseXOR(F.col("other_counts"))) <= max_bits)
             & (F.bit_count(F.col("value").bitwiseXOR(F.col("other"))) <= max_bits))
    pairs = few.join(other, ["grid", "cell"]).where(close).select(F.col("value").alias("a"), F.col("other").alias("b"))
    if max_bits == 2:
        dense = shared.where(F.col("n") > crowded).select("value").distinct()
        pairs = pairs.unionByName(_shared_points(dense))
    return pairs.distinct()


def _shared_points(values: DataFrame) -> DataFrame:
    """Link fingerprints up to two bits apart, in time linear in their number.

    Two fingerprints differ in at most two bits exactly when some point is at
    most one bit from both.  At most 65 fingerprints lie around a point, and
    each is linked to the smallest of them.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long")
                                             for i in range(64)])
    around = values.select("value", F.explode(flips).alias("flip")).select(
        "value", F.col("value").bitwiseXOR(F.col("flip")).alias("point"))
    smallest = F.min("value").over(Window.partitionBy("point"))
    return (around.select(F.col("value").alias("b"), smallest.alias("a")).where(F.col("a") < F.col("b"))
            .select("a", "b"))


def _classes(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` of every row; ``component`` names its class."""
    marked = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    values = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_id"))
    values = staged(values, "distinct-fingerprints")
    classes = connected_components(fingerprint_links(values.select("value"), max_bits))
    labelled = values.join(classes, values["value"] == classes["node"], "left").withColumn(
        "component", F.coalesce("component", "value"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = staged(labelled.join(smallest, "component").select(
        F.col("value").alias("fingerprint"), "component", "component_id"), "fingerprint-classes")
    return marked.join(found, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links (null ids are passed over).  Null, empty and wordless texts have fingerprint 0.
    """
    return _classes(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one, the smallest ``doc_id``, left of each near-duplicate class.

    Columns are those of ``docs``.  Where different texts share a ``doc_id``, each is
    judged by itself.  A row without a ``doc_id`` stays only in a class where no row has one.
    Rows equal in ``doc_id`` and text stay or go together; an empty table stays empty.
    """
    classes = staged(_classes(docs, shingle_words, max_bits).select("doc_id", "text_hash", "component", "component_id"),
                     "near-classes")
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # Texts that share the smallest id of their class: one of them stays.
    stays = classes.where(smallest).groupBy("component").agg(F.min("text_hash").alias("stays"))
    other = classes.where(smallest).join(stays, "component").where(F.col("text_hash") != F.col("stays"))
    gone = classes.where(~smallest).select("doc_id", "text_hash").unionByName(other.select("doc_id", "text_hash"))
    gone = join_side(staged(gone.distinct().toDF("__id", "__hash"), "near-copies"))
    same = docs["doc_id"].eqNullSafe(gone["__id"]) & (F.xxhash64(docs["text"]) == gone["__hash"])
    return docs.join(gone, same, "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
