"""Pack documents into fixed-length training sequences, best fit first, under conflict rules.

A document longer than a sequence is cut into full pieces and a rest.  Every
piece goes to the fullest sequence with room for it that holds neither a
copy of the same text nor too many documents of its source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

CAPACITY = 32_768
PIECES_PER_BATCH = 2_048
# A source may fill this many times its share of a sequence's usual number of pieces,
# but no more than half of them, or its own share if that is larger.
SOURCE_SLACK = 4


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for every piece, placing large pieces first.

    Each bin carries two bitmaps, of source places and of duplicate clusters
    in it.  ``sources`` and ``clusters`` are small codes from 0; a piece
    cannot join a bin that has its source place or its cluster.  Pieces of one
    cluster are of one size and come one after another; bins that got one are set aside until
    the last of them is placed, so the search does not pass them again and again.
    """
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    open_bins: list[tuple[int, int]] = []  # (room left, bin), in order of room
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    aside: list[tuple[int, int]] = []
    before = None
    for i in np.lexsort((clusters, -sizes)):
        if (sizes[i], clusters[i]) != before:
            before = sizes[i], clusters[i]
            if len(aside) > 1:
                open_bins = sorted(open_bins + aside)
            elif aside:
                insort(open_bins, aside[0])
            aside = []
        size, source, cluster = int(sizes[i]), 1 << int(sources[i]), 1 << int(clusters[i])
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (source_bits[open_bins[at][1]] & source or cluster_bits[open_bins[at][1]] & cluster):
            at += 1
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        bins[i], offsets[i] = chosen, capacity - room
        source_bits[chosen] |= source
        cluster_bits[chosen] |= cluster
        if room > size:
            aside.append((room - size, chosen))
    return bins, offsets


def source_places(sources: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Codes of (source, place): a common source has more places, so more of it fits a sequence.

    A source that has the batch to itself has nothing to be mixed with and keeps all its places.
    """
    names, codes, counts = np.unique(sources, return_inverse=True, return_counts=True)
    usual = capacity / max(float(sizes.mean()), 1.0)
    share = counts / max(len(sources), 1)
    most = np.maximum(share, 0.5) if len(names) > 1 else SOURCE_SLACK
    places = np.maximum(1, np.ceil(usual * np.minimum(SOURCE_SLACK * share, most))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(places)[:-1]])
    order = np.lexsort((-sizes, codes))  # pieces of like size, packed one after another, get different places
    rank = np.empty(len(codes), dtype=np.int64)
    rank[order] = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[codes] + rank % places[codes]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, pieces_per_batch: int = PIECES_PER_BATCH) -> DataFrame:
    """Where every piece of every document goes, in characters.

    Returns ``doc_id, piece, start, length, sequence, position``: characters
    ``start`` to ``start + length`` of the text lie at ``position`` of a
    sequence of ``capacity`` characters, each piece followed by one end mark.
    Null and empty texts are a piece of length 0.  Documents are dealt by
    hash into batches of about ``pieces_per_batch`` pieces, each packed by one task.
    """
    cells = capacity - 1
    length = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    pieces = docs.select(
        "doc_id", F.xxhash64("source").alias("source"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster"), length.alias("chars"))
    pieces = pieces.withColumn("piece", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("chars") / cells) - 1, F.lit(0)).cast("int"))))
    pieces = (pieces.withColumn("start", F.col("piece").cast("long") * cells)
              .withColumn("length", F.least(F.col("chars") - F.col("start"), F.lit(cells).cast("long"))).drop("chars"))
    total = docs.agg(F.sum(F.greatest(F.ceil(length / cells), F.lit(1)))).first()[0] or 0
    batches = max(1, -(-total // pieces_per_batch))
    dealt = pieces.withColumn("batch", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(batches)))

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["doc_id", "piece", "cluster"], ignore_index=True)
        sizes = batch["length"].to_numpy() + 1
        # Pieces of one text differ, so the piece number is part of the cluster.
        _, clusters = np.unique(batch[["cluster", "piece"]].to_numpy(), axis=0, return_inverse=True)
        bins, offsets = best_fit(sizes, source_places(batch["source"].to_numpy(), sizes, capacity),
                                 clusters.reshape(-1), capacity)
        return batch.assign(sequence=batch["batch"] * (1 << 32) + bins, position=offsets)[
            ["doc_id", "piece", "start", "length", "sequence", "position"]]

    return dealt.groupBy("batch").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, sequence long, position long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 32,768 characters."""
    return pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
