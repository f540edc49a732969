"""Audit how quality filters overlap: what each removes first, in every order they can be applied.

Five filters fail a document: A - too few words; B - too few different words; C - too many capital letters;
D - symbols of code or markup; E - a copy of another document's text.  Word figures come from a sparse
document-term matrix.  Every word has one code in all parts of the corpus, and each task lays the documents
it reads out as rows of the matrix in compressed form: row sums are the words of a document and stored
entries its different words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import join_side, staged, text_parts

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
_FLUSH = 1 << 19


def word_codes(words: Iterable[bytes], code: Callable[[bytes], int]) -> np.ndarray:
    """Unsigned 64-bit codes of some words, as signed numbers for Spark."""
    return np.fromiter(map(code, words), np.uint64).view(np.int64)


def clashing_words(docs: DataFrame, code: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> dict[bytes, int]:
    """Codes for the words of ``text`` (UTF-8) whose usual code belongs to another word too.

    Together with ``code`` this is a dictionary of the whole corpus that every task can hold: among a
    billion words, two share a 64-bit hash about once in forty times.  Words are compared by a second
    hash; their own letters are read only where two clash.
    """
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: set[bytes] = set()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"code": word_codes(known, code), "check": np.fromiter(map(xxhash.xxh32_intdigest, known), np.int64)})

        for part in text_parts(batches):
            known.update(*(t.split() for t in part["text"] if t))
            if len(known) > _FLUSH:
                yield rows()
                known.clear()
        if known:
            yield rows()

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    found = texts.mapInPandas(distinct, "code long, check long").groupBy("code").agg(
        F.min("check").alias("low"), F.max("check").alias("high"))
    shared = {r.code % (1 << 64) for r in found.where("low <> high").select("code").collect()}
    if not shared:
        return {}

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_parts(batches):
            yield pd.DataFrame({"word": list({w for t in part["text"] if t for w in t.split() if code(w) in shared})})

    words = [bytes(r.word) for r in texts.mapInPandas(spell, "word binary").distinct().collect()]
    return {w: xxhash.xxh64_intdigest(b"%d " % i + w) for i, w in enumerate(sorted(words))}


@dataclass
class TermMatrix:
    """Documents as rows and words as columns, in compressed sparse rows.

    Entries ``starts[i]`` to ``starts[i + 1]`` belong to row ``i``: ``codes`` has their words, ``counts`` how often they come.
    """

    starts: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes | None], clashing: Mapping[bytes, int],
           code: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> TermMatrix:
        rows = [Counter((t or b"").split()) for t in texts]
        starts = np.cumsum([0, *map(len, rows)])
        code_of = (lambda w: clashing.get(w) or code(w)) if clashing else code
        counts = np.fromiter(chain.from_iterable(row.values() for row in rows), np.int64, starts[-1])
        return cls(starts, word_codes(chain.from_iterable(rows), code_of), counts)

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.starts])

    def row_entries(self) -> np.ndarray:
        return np.diff(self.starts)


def character_failures(text: bytes) -> tuple[bool, bool]:
    """Whether a UTF-8 text has too many capital letters, and whether it holds one of the symbols."""
    symbols = np.frombuffer(text, dtype=np.uint8)
    capitals = int(((symbols >= ord("A")) & (symbols <= ord("Z"))).sum())
    code_points = int(((symbols & 0xC0) != 0x80).sum())
    return 100 * capitals > MAX_CAPITALS_PERCENT * code_points, any(c in text for c in SYMBOLS)


def filter_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, source, failed`` for every row of ``docs``; ``failed`` has the letters of the filters that it fails.

    A null text counts as empty.  A document is a copy if a smaller ``doc_id`` has exactly its text; a row without
    ``doc_id`` is one if any row with a ``doc_id`` has it.  Rows that repeat a ``doc_id`` and its text are not copies of each other.
    """
    clashing = clashing_words(docs)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_parts(batches):
            texts = [t or b"" for t in part["text"]]
            matrix = TermMatrix.of(texts, clashing)
            words, distinct = matrix.row_sums(), matrix.row_entries()
            fails = np.column_stack([words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                                     [character_failures(t) for t in texts]])
            yield part[["doc_id", "source"]].assign(
                failed=["".join(f for f, failed in zip(FILTERS, row) if failed) for row in fails],
                digest=[sha256(t).digest() for t in texts])

    rows = docs.select("doc_id", "source", F.col("text").cast("binary").alias("text"))
    judged = staged(rows.mapInPandas(judge, "doc_id long, source string, failed string, digest binary"), "filter-failures")
    repeated = (judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("digest", "first_id"))
    first = F.col("first_id")
    copied = F.coalesce(F.col("doc_id") > first, first.isNotNull())
    return judged.join(join_side(staged(repeated, "repeated-texts")), "digest", "left").select(
        "doc_id", "source", F.concat("failed", F.when(copied, "E").otherwise("")).alias("failed"))


def audit_orders(failures: DataFrame) -> DataFrame:
    """What every filter removes at its step, for all orders of the filters.

    ``failures`` has ``part, failed, good, toxic``.  Returns ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``, one row per part, order and step.  Documents are
    first counted by the set of filters they fail, so only those counts meet the orders.
    """
    counted = failures.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = counted.withColumn("filter_order", F.explode(orders)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.col("filter_order").substr(F.col("step"), F.lit(1))
    earlier = F.col("filter_order").substr(F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", letter)
    # Filters passed over on the way: none of the earlier letters may be among the failed ones.
    reached = F.call_function("translate", F.col("failed"), earlier, F.lit("")) == F.col("failed")
    removed = fails & reached

    def total(which, of="n"):
        return F.sum(F.when(which, F.col(of)).otherwise(0))

    # In a share 1 / length(failed) of all orders this filter comes before the others that fail the document.
    first_in = F.when(fails, F.col("n") * F.lit(len(list(permutations(FILTERS)))) / F.length("failed")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(removed).alias("removed"), total(fails & ~reached).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"), F.sum(first_in).cast("long").alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the filters over all documents, per source (null counts as empty), with what good and toxic ones are lost."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return audit_orders(filter_failures(docs).join(labels, "doc_id", "left").select(
        F.coalesce("source", F.lit("")).alias("part"), "failed", "good", "toxic"))
