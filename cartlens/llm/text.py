"""Shared text rules: what a word is, ASCII case folding, splits by doc_id, tables for joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import staged

# Blank characters that end a word: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Largest table of a few short columns that is sent whole to every task.
BROADCAST_ROWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the doc_id written as text, modulo ``divisor``; -1 for a null doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(-1))


def join_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table for a join with documents, broadcast if it has at most ``max_rows`` rows.

    The texts on the other side then stay where they are.  A larger table is
    joined by shuffling both sides.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def text_parts(batches: Iterable[pd.DataFrame], size: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows of some batches in parts with about ``size`` bytes or characters of ``text``.

    A task's memory then follows its longest text, not the number of rows in a batch.
    """
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64)
        yield from (part for _, part in batch.groupby(ends // size))
