"""Surface statistics of a text: words, symbols, repeated lines and windows, letter shapes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!\"'(),-./:;?@[\\]^_`{}~+="
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(WINDOW_WORDS)], dtype=np.uint64)

# What ``text_statistics`` returns, in order.
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks")


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a window of eight words that occurs at least twice in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(codes[i:i + n] * _POWERS[i] for i in range(WINDOW_WORDS))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += repeated
    edges[WINDOW_WORDS:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The statistics in ``NAMES`` of one UTF-8 text; all are 0 for null.

    Words are what lies between ASCII blanks.  Lines without a word count
    neither as lines nor as repeats.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    return (len(words), len(b"".join(words).decode("utf-8", "replace")), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_window_words(words), len(lines), len(set(words)), count(_UPPER), count(_DIGITS), count(_MARKS))


def shape_features(stats: np.ndarray) -> np.ndarray:
    """Length-free features for models, one row per text, from rows of ``text_statistics``."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, upper, digits, marks = (
        stats.reshape(-1, len(NAMES)).T.astype(float))
    some = np.maximum(words, 1)
    letters = np.maximum(chars, 1)
    return np.column_stack([
        np.log1p(words),
        chars / some,
        np.log1p(100 * symbols / letters),
        dup_lines / np.maximum(lines, 1),
        repeats / some,
        np.log1p(distinct) / np.log1p(some),
        upper / letters,
        np.log1p(100 * digits / letters),
        marks / some,
    ])


def statistics_matrix(texts: Iterable[bytes | None]) -> np.ndarray:
    """One row of ``text_statistics`` per text."""
    return np.array([text_statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(NAMES))


def labelled_features(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, features and labels of at most about ``max_rows`` labelled documents.

    ``labels`` has ``doc_id, label``; rows with a null in either are passed
    over.  The sample is drawn by a hash of ``doc_id``, so it is the same on every run.
    """
    labels = labels.dropna()
    share = min(1.0, max_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["doc_id"])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stats": list(statistics_matrix(batch["text"])), "label": batch["label"]})

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
            .select("text", "label").mapInPandas(measure, "stats array<bigint>, label int").toPandas())
    stats = np.array(rows["stats"].tolist(), dtype=np.int64).reshape(-1, len(NAMES))
    return stats, shape_features(stats), rows["label"].to_numpy()
