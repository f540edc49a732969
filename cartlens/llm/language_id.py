"""Tell a text's language by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  The three letters of a
trigram are bound into one vector by shifting each by its place and
multiplying; a text's profile is the sum over its trigrams.  Profiles of
labelled texts are bundled into one prototype per language, and a text gets the
language whose prototype has the highest cosine with its own profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import id_remainder

DIMENSIONS = 512
LETTERS = 1 << 10
UNDETERMINED = "und"
# Texts are profiled together up to this number of texts and of characters, and their trigrams bound
# this many at a time, so memory does not grow with the texts or the size of their alphabet.
_TEXTS, _CHARACTERS, _TRIGRAMS = 256, 1 << 20, 1 << 13
# Profiles are summed as whole numbers of this fraction: a sum is then the same in any order.
_UNIT = 1 << 20


@cache
def _letter_table() -> np.ndarray:
    """Row of the letter vectors for every code point; 0 for what is not a letter."""
    codes = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, 1 + codes % (LETTERS - 1), 0)


@cache
def _letter_vectors() -> tuple[np.ndarray, ...]:
    """Letter vectors as they stand in first, second and third place of a trigram."""
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
    return tuple(np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))


def trigrams(text: str | None) -> np.ndarray:
    """Trigrams of the lower-cased letters as numbers; anything else between letters is one gap."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    letters = _letter_table()[codes]
    if not letters.any():
        return np.empty(0, dtype=np.int64)
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vector of every trigram, one row each."""
    first, second, third = _letter_vectors()
    return (first[grams // LETTERS ** 2] * second[grams // LETTERS % LETTERS] * third[grams % LETTERS]).astype(np.float32)


def profiles(texts: Sequence[str | None]) -> np.ndarray:
    """Unit-length profile of every text, one row each; zero where a text has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    part = np.cumsum([len(t or "") for t in texts], dtype=np.int64) // _CHARACTERS
    cuts = 1 + np.flatnonzero((np.diff(part) > 0) | (np.arange(1, len(texts)) % _TEXTS == 0)) if len(texts) else []
    for at, end in pairwise([0, *cuts, len(texts)]):
        counted = [np.unique(trigrams(t), return_counts=True) for t in texts[at:end]]
        grams, counts = (np.concatenate(part) for part in zip(*counted)) if counted else (np.empty(0), np.empty(0))
        rows = np.repeat(np.arange(len(counted)), [len(found) for found, _ in counted])
        order = np.argsort(grams, kind="stable")
        grams, counts, rows = grams[order], counts[order], rows[order]
        fresh = np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)]
        known, place, starts = grams[fresh], np.cumsum(fresh) - 1, np.append(np.flatnonzero(fresh), len(grams))
        for low in range(0, len(known), _TRIGRAMS):
            some = known[low:low + _TRIGRAMS]
            held = slice(starts[low], starts[low + len(some)])
            table = np.zeros((len(counted), len(some)), dtype=np.float32)
            table[rows[held], place[held] - low] = counts[held]
            out[at:end] += table @ _bound(some)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Prototype vectors of unit length, one row per language."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine (0 to 1) of every text; ``und`` and 0 without letters."""
        found = profiles(texts)
        known = found.any(axis=1) & bool(self.languages)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        cosines = found @ self.prototypes.T
        names = np.array(self.languages, dtype=object)[cosines.argmax(axis=1)]
        return np.where(known, names, UNDETERMINED), np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Bundle prototypes from all rows of ``text, lang``, so the rarest language has one too.

    Rows without language are passed over.  Tasks return one sum per language, which Spark adds up, so
    the driver gets one prototype per language however many tasks there are.
    """
    docs = docs.where(F.col("lang").isNotNull())

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = np.rint(profiles(batch["text"].tolist()) * _UNIT).astype(np.int64)
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    parts = docs.select("text", "lang").mapInPandas(bundle, "lang string, total array<long>")
    totals = (parts.select("lang", F.posexplode("total").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["lang", "place"]))
    languages = list(totals["lang"].unique())
    totals = totals["value"].to_numpy(dtype=float).reshape(len(languages), DIMENSIONS)
    return LanguageModel(languages, totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-9))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            languages, scores = model.predict(batch.tolist())
            yield pd.DataFrame({"lang_pred": languages, "score": scores})
    return detect.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
