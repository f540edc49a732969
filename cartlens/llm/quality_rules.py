"""Reject junk documents by simple rules and an isolation forest over rule statistics.

The forest learns what clean documents look like from a bounded sample of
labelled rows.  Documents that few random splits isolate are anomalies; the
path length below which a document is rejected is the one that best tells
labelled junk from labelled clean text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .isolation_forest import IsolationForest
from .statistics import NAMES, labelled_features, shape_features, statistics_matrix

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LABELLED = 20_000
# Losing a clean document weighs as much as keeping so many junk ones.
CLEAN_WEIGHT = 10

_VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean")


def base_rules_fail(stats: np.ndarray) -> np.ndarray:
    """Too few words, or too many words in repeated eight-word windows."""
    words, repeats = stats[:, NAMES.index("n_words")], stats[:, NAMES.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


@dataclass
class AnomalyRule:
    """A fitted forest and the shortest path length that a document may have."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(cls, features: np.ndarray, clean: np.ndarray) -> AnomalyRule | None:
        """Fit on labelled rows; without any clean row there is nothing to compare with."""
        if not clean.any():
            return None
        forest = IsolationForest.fit(features[clean], features.min(axis=0), features.max(axis=0))
        paths = forest.path_length(features)
        order = np.argsort(paths)
        cost = np.concatenate([[0], np.cumsum(np.where(clean[order], CLEAN_WEIGHT / clean.sum(),
                                                       -1 / max((~clean).sum(), 1)))])
        best = int(np.argmin(cost))
        if best == 0:
            return cls(forest, -np.inf)
        upper = paths[order[min(best, len(order) - 1)]]
        return cls(forest, float(paths[order[best - 1]] + upper) / 2)


def fit_anomaly_rule(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AnomalyRule | None:
    """Learn from documents that pass the base rules and are labelled (``doc_id, quality``)."""
    stats, features, quality = labelled_features(docs, labels.select("doc_id", F.col("quality").alias("label")),
                                                 max_labelled)
    passed = ~base_rules_fail(stats)
    return AnomalyRule.fit(features[passed], quality[passed] == 1)


def quality_verdict(text: Column, rule: AnomalyRule | None) -> Column:
    """A struct of the rule statistics, ``base_failed`` and ``kept`` for a text column."""
    @F.pandas_udf(_VERDICT)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            stats = statistics_matrix(batch)
            failed = base_rules_fail(stats)
            kept = ~failed
            if rule is not None and kept.any():
                kept[kept] = rule.forest.path_length(shape_features(stats[kept])) >= rule.threshold
            yield pd.DataFrame(dict(zip(NAMES[:5], stats.T[:5])) | {"base_failed": failed, "kept": kept})
    return judge.asNondeterministic()(text.cast("binary"))


def keep_quality_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The documents that pass the rules, with the columns of ``docs``.

    Null and empty texts have no words and are rejected.  If no clean
    document is labelled, only the base rules decide.
    """
    rule = fit_anomaly_rule(docs, labels, max_labelled)
    return docs.where(quality_verdict(F.col("text"), rule)["kept"])


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the verdict on every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    rule = fit_anomaly_rule(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", quality_verdict(F.col("text"), rule).alias("verdict"))
            .select("doc_id", "verdict.*"))
