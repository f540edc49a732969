"""Score document quality with a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .discriminant import QuadraticDiscriminant
from .statistics import labelled_features, shape_features, statistics_matrix
from .text import id_remainder

MAX_LABELLED = 20_000


def fit_quality_classifier(docs: DataFrame, labels: DataFrame,
                           max_labelled: int = MAX_LABELLED) -> QuadraticDiscriminant | float:
    """Fit on at most about ``max_labelled`` documents labelled by ``quality`` 0 or 1.

    A covariance needs two rows of a class; with fewer, the share of
    class 1 (one half if nothing is labelled) is returned as a constant score.
    """
    _, features, quality = labelled_features(docs, labels.select("doc_id", F.col("quality").alias("label")),
                                             max_labelled)
    if min((quality == 0).sum(), (quality == 1).sum()) < 2:
        return float(np.mean(quality)) if len(quality) else 0.5
    return QuadraticDiscriminant.fit(features, quality)


def quality_score(text: Column, model: QuadraticDiscriminant | float) -> Column:
    """Probability that a text is of quality 1; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            if isinstance(model, float):
                yield pd.Series(np.full(len(batch), model))
            else:
                yield pd.Series(model.score(shape_features(statistics_matrix(batch))))
    return score.asNondeterministic()(text.cast("binary"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = fit_quality_classifier(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
