import random
import re

import numpy as np
import pytest

from cartlens.llm.discriminant import QuadraticDiscriminant
from cartlens.llm.quality_classifier import fit_quality_classifier, quality_score
from cartlens.llm.quality_rules import fit_anomaly_rule, keep_quality_documents, quality_verdict
from cartlens.llm.statistics import NAMES, text_statistics
from pyspark.sql import functions as F
from tests.llm.conftest import SCHEMA, sentence


def slow_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = {w: windows.count(w) for w in set(windows)}
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics(rows):
    repeated = "a b c d e f g h i " * 3 + "x\nsame line\nsame line\n \n \n# $5 <b>|"
    for text in [repeated, *[r[1] for r in rows]]:
        if len(text or "") < 50_000:
            assert text_statistics(text.encode() if text else None)[:5] == slow_statistics(text)
    assert len(text_statistics(None)) == len(NAMES)


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up clean prose and junk, half of it labelled."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = ". ".join(sentence(rng, "en", rng.randint(8, 20)).capitalize() for _ in range(rng.randint(3, 12)))
        if i % 6 == 0:
            text = [text.upper() + "!!!", " | ".join(text.split()), text.replace(" ", "$$$ ")][i // 6 % 3]
        rows.append((i, text, "en", "s", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 6 != 0), 0) for i in range(0, 300)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_rules_tell_junk_from_held_out_prose(judged):
    docs, labels = judged
    kept = {r.doc_id for r in keep_quality_documents(docs, labels).where("doc_id >= 300").collect()}
    clean = {i for i in range(300, 600) if i % 6}
    assert len(kept & clean) >= 0.97 * len(clean) and len(kept - clean) <= 3


def test_classifier_tells_junk_from_held_out_prose(judged):
    docs, labels = judged
    model = fit_quality_classifier(docs, labels)
    scores = docs.where("doc_id >= 300").select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 6 != 0) for r in scores]) > 0.97


def test_discriminant_matches_the_density_formula():
    rng = np.random.default_rng(0)
    data = np.concatenate([rng.normal(0, 1, (200, 2)), rng.normal(2, [0.5, 3], (300, 2))])
    labels = np.repeat([0, 1], [200, 300])
    model = QuadraticDiscriminant.fit(data, labels, shrinkage=0.1)
    scaled = (data - data.mean(0)) / (data.std(0) + 1e-6)
    log = []
    for k in (0, 1):
        part = scaled[labels == k]
        cov = 0.9 * np.cov(part.T, bias=True) + 0.1 * np.eye(2)
        off = scaled - part.mean(0)
        log.append(-0.5 * np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off) - 0.5 * np.log(np.linalg.det(cov))
                   + np.log(len(part)))
    assert model.score(data) == pytest.approx(1 / (1 + np.exp(log[0] - log[1])))


def test_odd_tables_and_missing_labels(odd_docs, no_docs, judged):
    labels = judged[1]
    for marks in (labels, labels.limit(0)):
        kept = keep_quality_documents(odd_docs, marks)
        assert kept.columns == odd_docs.columns and kept.where("text is null").count() == 0
        assert keep_quality_documents(no_docs, marks).count() == 0
        scores = odd_docs.select(quality_score(F.col("text"), fit_quality_classifier(odd_docs, marks)).alias("s"))
        assert scores.where("s between 0 and 1").count() == odd_docs.count()
    rule = fit_anomaly_rule(odd_docs, labels)
    assert odd_docs.select(quality_verdict(F.col("text"), rule).alias("v")).where("v.kept is null").count() == 0
