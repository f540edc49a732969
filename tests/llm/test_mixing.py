import re
from collections import defaultdict

import pytest

from cartlens.llm.mixing import mix_sources, source_targets
from tests.helpers import plan_text


def refill(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Hand out the words by weight again and again until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100}, {"a": 1, "b": 1000, "é": 10, "z": 500, "Z": 7}, {"x": 5},
    {"a": 0, "b": 10, None: 3}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(refill(sizes))


def test_mix_comes_near_its_targets(docs, rows):
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, copies = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[3]] += words(r[1])
    mixed = mix_sources(docs)
    found = mixed.collect()
    assert mixed.columns == docs.columns and sorted(found, key=str) == sorted(mix_sources(docs).collect(), key=str)
    for r in found:
        taken[r.source] += words(r.text)
        copies[r.doc_id] += 1
    assert max(copies.values()) == 2
    targets = refill(sizes)
    for source in ("s2", "s3"):  # the others hold a single text of 20,000 words
        assert abs(taken[source] - targets[source]) < 0.1 * sizes[source]


def test_no_python_and_odd_tables(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert not re.search("PythonUDF|InPandas|InArrow|ArrowEval", plan_text(mixed))
    assert mix_sources(no_docs).count() == 0
