import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import language_id as L


def test_profiles_match_vectors_bound_one_by_one():
    first, second, third = (v.astype(int) for v in L._letter_vectors())
    row = lambda c: L._letter_table()[ord(c)]
    text = " ab c "  # letters with gaps: _ a b _ c _
    total = sum(first[a] * second[b] * third[c] for a, b, c in [
        (0, row("a"), row("b")), (row("a"), row("b"), 0), (row("b"), 0, row("c")), (0, row("c"), 0)])
    assert L.profiles(["AB, c!"])[0] == pytest.approx(total / np.linalg.norm(total), abs=1e-6)
    assert (L.profiles([text]) == L.profiles(["AB, c!"])).all()


def test_held_out_accuracy(docs):
    model = L.fit_languages(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1 and doc_id < 120").select(
        "lang", L.detect_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.f.lang_pred == r.lang for r in found]) > 0.95


def test_odd_rows(odd_docs, no_docs):
    model = L.fit_languages(odd_docs)
    for fitted in (model, L.fit_languages(no_docs)):
        found = odd_docs.select("text", L.detect_language(F.col("text"), fitted).alias("f")).collect()
        for r in found:
            letters = any(c.isalpha() for c in r.text or "")
            assert (r.f.lang_pred == "und") == (not letters or not fitted.languages)
            assert 0 <= r.f.score <= 1
    assert no_docs.select(L.detect_language(F.col("text"), model)).count() == 0


def test_rare_languages_are_learnt_beside_a_common_one(spark):
    made = spark.range(60_000).selectExpr(
        "id as doc_id", "'the sea' as text", "if(id % 1500 = 7, concat('rare', id), 'en') as lang")
    assert len(L.fit_languages(made).languages) == 41


def test_long_texts_of_many_letters_need_little_memory():
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 20_000))) for _ in range(60)] + ["", None, "the sea"]
    L.profiles(["warm up"])
    tracemalloc.start()
    found = L.profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
    for i in (0, 59, 60, 61, 62):
        assert (found[i] == L.profiles([texts[i]])[0]).all()
    assert L.profiles([]).shape == (0, L.DIMENSIONS)


def test_prototypes_do_not_depend_on_partitions(docs):
    one, many = L.fit_languages(docs.coalesce(1)), L.fit_languages(docs.repartition(7))
    assert one.languages == many.languages and (one.prototypes == many.prototypes).all()
