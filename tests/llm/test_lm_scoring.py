import math
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from cartlens.llm.lm_scoring import score_texts, tokens

DEPTH = 3


def log_kt(a, b):
    return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)


def slow_model(texts):
    """Context-tree weighting by plain recursion over the running training texts."""
    counts = defaultdict(lambda: [0, 0])  # (context, bits so far) -> zeros, ones
    children = defaultdict(set)

    def decisions(text):
        data = b" " * DEPTH + b" ".join(tokens(text))
        for i in range(DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((data[i - DEPTH:i], bits[:k], int(bits[k])) for k in range(8))

    def add(text, n):
        for context, sofar, bit in decisions(text):
            for d in range(DEPTH + 1):
                counts[context[DEPTH - d:], sofar][bit] += n
                if d:
                    children[context[DEPTH - d + 1:], sofar].add(context[DEPTH - d:])

    for text, training in texts:
        add(text, int(training))

    @lru_cache(None)
    def weighted(context, sofar):
        alone = log_kt(*counts[context, sofar])
        if len(context) == DEPTH:
            return alone, 1.0
        deeper = sum(weighted(c, sofar)[0] for c in children[context, sofar])
        top = max(alone, deeper)
        total = top + math.log(math.exp(alone - top) + math.exp(deeper - top)) - math.log(2)
        return total, math.exp(alone - total) / 2

    def log_p(text):
        total = 0.0
        for context, sofar, bit in decisions(text):
            p, left = 0.0, 1.0
            for d in range(DEPTH + 1):
                node = context[DEPTH - d:], sofar
                own = weighted(*node)[1]
                p += left * own * (counts[node][bit] + .5) / (sum(counts[node]) + 1)
                left *= 1 - own
            total += math.log10(p)
        return total
    return log_p


@pytest.mark.parametrize("common, contexts", [(1000, 1 << 20), (3, 40), (3, 0)])
def test_scores(spark, common, contexts):
    texts = ["The cat sat on the mat", "the dog", None, "", "A cat and a dog\nand the end", "zebra été cat", "mat " * 50]
    made = [(i, t, i != 5) for i, t in enumerate(texts)]
    found = score_texts(spark.createDataFrame(made, "doc_id long, text string, training boolean"), DEPTH, common, contexts)
    coded = [(t.encode() if t else None, k) for _, t, k in made]
    log_p = slow_model(coded)
    seen = Counter(w for t, k in coded if k for w in tokens(t))
    total = sum(seen.values())
    rows = found.collect()
    assert len(rows) == len(made)
    for r in rows:
        words = tokens(coded[r.doc_id][0])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + .5) / (total + .5 * (len(seen) + 1))) for w in words))
        assert r.score == pytest.approx(log_p(coded[r.doc_id][0]), rel=1e-6)


def test_new_words_are_likelier_when_spelt_like_known_ones(spark):
    made = [(i, f"{a}{b} {b}{a}", True) for i, (a, b) in enumerate(
        (a, b) for a in ("ther", "ing", "out", "land") for b in ("ment", "less", "ward"))]
    made += [(100, "thering", False), (101, "qxzjkvw", False)]
    found = score_texts(spark.createDataFrame(made, "doc_id long, text string, training boolean")).where("not training")
    score = {r.doc_id: (r.score, r.base_score) for r in found.collect()}
    assert score[100][0] > score[101][0] + 5 and score[100][1] == score[101][1]


def test_word_order_counts(spark):
    made = [(i, "we sat on the mat and sang of the sea", True) for i in range(20)]
    made += [(100, "we sat on the mat", False), (101, "mat the on sat we", False)]
    found = score_texts(spark.createDataFrame(made, "doc_id long, text string, training boolean")).where("not training")
    score = {r.doc_id: (r.score, r.base_score) for r in found.collect()}
    assert score[100][0] > score[101][0] + 2 and score[100][1] == pytest.approx(score[101][1])


def test_odd_tables(odd_docs, no_docs):
    found = score_texts(odd_docs.withColumn("training", F.lit(True)))
    assert found.where("score < 0 and base_score < 0").count() == odd_docs.count()
    assert score_texts(no_docs.withColumn("training", F.lit(True))).count() == 0
