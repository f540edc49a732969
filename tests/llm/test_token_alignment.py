import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from cartlens.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (T.BYTE_BPE, T.PIECE_BPE)]
ODD = ["a b", " a  b ", "tab\tand\r\nline;\r end", "naïve 中文字 déjà", "x" * 300, "emoji 😀!", "<s> <|endoftext|> </s>",
       "a▁b", "a\u3000b \u2009c", "it's 12 345", " ", "\n", "{ }\r {\r", None, "", "the cat", "the cat", "\x00 \x1c a", "a\x00b a\x00c a"]


@pytest.fixture(scope="module")
def encoders():
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1]), T.load_tokenizers(*FILES)


def slow_groups(text, encoders):
    """Groups cut at every byte offset where tokens of both whole sequences end."""
    a, b, pair = encoders
    if not text:
        return []
    sides = []
    for ids, table in ((a.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes), (b.encode(text), pair.b_bytes)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return []
        ends, at = [], 0
        for i in ids:
            at += len(table[i])
            ends.append((at, i))
        sides.append(ends)
    shared = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if low < e <= high] for side in sides) for low, high in zip([0, *shared], shared)]


def brute_force(texts, encoders):
    groups = [slow_groups(t, encoders) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for g, found in zip(groups, links):
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        yield (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
               sum(n for p, n in found.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in found.items()),
               hashlib.sha256(spelled.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("common", [T.BROADCAST_ROWS, 20, 0])
def test_equals_alignment_of_whole_texts(spark, encoders, common):
    rng = random.Random(5)
    bits = ["the", "ing", " ", "  ", "\n", "é", "中", "12", "!", "'s", "\u00a0", "ß", ".", ";\r", "Straße", "\t"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in T.align_tokens(docs, *FILES, common).collect()}
    assert found == dict(enumerate(brute_force(texts, encoders)))
    assert found[ODD.index("a▁b")] == (0, 0, 0, 0, 0, 0, "")


def test_odd_tables(odd_docs, no_docs):
    found = T.align_tokens(odd_docs, *FILES)
    assert found.count() == odd_docs.count() and found.where("n_a = 0 and groups_sha256 <> ''").count() == 0
    assert T.align_tokens(no_docs, *FILES).count() == 0
