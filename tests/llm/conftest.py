"""Small document tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"en": ["the", "ing", "er", "and", "wh", "tion", "sh", "ou"],
             "fr": ["eau", "que", "è", "ment", "oi", "lle", "ç", "vi"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def made_up_documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """Invented prose in two languages with copies, junk, nulls, empty and very long texts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "fr" if i % 3 == 0 else "en"
        text = "\n".join(sentence(rng, lang, rng.randint(5, 30)) for _ in range(rng.randint(1, 6)))
        rows.append((i, text, lang, f"s{i % 4}" if i % 5 else "s0"))
    texts = [r[1] for r in rows]
    odd = [None, "", " \t\n", "one", "A B", "é ü", texts[0], texts[0], texts[0], texts[1] + " more", texts[2].upper(),
           "word " * 20_000, "x" * 50_000, "!!! ??? ***", "a\r\nb\x0bc\x0cd", "\n\n\n"]
    rows += [(n + i, text, None if i % 4 == 0 else "en", None if i % 3 == 0 else "s1") for i, text in enumerate(odd)]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """The same rows with repeated rows, null ids, and columns named like the operators' own."""
    extra = [rows[5], rows[5], (None, rows[5][1], "en", "s2", 1), (None, None, None, None, None),
             (None, None, None, None, None), (7, "other text under a used id", "en", "s1", 5)]
    frame = spark.createDataFrame(rows + extra, SCHEMA)
    return frame.selectExpr("*", "'a' as size", "'b' as value", "'c' as shard", "'d' as digest", "'e' as row",
                            "'f' as rate", "'g' as draw", "'h' as position", "'i' as hash", "'j' as n_lines",
                            "'k' as copies", "'l' as label", "'m' as keep_id", "'n' as cluster")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
