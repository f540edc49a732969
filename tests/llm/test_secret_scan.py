# All credentials in this file are made up for the tests.
import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from cartlens.llm import secret_scan as S

ALLOWED = re.compile("|".join(S.ALLOWED))
SETS = {"hex": "0123456789abcdef", "upper": string.ascii_uppercase + string.digits,
        "mixed": string.ascii_letters + string.digits}


def kinds(text):
    return [(k, text[i:j]) for k, i, j in S.find_secrets(text, ALLOWED)]


def test_fixed_forms():
    assert kinds('é PassWord = "hunter22x" end') == [("assign", 'PassWord = "hunter22x')]
    assert kinds("api_key:abcdefg") == [] and kinds("paſſword=abcdefgh") == []
    # The first match takes the second name as its value, too short to count.
    assert kinds("token: secret: abcdefgh") == []
    assert kinds("AKIA" + "X" * 11) == [] and kinds("AKIA" + "X" * 12) == [("access", "AKIA" + "X" * 12)]
    assert kinds("g" + "0a" * 16 + "g") == [("hex", "0a" * 16)] and kinds("0a" * 15 + "b") == []
    both = "token=" + "0a" * 16
    assert kinds(both) == [("assign", both), ("hex", "0a" * 16)]
    assert S.find_secrets(None, ALLOWED) == S.find_secrets("", ALLOWED) == []


@pytest.mark.parametrize("name", SETS)
def test_windows_equal_entropy_counted_anew(name):
    rng = random.Random(3)
    for kind in S.CLASSES:
        for _ in range(60):
            text = "".join(rng.choices(SETS[name], k=rng.randint(1, 45))) + "a" * rng.randint(0, 30)
            covered = set()
            for i in range(len(text) - S.WINDOW + 1):
                part = text[i:i + S.WINDOW]
                bits = -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())
                if bits >= kind.bits - 1e-9 and all(set(part) & need for need in kind.needs):
                    covered.update(range(i, i + S.WINDOW))
            found = list(S.random_windows(text, kind))
            assert covered == {i for start, end in found for i in range(start, end)}


@pytest.mark.parametrize("name", SETS)
def test_random_strings_are_found(name):
    rng = random.Random(4)
    made = ["".join(rng.choices(SETS[name], k=28)) for _ in range(300)]
    assert sum(any(k == "entropy" for k, _ in kinds(f"the {m}, and")) for m in made) >= 290


def test_harmless_strings_are_left_alone():
    for text in ["https://example.com/a/Zx81kQp0aLm29sTr4uVw", "Donaudampfschifffahrtsgesellschaft", "1" * 30,
                 "12345678901234567890123", "123e4567-e89b-12d3-a456-426614174000", "getUserNameFromCustomerRecord",
                 "abcdefghijklmnopqrstuvwxyz", "sha256-Zx81kQp0aLm29sTr4uVwZx81kQp0aLm2", "first.last90@mail2.example.com",
                 "=" * 60, "chapter-12-section-4-figure-7"]:
        assert kinds(text) == [], text


def test_spans_of_all_rows(spark, odd_docs, no_docs):
    made = spark.createDataFrame([(1, "x 😀 secret=0123456789 y"), (2, None)], "id long, text string")
    found = {r.id: r.s for r in made.select("id", S.secret_spans(made.text).alias("s")).collect()}
    assert [tuple(s) for s in found[1]] == [("assign", 4, 21)] and found[2] == []
    assert odd_docs.select(S.secret_spans(odd_docs.text)).count() == odd_docs.count()
    assert no_docs.select(S.secret_spans(no_docs.text)).count() == 0


def test_job_counts_fixed_forms_and_digests_them(spark, workdir):
    key = "AKIA" + "X" * 12
    rows = [(1, f"{key} token=Zx81kQp0aLm29sTr4uVw {'0a' * 16} and Zx81kQp0aLm29sTr4uVw"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: r for r in S.document_secrets(spark, workdir).collect()}
    fixed = "access:0:16,assign:17:43,hex:44:76"
    assert tuple(found[1])[1:] == (1, 1, 1, sha256(fixed.encode()).hexdigest(), fixed + ",entropy:81:101")
    assert tuple(found[2])[1:] == (0, 0, 0, sha256(b"").hexdigest(), "")
