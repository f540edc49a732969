import random

import pytest
import xxhash

from cartlens.llm.components import connected_components
from cartlens.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from tests.helpers import assert_same_rows


def slow_fingerprint(text):
    """One bit at a time."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, bits=2):
    """Smallest value reachable over all pairs within the distance."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints(rows):
    for r in rows[:40] + rows[-16:]:
        if len(r[1] or "") < 50_000:
            assert fingerprint(r[1].encode() if r[1] else None) % (1 << 64) == slow_fingerprint(r[1]), r[0]


@pytest.mark.parametrize("crowded", [64, 1])
def test_classes_of_close_fingerprints(spark, crowded):
    rng = random.Random(5)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):  # chains of small steps
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "value long"), 2, crowded)
    found = {v: v for v in values}
    found |= {signed[r.node]: signed[r.component] for r in connected_components(links).collect()}
    expected = classes(values)
    as_sets = lambda labels: {frozenset(v for v in labels if labels[v] == k) for k in set(labels.values())}
    assert as_sets(found) == as_sets(expected)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(9, 9)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert_same_rows([tuple(r) for r in found], [(i, 100) for i in range(100, 161)] + [(i, 500) for i in range(500, 560)])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(docs, rows, odd_docs, no_docs):
    prints = {r[0]: fingerprint(r[1].encode() if r[1] else None) % (1 << 64) for r in rows}
    label = classes(set(prints.values()))
    first = {}
    for doc_id in sorted(prints):
        first.setdefault(label[prints[doc_id]], doc_id)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        d: (p, first[label[p]]) for d, p in prints.items()}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(first.values())
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() >= len(first)
    assert near_duplicates(no_docs).count() == 0 == drop_near_duplicates(no_docs).count()


def test_texts_under_one_id_are_judged_apart(spark):
    words = [f"w{i}" for i in range(40)]
    first, second, third = " ".join(words), " ".join(reversed(words)), " ".join(words[::3])
    rows = [(5, first), (5, second), (3, second + " "), (9, first.upper()), (9, third), (7, ""), (7, None), (8, " ")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept if r.doc_id != 7} == {(5, first), (3, second + " "), (9, third)}
    assert len([r for r in kept if r.doc_id == 7]) == 1
