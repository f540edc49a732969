import time
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartlens.llm.packing import best_fit, pack_documents, source_places


@given(st.lists(st.tuples(st.integers(1, 20), st.integers(0, 4), st.integers(0, 6)), min_size=1, max_size=60))
def test_every_piece_goes_to_the_tightest_compatible_bin(pieces):
    sizes, sources, clusters = map(np.array, zip(*pieces))
    bins, offsets = best_fit(sizes, sources, clusters, 20)
    held = []  # replay with a full search over all bins
    for i in np.lexsort((clusters, -sizes)):
        fits = [(20 - sum(sizes[j] for j in b), n) for n, b in enumerate(held)
                if sum(sizes[j] for j in b) + sizes[i] <= 20
                and all(sources[j] != sources[i] and clusters[j] != clusters[i] for j in b)]
        if not fits:
            assert bins[i] == len(held) and offsets[i] == 0
            held.append([i])
        else:
            room, chosen = min(fits)
            assert bins[i] == chosen and offsets[i] == 20 - room
            held[chosen].append(i)


def check(found, documents, capacity):
    """Pieces rebuild every text, lie apart, fit, and no sequence holds a text twice."""
    text = defaultdict(list)
    for d in documents:
        text[d.doc_id].append(d.text or "")
    lengths, used, inside = defaultdict(int), defaultdict(list), defaultdict(list)
    for r in found:
        lengths[r.doc_id] += r.length
        used[r.sequence].append((r.position, r.position + r.length + 1))
        if len(text[r.doc_id]) == 1:
            inside[r.sequence].append((text[r.doc_id][0], r.piece))
    assert lengths == {d: sum(map(len, t)) for d, t in text.items()}
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert all(len(set(x)) == len(x) for x in inside.values())


def test_documents_are_packed_whole(docs, odd_docs, no_docs):
    found = pack_documents(docs, capacity=3_000, pieces_per_batch=50).collect()
    check(found, docs.collect(), 3_000)
    check(pack_documents(odd_docs, capacity=3_000).collect(), odd_docs.collect(), 3_000)
    assert pack_documents(no_docs).count() == 0


def test_a_common_source_leaves_room_for_others():
    sources, sizes = np.array([0] * 40 + list(range(1, 61))), np.full(100, 10)
    bins, _ = best_fit(sizes, source_places(sources, sizes, 100), np.arange(100), 100)
    assert np.bincount(bins[:40]).max() == 5


def test_long_texts_are_dealt_into_more_batches(spark):
    made = spark.range(10).selectExpr("id as doc_id", "'s' as source", "repeat(string(id), 100000) as text")
    found = pack_documents(made, capacity=1_001, pieces_per_batch=50).collect()
    assert len(found) == 1_000 and len({r.sequence >> 32 for r in found}) == 20


def test_many_copies_of_one_text_are_packed_fast():
    n = 100_000
    sizes, clusters = np.full(n + 100, 10), np.append(np.zeros(n, dtype=int), np.arange(1, 101))
    start = time.monotonic()
    bins, _ = best_fit(sizes, source_places(np.zeros(n + 100), sizes, 100), clusters, 100)
    assert time.monotonic() - start < 20 and len(set(bins[:n])) == n and set(bins[n:]) <= set(bins[:n])
