from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartlens.llm.sharding import fill_shards, minimax_cuts, plan_shards, shard_documents


def smallest_largest_part(sizes, parts):
    """Brute force: try every way to cut."""
    if parts == 1 or len(sizes) <= 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), smallest_largest_part(sizes[i:], parts - 1)) for i in range(1, len(sizes) + 1))


@given(st.lists(st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 4))
def test_cuts_have_the_smallest_largest_part(sizes, parts):
    cuts = minimax_cuts(np.array(sizes), parts)
    assert len(cuts) <= parts and cuts[-1] == len(sizes)
    sums = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
    assert max(sums) == smallest_largest_part(sizes, parts)


def test_greedy_fill():
    assert fill_shards(np.array([3, 3, 3, 1]), 6) == [2, 4]


def test_a_heavy_unit_gets_its_own_shard():
    plan = plan_shards(np.arange(40), np.array([1] * 39 + [100]), 4)
    assert plan.heavy == {39: 0} and len(plan.starts) == 3


def check(rows, documents, shards):
    assert len(rows) == len(documents)
    slots, texts = defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        texts[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())


def test_shards_are_gapless_whole_and_even(docs, rows):
    found = shard_documents(docs, 4).collect()
    check(found, rows, 4)
    # The two very long texts take a shard each; the others are near equal.
    sums = defaultdict(int)
    for r in found:
        sums[r.shard] += r.size
    rest = sorted(sums.values())[:2]
    assert len(sums) == 4 and rest[1] - rest[0] < 2_000


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    found = shard_documents(odd_docs, 5)
    assert found.columns[-3:] == ["size", "shard", "slot"] and len(set(found.columns)) == len(found.columns)
    check(found.collect(), odd_docs.collect(), 5)
    assert shard_documents(no_docs).count() == 0
