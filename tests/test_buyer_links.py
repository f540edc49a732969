import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from cartlens.operators.graph import linked_groups
from cartlens.plans import buyer_links as B

BOUGHT = "product_name string, client_ip string, purchase_date string"


def test_a_long_chain_and_a_large_star(spark):
    chain = [(f"{i:04}", f"{i + 1:04}") for i in range(300)]
    star = [("s", f"s{i}") for i in range(500)] + [("s1", "s2"), ("s", "s"), (None, "s")]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(chain + star, "a string, b string")).collect()}
    assert found == {f"{i:04}": "0000" for i in range(301)} | {"s": "s"} | {f"s{i}": "s" for i in range(500)}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_addresses_are_linked_by_rare_products_only(spark):
    everyone = [(f"1.0.0.{i}", "common") for i in range(6)]
    rows = [("1.0.0.9", "a"), ("1.0.0.10", "a"), ("1.0.0.10", "b"), ("1.0.0.2", "b"), ("1.0.0.3", "own"), ("1.0.0.3", "own"),
            ("1.0.0.4", None), ("1.0.0.5", None), ("bad", "c"), ("1.0.0.5", "c"), ("2.0.0.1", "A"), ("2.0.0.2", "A"), *everyone]
    found = B.linked_addresses(spark.createDataFrame(rows, "client_ip string, product_name string")).collect()
    assert {tuple(r) for r in found} == {("1.0.0.9", "1.0.0.10", 3), ("1.0.0.10", "1.0.0.10", 3), ("1.0.0.2", "1.0.0.10", 3),
                                         ("2.0.0.1", "2.0.0.1", 2), ("2.0.0.2", "2.0.0.1", 2)}


def test_buyers_of_any_dates_come_from_daily_summaries(spark):
    rng = random.Random(2)
    rows = [("x", f"10.0.{rng.randrange(12)}.{rng.randrange(250)}", f"2025-03-{rng.randrange(1, 11):02}") for _ in range(6000)]
    rows += [("x", "bad", "2025-03-20"), ("x", None, "2025-03-20"), ("x", "1.1.1.1", None)]
    summaries = B.daily_buyer_summaries(spark.createDataFrame(rows, BOUGHT))
    assert summaries.count() == 11
    wanted = [(date(2025, 3, a), date(2025, 3, b)) for a, b in ((1, 10), (2, 4), (5, 5), (20, 20), (25, 28), (9, 2))]
    found = {(r.first_date, r.last_date): r.buyers for r in B.buyers_in_ranges(
        summaries, spark.createDataFrame(wanted, "first_date date, last_date date")).collect()}
    for first, last in wanted:
        exact = len({ip for _, ip, day in rows if day and str(first) <= day <= str(last) and (ip or "bad") != "bad"})
        assert found[first, last] == pytest.approx(exact, rel=0.05)


def test_frequent_sets_equal_all_sets_counted(spark):
    rng = random.Random(6)
    rows = [(p, f"1.0.0.{i}", "2025-03-01") for i in range(80) for p in rng.choices("abcdefgh", [9, 9, 8, 7, 2, 1, 1, 1], k=rng.randint(2, 7))]
    rows += [("a", "bad", "2025-03-01"), (None, "1.0.0.1", "2025-03-01"), ("h", "1.0.0.1", None)]
    held = defaultdict(set)
    for p, ip, _ in rows[:-3]:
        held[ip].add(p)
    baskets = [sorted(b) for b in held.values() if len(b) >= 3]
    counts = Counter(c for b in baskets for n in range(3, len(b) + 1) for c in combinations(b, n))
    frame = spark.createDataFrame(rows, BOUGHT)
    for share in (0.005, 0.1):
        found = {tuple(r.products): (r.baskets, r.share) for r in B.frequent_product_sets(frame, share).collect()}
        assert found == {c: (n, n / len(baskets)) for c, n in counts.items() if n >= max(2, share * len(baskets))}
    assert B.frequent_product_sets(frame.limit(0)).count() == 0


def test_product_sets_with_a_very_long_basket(spark):
    names = [f"p{i:03}" for i in range(900)]
    rows = [(name, "1.1.1.1", "2025-03-01") for name in names]
    rows += [(name, f"2.2.{i // 250}.{i % 250}", "2025-03-01") for i in range(300) for name in names[i::300]]
    found = B.frequent_product_sets(spark.createDataFrame(rows, BOUGHT)).collect()
    assert sorted((r.products, r.baskets) for r in found) == [(names[i::300], 2) for i in range(300)]
