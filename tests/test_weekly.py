"""Weekly views: returning buyers, similar products and the sales forecast, against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from cartlens.plans.buyer_links import buyer_retention, products_with_similar_buyers
from cartlens.plans.forecast import category_forecast


def test_buyers_come_back_in_later_weeks(spark):
    rows = [("1.1.1.1", "2025-03-09"), ("1.1.1.1", "2025-03-10"), ("1.1.1.1", "2025-03-24"), ("2.2.2.2", "2025-03-03"),
            ("2.2.2.2", "2025-03-03"), ("3.3.3.3", "2025-03-12"), ("bad", "2025-04-20"), ("4.4.4.4", None), (None, "2025-03-03")]
    frame = spark.createDataFrame(rows, "client_ip string, purchase_date string")
    first, second = date(2025, 3, 3), date(2025, 3, 10)
    assert {tuple(r) for r in buyer_retention(frame).collect()} == {
        (first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 2, 0, 0.0), (first, 3, 1, 0.5),
        (second, 0, 1, 1.0), (second, 1, 0, 0.0), (second, 2, 0, 0.0)}
    assert buyer_retention(frame.limit(0)).count() == 0


def test_similar_products_equal_all_pairs_compared(spark):
    rng = random.Random(4)
    buyers = defaultdict(set)
    for group in range(40):
        crowd = [f"10.0.{group}.{i}" for i in range(rng.randint(2, 30))]
        for member in range(4):
            buyers[f"p{group}-{member}"] = {a for a in crowd if rng.random() < 0.8} | {"9.9.9.9"}
    rows = [(p, a) for p, addresses in buyers.items() for a in addresses] * 2 + [(None, "1.1.1.1"), ("x", "bad"), ("y", None)]
    wanted = {(a, b): len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]) for a, b in combinations(sorted(buyers), 2)}
    wanted = {pair: s for pair, s in wanted.items() if s >= 0.5}
    frame = spark.createDataFrame(rows, "product_name string, client_ip string")
    found = [tuple(r) for r in products_with_similar_buyers(frame).collect()]
    assert len(found) == len({r[:2] for r in found}) >= 0.9 * len(wanted) > 50
    assert all(wanted[a, b] == pytest.approx(s) for a, b, s in found)
    assert products_with_similar_buyers(frame.limit(0)).count() == 0


def _sales(seed, last_week=True):
    rng, last = random.Random(seed), date(2025, 3, 30)
    rows = []
    for name, level, weekend in (("steady", 60, 1), ("weekly", 40, 3), (None, 20, 1)):
        for ago in range(0 if last_week else 7, 45):
            day = last - timedelta(days=ago)
            mean = level * (weekend if day.weekday() > 4 else 1)
            rows += [(name, str(day))] * max(0, round(rng.gauss(mean, mean ** 0.5)))
    return rows + [("new", str(last)), ("steady", None)]


def test_forecast_beats_the_week_before(spark):
    rows, last = _sales(3), date(2025, 3, 30)
    frame = spark.createDataFrame(rows, "product_category string, purchase_date string")
    found = {(r.product_category, r.purchase_date): (r.sold, r.forecast) for r in category_forecast(frame).collect()}
    sold = Counter(rows)
    days = [last + timedelta(days=i) for i in range(-6, 8)]
    assert set(found) == {(c, d) for c in ("steady", "weekly", "new", None) for d in days}
    known = {k: v for k, v in found.items() if k[1] <= last}
    assert all(n == sold[c, str(d)] for (c, d), (n, _) in known.items())
    assert all(found[k][0] is None for k in found.keys() - known.keys())
    assert all(f is not None and f >= 0 for _, f in found.values())
    naive = sum(abs(n - sold[c, str(d - timedelta(days=7))]) for (c, d), (n, _) in known.items())
    assert sum(abs(n - f) for n, f in known.values()) < naive
    assert found["weekly", date(2025, 4, 5)][1] > 2 * found["weekly", date(2025, 4, 2)][1]
    earlier = spark.createDataFrame(_sales(3, last_week=False), frame.schema)
    shorter = {(r.product_category, r.purchase_date): r.forecast for r in category_forecast(earlier).collect()}
    assert set(shorter) == set(found) and category_forecast(frame.limit(0)).count() == 0
