"""Visits, baskets, segments, unusual prices and cleaning on hand-worked tables, and reference SQL at sf0.01."""

from __future__ import annotations

import numpy as np
import pytest

from cartlens.jobs import buyers as jobs
from cartlens.operators.quantiles import exact_quantiles
from cartlens.plans import buyers, cleaning
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

SCHEMA = ("product_name string, product_category string, product_price double, tstmp string, client_ip string, "
          "purchase_date string")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _visit(time, ip="10.1.2.3", price=2.0, zone="+00:00"):
    return ("tea", "drinks", price, f"2025-03-09T{time}.000{zone}", ip, "2025-03-09")


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    table = _rows(spark, [
        _visit("10:00:00"), _visit("10:30:00"), _visit("12:59:59", price=None, zone="+02:00"),  # 10:59:59 UTC
        _visit("11:30:00", price=None), _visit("11:30:00", price=None),
        _visit("10:15:00", "10.1.2.4", zone=""), _visit("10:15:00", "10.1.2"), _visit("99:15:00", "10.1.2.5")])
    found = [(str(r.session_start)[11:], str(r.session_end)[11:], r.purchases, r.money_spent)
             for r in buyers.buyer_sessions(table).orderBy("session_start").collect()]
    assert found == [("10:00:00", "10:59:59", 3, 4.0), ("11:30:00", "11:30:00", 2, None)]


def test_companions_by_hand(spark):
    baskets = {("1.1.1.1", "d1"): ["a", "b", "b", "c"], ("1.1.1.2", "d1"): ["a", "b"], ("1.1.1.1", "d2"): ["a"],
               ("1.1.1.3", None): ["a", "c"], ("1.1.1", "d1"): ["a", "c"], ("1.1.1.4", "d1"): [None, "z"]}
    table = _rows(spark, [(p, None, 1.0, None, ip, day) for (ip, day), names in baskets.items() for p in names])
    assert_same_rows(spark_rows(buyers.products_bought_together(table)), [
        ("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 3), ("b", 1, "a", 2, 1.0), ("b", 2, "c", 1, 0.5),
        ("c", 1, "a", 1, 1.0), ("c", 2, "b", 1, 1.0)])


def test_segments(spark, sf001):
    found = jobs.buyer_segments(spark, sf001).toPandas()
    features = np.column_stack([found.days_since, np.log(found.purchases), np.log1p(found.money_spent.clip(lower=0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array([features[found.segment == s].mean(axis=0) for s in range(5)])
    nearest = ((features[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == found.segment).mean() >= 0.99
    assert found.groupby("segment").money_spent.mean().is_monotonic_decreasing
    assert found.client_ip.is_unique


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_few_buyers_have_a_segment_each(spark, different):
    table = _rows(spark, [("tea", None, 10.0 ** i, None, f"1.1.{i}.{j}", "2025-03-09") for i in range(different) for j in (1, 2)])
    found = {(r.client_ip.split(".")[2], r.segment) for r in buyers.buyer_segments(table).collect()}
    assert found == {(str(i), different - 1 - i) for i in range(different)}


def test_exact_quantiles(spark):
    rng = np.random.default_rng(4)
    groups = {"one": [3.5], "same": [2.0] * 9, "wide": list(rng.normal(0, 1e4, 501)), "close": list(100 + rng.random(40)),
              "few": [-1.0, 0.0, 7.0, 7.0]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    table = spark.createDataFrame([*rows, (None, 1.0), ("one", None), ("one", float("nan"))], "k string, v double")
    points = {"low": 0.0, "quarter": 0.25, "most": 0.9, "high": 1.0}
    expected = [(k, *np.quantile(v, list(points.values())).tolist()) for k, v in groups.items()]
    assert_same_rows(spark_rows(exact_quantiles(table, "k", "v", points)), expected)


def test_cleaning_by_hand(spark):
    words = [spark.createDataFrame([("Drinks ",), ("",), (None,)], "category string"),
             spark.createDataFrame([(" Tea",), ("tea",)], "product string")]
    row = ("TEA ", "drinks", 1.0, "2025-03-09T01:00:00.000+02:00", "1.2.3.4", "2025-03-09")
    table = _rows(spark, [row, row, ("tea", *row[1:]), (" ", None, None, "2025-03-09T01:00:00.000", "1.2.3", None)])
    found = [(r.product_name, r.product_category, r.listed, str(r.event_time), r.client_ip, str(r.purchase_date))
             for r in cleaning.clean_purchases(table, *words).collect()]
    tea = ("tea", "drinks", True, "2025-03-08 23:00:00", "1.2.3.4", "2025-03-09")
    assert_same_rows(found, [tea, tea, (None, None, False, "None", None, "None")])


@pytest.mark.parametrize("job, sql", [
    (jobs.buyer_sessions, buyers.BUYER_SESSIONS_SQL), (jobs.products_bought_together, buyers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.unusual_prices, cleaning.UNUSUAL_PRICES_SQL), (jobs.clean_purchases, cleaning.CLEAN_PURCHASES_SQL)])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
