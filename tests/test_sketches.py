"""Approximate jobs: heavy hitters, quantiles and their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from cartlens.jobs import reports as jobs
from cartlens.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark, sf001):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    exact = {r.product_category: r.n for r in purchases.groupBy("product_category").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    got = {r.product_category: r.estimate for r in jobs.approx_top_categories(spark, sf001).collect()}
    assert len(got) <= 10
    kth = sorted(exact.values(), reverse=True)[9]
    for cat, est in got.items():
        assert exact[cat] <= est <= exact[cat] + 0.001 * n
        assert exact[cat] >= kth - 0.002 * n
    for cat, c in exact.items():
        if c > n / 10:
            assert cat in got


def test_heavy_hitters_over_more_values_than_are_tracked(spark):
    df = spark.range(60_000).selectExpr(
        "case when id % 5 = 0 then 'often' when id % 7 = 0 then null else string(id) end as k").repartition(4)
    exact = {r.k: r.n for r in df.groupBy("k").agg(F.count("*").alias("n")).where("n > 1").collect()}
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", 3).collect()}
    assert {"often", None} <= set(got)
    for k, estimate in got.items():
        assert exact.get(k, 1) <= estimate <= exact.get(k, 1) + 60


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.product_category: r for r in jobs.approx_price_quantiles_per_category(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/purchases.parquet", columns=["product_category", "product_price"]).dropna(
        subset=["product_price"])
    for cat, group in pdf.groupby("product_category", dropna=False):
        key = None if isinstance(cat, float) and math.isnan(cat) else cat
        prices = sorted(group["product_price"])
        row = got[key]
        assert row.prices == len(prices)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(prices))
            lo = [i + 1 for i, p in enumerate(prices) if p == value]
            assert lo, f"{value} is not one of the prices"
            assert min(abs(r - target) for r in lo) <= 0.01 * len(prices) + 1
