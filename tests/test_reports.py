"""Count reports: hand-worked tables, tie and null rules, and reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from cartlens.jobs import reports as jobs
from cartlens.operators.relational import with_group_count
from cartlens.plans import reports
from tests.helpers import assert_matches_sql, plan_text

SCHEMA = "product_name string, product_category string, product_price double, tstmp string, client_ip string"


def _purchases(spark, pairs):
    """Rows of (category, product) with the other fields constant."""
    return spark.createDataFrame([(p, c, 10.0, "", "127.0.0.1") for c, p in pairs], SCHEMA)


# Sales of an invented garden shop: rows per (category, product).
SALES = {("seeds", "poppy"): 4, ("seeds", "basil"): 4, ("seeds", "kale"): 1, ("pots", "clay pot"): 6,
         ("ponds", "pump"): 2, ("ponds", "liner"): 3, ("ponds", None): 5}


def _garden(spark):
    return _purchases(spark, [pair for pair, n in SALES.items() for _ in range(n)])


def test_top_categories_by_hand(spark):
    out = [tuple(r) for r in reports.top_categories(_garden(spark)).collect()]
    assert out == [("ponds", 10), ("seeds", 9), ("pots", 6)]


def test_top_products_per_category_by_hand(spark):
    out = {}
    for r in reports.top_products_per_category(_garden(spark)).collect():
        out.setdefault(r.product_category, []).append((r.product_name, r.products_sold))
    assert out == {"seeds": [("basil", 4), ("poppy", 4), ("kale", 1)], "pots": [("clay pot", 6)],
                   "ponds": [(None, 5), ("liner", 3), ("pump", 2)]}


def test_group_counts_by_hand_and_after_the_table_grew(spark, workdir):
    def counts():
        table = spark.read.parquet(f"{workdir}/t")
        return sorted((str(r.k), r.group_rows) for r in with_group_count(table, ["k"]).collect())
    spark.createDataFrame([("a",), ("a",), (None,)], "k string").write.parquet(f"{workdir}/t")
    assert counts() == [("None", 1), ("a", 2), ("a", 2)]
    spark.createDataFrame([("b",), (None,)], "k string").write.mode("append").parquet(f"{workdir}/t")
    assert counts() == [("None", 2), ("None", 2), ("a", 2), ("a", 2), ("b", 1)]


def test_price_stats_by_hand(spark):
    rows = [("p", "c", price, "", "") for price in (4.0, None, 1.0, 4.0)] + [("p", None, None, "", "")]
    stats = {r.product_category: tuple(r)[1:] for r in reports.price_stats_per_category(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert stats == {"c": (4, 3, 1.0, 4.0, 3.0, pytest.approx(3 ** 0.5)), None: (1, 0, None, None, None, None)}


def test_landing_audit_by_hand(spark):
    stamps = [("2025-03-06", "2025-03-06T23:59:59.999+03:00"), ("2025-03-06", "2025-03-06T23:59:59.999+03:00"),
              ("2025-03-06", "2025-03-07T00:00:00.000+03:00"), ("2025-03-06", "06/03/2025 10:00:00"),
              ("2025-03-06", None), (None, "2025-03-06T10:00:00.000+00:00"), (None, "")]
    rows = [("p", "c", 1.0, tstmp, "", folder) for folder, tstmp in stamps]
    found = reports.landing_audit(spark.createDataFrame(rows, SCHEMA + ", purchase_date string")).collect()
    assert {tuple(r) for r in found} == {("2025-03-06", 5, 2, 1), (None, 2, 1, 1)}


def test_k_per_category_not_per_partition(spark):
    pairs = [(f"c{c}", f"p{p:02d}") for c in range(6) for p in range(12)]
    df = _purchases(spark, pairs).repartition(4)
    out = reports.top_products_per_category(df).collect()
    assert len(out) == 60
    assert {r.product_name for r in out if r.product_category == "c0"} == {f"p{p:02d}" for p in range(10)}


def test_ties_break_by_name_null_first(spark):
    pairs = [(f"cat{i:02d}", "x") for i in range(12)] + [(None, "x")]
    out = [r.product_category for r in reports.top_categories(_purchases(spark, pairs)).collect()]
    assert out == [None] + [f"cat{i:02d}" for i in range(9)]


def test_null_keys_are_their_own_groups_and_count(spark):
    pairs = [(None, None), (None, "a"), ("", "a"), ("x", None), ("x", None), ("x ", None)]
    counts = {(r.product_category, r.product_name): r.products_sold
              for r in reports.product_counts(_purchases(spark, pairs)).collect()}
    assert counts == {(None, None): 1, (None, "a"): 1, ("", "a"): 1, ("x", None): 2, ("x ", None): 1}
    cats = {r.product_category: r.products_sold for r in reports.category_counts(_purchases(spark, pairs)).collect()}
    assert cats == {None: 2, "": 1, "x": 2, "x ": 1}


def test_top_products_plan_limits_before_shuffle(spark, sf001):
    plan = plan_text(jobs.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan_text(jobs.top_categories(spark, sf001))


def test_with_group_count_has_no_window_over_rows(spark, sf001):
    plan = plan_text(jobs.with_group_count(spark, sf001))
    assert "Window" not in plan and "BroadcastHashJoin" in plan


CASES = [
    (jobs.top_categories, reports.TOP_CATEGORIES_SQL),
    (jobs.top_products_per_category, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.category_counts, reports.CATEGORY_COUNTS_SQL),
    (jobs.product_counts, reports.PRODUCT_COUNTS_SQL),
    (jobs.top_products_overall, reports.TOP_PRODUCTS_OVERALL_SQL),
    (jobs.category_share, reports.CATEGORY_SHARE_SQL),
    (jobs.with_group_count, reports.WITH_GROUP_COUNT_SQL),
    (jobs.daily_category_counts, reports.DAILY_CATEGORY_COUNTS_SQL),
    (jobs.top_categories_for_dates, reports.TOP_CATEGORIES_FOR_DATES_SQL),
    (jobs.price_stats_per_category, reports.PRICE_STATS_PER_CATEGORY_SQL),
    (jobs.distinct_clients_per_category, reports.DISTINCT_CLIENTS_PER_CATEGORY_SQL),
    (jobs.products_in_many_categories, reports.PRODUCTS_IN_MANY_CATEGORIES_SQL),
    (jobs.unsold_list_entries, reports.UNSOLD_LIST_ENTRIES_SQL),
    (jobs.distinct_purchases, reports.DISTINCT_PURCHASES_SQL),
    (jobs.repeated_purchase_rows, reports.REPEATED_PURCHASE_ROWS_SQL),
    (jobs.landing_audit, reports.LANDING_AUDIT_SQL),
    (jobs.hourly_purchase_profile, reports.HOURLY_PURCHASE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_address_concentration_matches_reference_sql(spark, sf001):
    assert_matches_sql(jobs.address_concentration(spark, sf001), sf001, reports.ADDRESS_CONCENTRATION_SQL)


def test_date_range_reads_only_its_folders(spark, sf001, workdir):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    purchases.write.partitionBy("purchase_date").parquet(f"{workdir}/by_date")
    table = spark.read.parquet(f"{workdir}/by_date")
    report = reports.top_categories_for_dates(table, "2025-03-06", "2025-03-13")
    plan = plan_text(report)
    assert "PartitionFilters: [isnotnull(purchase_date" in plan and "2025-03-06" in plan
    expected = reports.top_categories_for_dates(purchases, "2025-03-06", "2025-03-13").collect()
    assert report.collect() == expected


def test_cluster_and_sort_layout(spark, sf001):
    from pyspark.sql import functions as F
    out = jobs.cluster_and_sort(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/purchases.parquet").count()
    tagged = out.withColumn("part", F.spark_partition_id())
    spread = tagged.groupBy("product_category").agg(F.countDistinct("part").alias("n"))
    assert spread.where("n <> 1").count() == 0
    rows = tagged.collect()
    key = lambda r: (r.product_category is not None, r.product_category or "", r.product_name is not None,
                     r.product_name or "", -(r.product_price if r.product_price is not None else float("-inf")))
    by_part = {}
    for r in rows:
        by_part.setdefault(r.part, []).append(r)
    for part_rows in by_part.values():
        assert [key(r) for r in part_rows] == sorted(key(r) for r in part_rows)


def test_repeat_buyers_matches_reference_sql(spark, sf001):
    assert_matches_sql(jobs.repeat_buyers(spark, sf001), sf001, reports.REPEAT_BUYERS_SQL)


def test_project_columns_shapes_rows_for_a_target(spark):
    from pyspark.sql import functions as F
    from cartlens.operators.relational import project_columns
    df = _purchases(spark, [("cloth", "boots")])
    shaped = project_columns(df, {"category": "product_category", "name_upper": F.upper("product_name")})
    assert shaped.columns == ["category", "name_upper"]
    assert tuple(shaped.first()) == ("cloth", "BOOTS")
