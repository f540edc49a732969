"""Lookups that depend on time or on spelling: earlier prices, versions of the block table, nearest names."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from cartlens.plans.block_versions import purchases_by_block_version
from cartlens.plans.spelling import nearest_products
from cartlens.sources.versions import add_version, read_versions


def test_old_purchases_stay_where_their_block_table_put_them(spark, workdir):
    blocks = lambda place: spark.createDataFrame([("10.0.0.0/8", place), ("10.1.0.0/16", 3)], "network string, geoname_id int")
    add_version(blocks(1), workdir + "/v", date(2025, 3, 3))
    add_version(blocks(2), workdir + "/v", date(2025, 3, 17))
    with pytest.raises(AnalysisException):
        add_version(blocks(3), workdir + "/v", date(2025, 3, 17))
    places = spark.createDataFrame([(1, "Aland", None), (2, "Bland", "b"), (3, "", None)], "geoname_id int, country_name string, city_name string")
    days = ["2025-01-01", "2025-03-16", "2025-03-17", "2025-04-01", None]
    bought = spark.createDataFrame([("p", 1.0, "10.1.2.3", d) for d in days] + [("p", 1.0, "11.1.2.3", days[0])],
                                   "product_name string, product_price double, client_ip string, purchase_date string")
    found = purchases_by_block_version(bought, read_versions(spark, workdir + "/v"), places).collect()
    assert sorted((r.purchase_date, str(r.valid_from), r.country_name) for r in found) == [
        ("2025-01-01", "2025-03-03", "Aland"), ("2025-03-16", "2025-03-03", "Aland"),
        ("2025-03-17", "2025-03-17", "Bland"), ("2025-04-01", "2025-03-17", "Bland")]


def edits(a, b):
    """Edit distance by filling the whole table row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_products_equal_comparing_all_pairs(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abé", k=n))
    products = [word(rng.randint(1, 9)) for _ in range(60)] + [None]
    names = {word(rng.randint(1, 11)) for _ in range(200)} | {products[0]}
    found = nearest_products(spark.createDataFrame([(n,) for n in names] + [(None,)], "typed_name string"),
                             spark.createDataFrame([(p,) for p in products], "product string")).collect()
    assert len(found) == len(names)
    for r in found:
        best = min((edits(r.typed_name, p), p) for p in products if p)
        assert (r.edits, r.product) == (best if best[0] <= 2 else (None, None))
