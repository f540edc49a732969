"""Buyers over time and across products: how many there were, who may be the same one, what is bought as a set."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..operators.graph import linked_groups
from ..sources.tables import staged

# Registers of a summary, as a power of two: the standard error of a count is 0.8%.
SKETCH_BITS = 14
RARE_BUYERS = (2, 5)
# Signatures of 32 bands of 3 hashes: products that share half their buyers meet with a probability of 98.6%.
BANDS, BAND_HASHES = 32, 3


def daily_buyer_summaries(purchases: DataFrame) -> DataFrame:
    """``purchase_date, buyers``: one mergeable sketch of the well-formed addresses per date."""
    address = F.when(A.is_valid_address("client_ip"), F.col("client_ip"))
    return (purchases.select(F.to_date("purchase_date").alias("purchase_date"), address.alias("client_ip"))
            .where("purchase_date is not null").groupBy("purchase_date")
            .agg(F.hll_sketch_agg("client_ip", SKETCH_BITS).alias("buyers")))


def buyers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_date, last_date, buyers`` for every range, both dates inclusive, from daily summaries alone.

    An address that comes on several days counts once.  Counts are estimates; a range without buyers has 0.
    """
    days = ranges.select("first_date", "last_date").distinct().withColumn(
        "purchase_date", F.explode_outer(F.when(F.col("first_date") <= F.col("last_date"),
                                                F.sequence("first_date", "last_date"))))
    return (days.join(summaries, "purchase_date", "left").groupBy("first_date", "last_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers")))


def linked_addresses(purchases: DataFrame, rare: tuple[int, int] = RARE_BUYERS) -> DataFrame:
    """``client_ip, group_address, addresses``: addresses tied by products that only ``rare`` many of them bought.

    A group has all addresses that can be reached over such products and is named by the smallest of them.
    """
    bought = staged(purchases.where(A.is_valid_address("client_ip")).select("product_name", "client_ip")
                    .dropna().distinct(), "product-buyers")
    hubs = (bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"), F.min("client_ip").alias("hub"))
            .where(F.col("n").between(*rare)).drop("n"))
    # All buyers of a rare product are linked to one of them, which ties them as well as all pairs would.
    groups = linked_groups(bought.join(hubs, "product_name").select(F.col("client_ip").alias("a"), F.col("hub").alias("b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("addresses"))
    return groups.join(sizes, "root").select(F.col("node").alias("client_ip"), F.col("root").alias("group_address"), "addresses")


def frequent_product_sets(purchases: DataFrame, min_share: float = 0.005, min_products: int = 3) -> DataFrame:
    """``products, baskets, share``: sets of ``min_products`` or more that at least ``min_share`` of baskets hold.

    A basket is what one address bought on one date; only those with ``min_products`` different products count.
    A set must come in two baskets at least.  Sets grow by one product at a time, from two frequent sets of the
    same basket that differ in their last product, so none is tried that no basket has.
    """
    dated = purchases.where(A.is_valid_address("client_ip")).select("client_ip", "purchase_date", "product_name").dropna()
    baskets = (dated.groupBy("client_ip", "purchase_date").agg(F.collect_set("product_name").alias("items"))
               .where(F.size("items") >= min_products).select(F.monotonically_increasing_id().alias("basket"), "items"))
    baskets = staged(baskets, "baskets")
    total = baskets.count()
    least = max(2, math.ceil(min_share * total - 1e-9))
    held = baskets.select("basket", F.array().cast("array<string>").alias("others"), F.explode("items").alias("last"))
    size, found = 1, None
    while True:
        frequent = staged(held.groupBy("others", "last").agg(F.count(F.lit(1)).alias("baskets"))
                          .where(F.col("baskets") >= least), "frequent-sets")
        found = frequent if size <= min_products else found.unionByName(frequent)
        if frequent.isEmpty():
            break
        held = staged(held.join(frequent.drop("baskets"), ["others", "last"]), "held-sets")
        more = held.withColumnRenamed("last", "next")
        held = held.join(more, ["basket", "others"]).where("last < next").select(
            "basket", F.concat("others", F.array("last")).alias("others"), F.col("next").alias("last"))
        size += 1
    return found.select(F.concat("others", F.array("last")).alias("products"), "baskets",
                        (F.col("baskets") / F.lit(total)).alias("share"))


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, buyers, share``: how many of a week's new addresses came back in later weeks.

    Weeks start on Monday.  Every cohort has a row for each week up to the latest, also for weeks without buyers.
    """
    week = F.trunc(F.to_date("purchase_date"), "week")
    seen = (purchases.where(A.is_valid_address("client_ip")).select("client_ip", week.alias("week")).dropna()
            .groupBy("client_ip").agg(F.collect_set("week").alias("weeks"))
            .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    counts = staged(seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyers")), "returning-buyers")
    latest = F.lit(counts.agg(F.max("week")).first()[0]).cast("date")
    cohorts = counts.where("week = cohort_week").select("cohort_week", F.col("buyers").alias("newcomers"), F.explode(
        F.sequence("cohort_week", latest, F.expr("interval 7 days"))).alias("week"))
    buyers = F.coalesce("buyers", F.lit(0))
    return cohorts.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        buyers.alias("buyers"), (buyers / F.col("newcomers")).alias("share"))


def products_with_similar_buyers(purchases: DataFrame, least: float = 0.5) -> DataFrame:
    """``product_name, similar_product, similarity``: pairs of products bought by much the same addresses.

    Similarity is the share of common addresses among all that bought either, ``least`` or more.  Products are
    compared only where a band of their MinHash signatures agrees, so a few pairs near the bound can be
    missed; the similarity given is exact.
    """
    bought = staged(purchases.where(A.is_valid_address("client_ip")).select("product_name", "client_ip")
                    .dropna().distinct(), "product-buyers")
    places = range(BANDS * BAND_HASHES)
    signed = bought.withColumn("address", F.xxhash64("client_ip")).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("buyers"), *[F.min(F.xxhash64("address", F.lit(i))).alias(f"h{i}") for i in places])
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"h{i}" for i in places[b::BANDS]]) for b in range(BANDS)])
    banded = staged(signed.select("product_name", "buyers", F.explode(bands).alias("band")), "buyer-signatures")
    other = banded.select(F.col("product_name").alias("similar_product"), F.col("buyers").alias("other_buyers"), "band")
    fewer, more = F.least("buyers", "other_buyers"), F.greatest("buyers", "other_buyers")
    pairs = (banded.join(other, "band").where((F.col("product_name") < F.col("similar_product")) & (fewer >= least * more))
             .drop("band").distinct())
    common = (pairs.join(bought, "product_name")
              .join(bought.withColumnRenamed("product_name", "similar_product"), ["similar_product", "client_ip"])
              .groupBy("product_name", "similar_product", "buyers", "other_buyers").agg(F.count(F.lit(1)).alias("common")))
    similarity = F.col("common") / (F.col("buyers") + F.col("other_buyers") - F.col("common"))
    return (common.select("product_name", "similar_product", similarity.alias("similarity"))
            .where(F.col("similarity") >= least))
