"""How buyers shop: visits, baskets and segments of similar habits.

Buyers are told apart by a well-formed IPv4 address; rows without one are left out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..functions import lines as L
from ..operators.relational import top_k_per_group
from ..sources.tables import staged

SEGMENT_FEATURES = ("recency", "frequency", "value")
_SEGMENT_STARTS = 10


def buyer_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of every address: runs of purchases at most ``gap_minutes`` apart.

    Purchases within one clock slot of that length always belong together,
    so they are combined before the shuffle, and the ordered pass sees at
    most one row per address and slot however busy the address is.
    """
    gap = gap_minutes * 60_000_000
    instant = L.instant_of_zoned_text(L.zoned_time_text("tstmp"))
    timed = purchases.where(A.is_valid_address("client_ip")).select("client_ip", "product_price", instant.alias("at"))
    slots = (timed.where(F.col("at").isNotNull())
             .groupBy("client_ip", F.floor(F.unix_micros("at") / gap).alias("slot"))
             .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("rows"),
                  F.sum("product_price").alias("money")))
    in_order = Window.partitionBy("client_ip").orderBy("slot")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order)) > gap
    visits = (slots.withColumn("fresh", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("visit", F.sum("fresh").over(in_order)))
    return (visits.groupBy("client_ip", "visit")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("rows").alias("purchases"), F.sum("money").alias("money_spent")).drop("visit"))


def products_bought_together(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that most often share a basket with each product.

    A basket is what one address bought on one landing date.  Every pair is
    joined once and counted in both directions.
    """
    named = purchases.where(A.is_valid_address("client_ip")).select("client_ip", "purchase_date", "product_name")
    baskets = staged(named.dropna().distinct(), "baskets")
    other = baskets.withColumnRenamed("product_name", "companion")
    pairs = (baskets.join(other, ["client_ip", "purchase_date"]).where(F.col("product_name") < F.col("companion"))
             .groupBy("product_name", "companion").agg(F.count(F.lit(1)).alias("baskets")))
    ways = F.array(F.struct("product_name", "companion"),
                   F.struct(F.col("companion").alias("product_name"), F.col("product_name").alias("companion")))
    both = pairs.select(F.inline(ways), "baskets")
    order = [F.desc("baskets"), F.asc("companion")]
    best = top_k_per_group(both, ["product_name"], order, k)
    position = F.row_number().over(Window.partitionBy("product_name").orderBy(*order))
    held = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("held"))
    return (best.withColumn("position", position).join(held, "product_name")
            .select("product_name", "position", "companion", "baskets", (F.col("baskets") / F.col("held")).alias("share")))


def _centres(points: DataFrame, segments: int) -> list[list[float]]:
    """Centres of at most ``segments`` groups of the feature rows; few different rows are their own centres."""
    distinct = staged(points.groupBy(*SEGMENT_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight")), "habits")
    few = distinct.select(*SEGMENT_FEATURES).limit(segments + 1).collect()
    if len(few) <= segments:
        return [list(row) for row in few]
    rows = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(distinct)
    for seed in range(_SEGMENT_STARTS):
        model = KMeans(k=segments, seed=seed, weightCol="weight", maxIter=300, tol=1e-6).fit(rows)
        if len(model.clusterCenters()) == segments and min(model.summary.clusterSizes) > 0:
            break
    return [[float(x) for x in centre] for centre in model.clusterCenters()]


def buyer_segments(purchases: DataFrame, segments: int = 5) -> DataFrame:
    """Addresses in groups of similar recency, frequency and spend (k-means), numbered by falling mean spend."""
    dated = purchases.where(A.is_valid_address("client_ip") & F.col("purchase_date").isNotNull())
    buyers = staged(dated.groupBy("client_ip").agg(
        F.max(F.to_date("purchase_date")).alias("last_date"), F.count(F.lit(1)).alias("purchases"),
        F.sum(F.coalesce("product_price", F.lit(0.0))).alias("money_spent")), "buyers")
    latest = buyers.agg(F.max("last_date")).first()[0]
    buyers = buyers.withColumn("days_since", F.datediff(F.lit(latest), "last_date"))
    raw = {"recency": F.col("days_since").cast("double"), "frequency": F.log("purchases"),
           "value": F.log1p(F.greatest("money_spent", F.lit(0.0)))}
    spread = buyers.agg(*[f(c).alias(f"{f.__name__}_{name}") for name, c in raw.items() for f in (F.avg, F.stddev_pop)]).first()

    def scaled(name: str) -> Column:
        width = spread[f"stddev_pop_{name}"]
        return ((raw[name] - spread[f"avg_{name}"]) / width if width else F.lit(0.0)).alias(name)

    points = buyers.select("client_ip", "days_since", "purchases", "money_spent", *[scaled(name) for name in raw])
    centres = _centres(points, segments)
    if not centres:
        return points.select("client_ip", "days_since", "purchases", "money_spent", F.lit(0).alias("segment"))
    distances = [F.struct(sum((F.col(name) - x) ** 2 for name, x in zip(SEGMENT_FEATURES, centre)).alias("distance"),
                          F.lit(i).alias("centre")) for i, centre in enumerate(centres)]
    nearest = staged(points.withColumn("centre", F.array_min(F.array(*distances))["centre"]), "nearest-segment")
    by_spend = nearest.groupBy("centre").agg(F.avg("money_spent").alias("mean")).orderBy(F.desc("mean"), "centre")
    order = F.array(*[F.lit(row["centre"]) for row in by_spend.collect()])
    return nearest.select("client_ip", "days_since", "purchases", "money_spent",
                          (F.array_position(order, F.col("centre")) - 1).cast("int").alias("segment"))


BUYER_SESSIONS_SQL = r"""
WITH w AS (SELECT client_ip, product_price, regexp_extract(coalesce(tstmp, ''),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})') AS written
           FROM purchases
           WHERE regexp_full_match(client_ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}') AND client_ip NOT LIKE '%.'),
t AS (SELECT client_ip, product_price,
             CAST(try_strptime(replace(written, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS TIMESTAMPTZ) AS instant
      FROM w WHERE written <> ''),
f AS (SELECT *, CASE WHEN instant - lag(instant) OVER b > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
      FROM t WHERE instant IS NOT NULL WINDOW b AS (PARTITION BY client_ip ORDER BY instant)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY client_ip ORDER BY instant) AS visit FROM f)
SELECT client_ip, min(instant) AS session_start, max(instant) AS session_end, count(*) AS purchases,
       sum(product_price) AS money_spent
FROM v GROUP BY client_ip, visit
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH b AS (SELECT DISTINCT client_ip, purchase_date, product_name FROM purchases
           WHERE product_name IS NOT NULL AND purchase_date IS NOT NULL AND client_ip NOT LIKE '%.'
             AND regexp_full_match(client_ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}')),
p AS (SELECT x.product_name, y.product_name AS companion, count(*) AS baskets
      FROM b x JOIN b y USING (client_ip, purchase_date) WHERE x.product_name <> y.product_name GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY baskets DESC, companion) AS position FROM p)
SELECT product_name, position, companion, baskets, baskets / held AS share
FROM r JOIN (SELECT product_name, count(*) AS held FROM b GROUP BY 1) USING (product_name) WHERE position <= 5
"""
