"""Mix sources to target weights by repeating or leaving out whole documents.

Words are summed per source, every source gets a target from its weight, and
target over size is its repetition rate.  A document appears ``floor(rate)``
times, plus once more with the probability of the remaining fraction, drawn
from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import staged, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
DRAWS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` (words) to ``source, source_size``, one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and
    split ``share`` of all words; a target stops at ``most_copies`` times its
    source, and what is over is split again by weight.
    """
    # Filling sources in the order in which they reach their limit, the words per weight of the sources
    # still open is highest at the final level.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight"),
                        (F.col("source_size") * float(most_copies)).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return rows.select("source", "source_size", F.least(F.col("limit"), F.col("weight") * F.col("level")).alias("target"))


def _drawn(doc_id: Column, draw: Column | int, fraction: Column) -> Column:
    """Whether a document gets its extra copy: a coin seeded by id and draw."""
    coin = F.shiftrightunsigned(F.xxhash64(doc_id, draw if isinstance(draw, Column) else F.lit(draw)), 11)
    return coin / float(1 << 53) < fraction


def repetition_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    most_copies: float = MOST_COPIES, draws: int = DRAWS) -> DataFrame:
    """``source, source_size, target, rate, draw`` from rows of ``doc_id, source, size``.

    Of ``draws`` seeds, each source takes the one whose copies come nearest
    its target, which keeps sources with few documents close to it.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, share, most_copies)
                     .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "mix-targets")
    fraction = F.col("rate") - F.floor("rate")
    rated = sized.join(targets.select(F.col("source").alias("__source"), "rate"),
                       F.col("source").eqNullSafe(F.col("__source")))
    extra = rated.groupBy("__source").agg(
        *[F.sum(F.when(_drawn(F.col("doc_id"), i, fraction), F.col("size")).otherwise(0)).alias(f"extra{i}")
          for i in range(draws)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.least(*[F.struct(F.abs(F.col(f"extra{i}") - wanted).alias("off"), F.lit(i).alias("draw"))
                    for i in range(draws)]) if draws > 1 else F.struct(F.lit(0.0).alias("off"), F.lit(0).alias("draw"))
    chosen = targets.join(extra, F.col("source").eqNullSafe(F.col("__source")))
    return chosen.select("source", "source_size", "target", "rate", off["draw"].alias("draw"))


def _with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``__copies`` and the plan's columns, marked by a leading ``__``, to every document."""
    plan = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    fraction = F.col("__rate") - F.floor("__rate")
    extra = _drawn(F.col("doc_id"), F.col("__draw"), fraction).cast("int")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["__source"]))
            .withColumn("__copies", (F.floor("__rate") + extra).cast("int")))


def _sized(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_copies: float = MOST_COPIES) -> DataFrame:
    """The mixed documents: each row as often as its source's rate asks, columns as in ``docs``.

    A null source is a source of its own.  Documents of a source without words
    are left out, as there is nothing to take from it.  The same input gives the same mix.
    """
    plan = staged(repetition_plan(_sized(docs), weights, share, most_copies), "mix-plan")
    mixed = _with_copies(docs, plan.select("source", "rate", "draw"))
    return mixed.where(F.col("__copies") > 0).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    sized = _sized(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    plan = staged(repetition_plan(sized), "mix-plan")
    return _with_copies(sized, plan).select(
        "doc_id", "size", F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        (F.col("size") * F.col("__copies")).alias("taken"))
