"""Find what a misspelt product name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def plain_name(name: Column | str) -> Column:
    """A name in lower case without blanks around it; null if nothing is left."""
    return F.nullif(F.trim(F.lower(name)), F.lit(""))


def _cuts(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each of some near-equal parts of a text."""
    ends = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return [(start + 1, end - start) for start, end in zip(ends, ends[1:])]


def nearest_products(names: DataFrame, products: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``typed_name, product, edits``: for each ``typed_name`` the nearest ``product`` up to ``max_edits`` away.

    Ties go to the smallest product; names without one have nulls.  Every product is cut into one part more than
    ``max_edits``.  A name within that distance has at least one of the parts unchanged, moved by at most
    ``max_edits`` places, so names and products are joined on parts and only then compared in full.
    """
    parts = max_edits + 1
    typed = names.select("typed_name").dropna().distinct()
    entries = products.select("product").dropna().distinct()
    length = F.char_length("product")
    keys = F.array(*[F.struct(length.alias("length"), F.lit(i).alias("part"), F.col("product").substr(start, size).alias("text"))
                     for i, (start, size) in enumerate(_cuts(length, parts))])
    keyed = entries.select("product", F.inline(keys))

    near = F.col("near")
    places = [F.struct(near.alias("length"), F.lit(i).alias("part"), F.col("typed_name").substr(start + moved, size).alias("text"))
              for i, (start, size) in enumerate(_cuts(near, parts)) for moved in range(-max_edits, max_edits + 1)]
    lengths = F.sequence(F.greatest(F.char_length("typed_name") - max_edits, F.lit(1)), F.char_length("typed_name") + max_edits)
    tried = typed.select("typed_name", F.explode(lengths).alias("near")).select("typed_name", F.inline(F.array(*places))).distinct()
    pairs = tried.join(keyed, ["length", "part", "text"]).select("typed_name", "product").distinct()
    edits = F.levenshtein("typed_name", "product", max_edits)
    best = (pairs.withColumn("edits", edits).where("edits >= 0").groupBy("typed_name")
            .agg(F.min(F.struct("edits", "product")).alias("best")))
    return typed.join(best, "typed_name", "left").select("typed_name", "best.product", "best.edits")
