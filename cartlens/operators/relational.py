"""General relational building blocks: top-k, per-group top-k, group counts,
repeats, clustering and run sums.

All of them are DataFrame-to-DataFrame functions built from Spark's own
operators, chosen so that a key holding a large share of the rows is
combined map-side or split across tasks rather than landing whole in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import staged

Order = Sequence[Column | str]


def _cols(cols: Order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def project_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Shape rows for a target: each output name from a column name or expression.

    Columns not named are dropped; order follows the mapping.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in columns.items()])


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose (costly) expression is evaluated exactly once per row.

    The value comes out of a one-element ``explode`` (a generator), so the
    optimizer neither inlines it into the expressions that read it nor
    copies later filters on those expressions below it.  Row count is
    unchanged.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Global top k rows by the given ordering.

    Planned as ``TakeOrderedAndProject``: every task keeps only its own k
    best rows, so no full sort or wide shuffle happens.
    """
    return df.orderBy(*_cols(order_by)).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Keep the first k rows of every group by the ordering; ties never extend k.

    Spark plans ``row_number() <= k`` as a ``WindowGroupLimit`` before and
    after the shuffle, so each map task already drops rows beyond rank k.
    """
    window = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k).drop(rank)


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Global sort on several keys with mixed directions (range-partitioned)."""
    return df.orderBy(*_cols(order_by))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null, keeping one copy of each key."""
    tagged = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                          *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(tagged[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(tagged, cond, how).drop(*[f"__r_{k}" for k in keys])


def with_group_count(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Attach to every row the number of rows sharing its keys (null equals null).

    The counts come from a hash aggregate with map-side combining, instead
    of a window that would pull a hot group into a single task.  They are
    written to the work folder first, so Spark knows their size and decides
    by it whether to broadcast them; in a shuffle join adaptive execution
    splits a hot group's partition.
    """
    return null_safe_join(df, staged(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), "group-counts"), keys)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over the given columns (all when omitted); null equals null."""
    return (df.select(*columns) if columns else df).distinct()


def repeated_rows(df: DataFrame, name: str = "copies", min_copies: int = 2) -> DataFrame:
    """Groups of identical rows occurring at least ``min_copies`` times."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= min_copies))


def cluster_and_sort(df: DataFrame, keys: Sequence[str], order_by: Order,
                     partitions: int | None = None) -> DataFrame:
    """Place every key value wholly in one partition and sort inside partitions.

    This is the layout a secondary sort needs: a hash repartition on the
    keys followed by a sort within each partition.  An explicit partition
    count is used so adaptive execution does not merge or split partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).sortWithinPartitions(*_cols([*keys] if not order_by else order_by))


def _runs_in_order(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tag each row with ``run_start``: the order value where its run began.

    ``rows`` has ``p`` (partition value), ``o`` (order) and ``k`` (run key);
    runs are found within each group of ``keys`` in ``o`` order.
    """
    order = Window.partitionBy(*keys).orderBy("o")
    prev = F.lag(F.struct("k")).over(order)
    flagged = rows.withColumn("__start", prev.isNull() | ~F.col("k").eqNullSafe(prev.getField("k")))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("run_start", F.max(F.when(F.col("__start"), F.col("o"))).over(running))


def sum_runs(df: DataFrame, partition_by: str, order_by: str, key: str, value: str,
             chunk_size: int = 1 << 20, hot_rows: int = 1 << 20) -> DataFrame:
    """Sum each run of consecutive rows with equal ``key`` within a partition key.

    Rows of every ``partition_by`` value are taken in ``order_by`` order (a
    unique, increasing long such as a stream offset).  A run is a maximal
    stretch of consecutive rows whose keys are equal, null equal to null;
    a key that comes back later starts a new run, unlike ``GROUP BY``.

    Output: ``partition_by``, ``run_start`` (first ``order_by`` of the run),
    ``key``, ``rows`` and ``total`` (sum of ``value``, nulls ignored).

    The input is read once and written to the work folder.  Values with fewer
    than ``hot_rows`` rows are handled by one window per value.  Others would
    each land whole in one task that way, so their rows are cut into chunks
    of ``chunk_size`` consecutive order values; runs are found inside each
    chunk and stitched across chunk edges from small per-chunk summaries.
    """
    rows = staged(df.select(F.col(partition_by).alias("p"), F.col(order_by).alias("o"),
                            F.col(key).alias("k"), F.col(value).alias("v")), "run-rows")
    counts = rows.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    hot = staged(counts.where(F.col("n") >= hot_rows).select("p"), "hot-values")
    if hot.isEmpty():
        runs = _runs_in_order(rows, ["p"])
    else:
        # At most one value in every hot_rows rows is hot, so this table is small.
        hot = F.broadcast(hot)
        cold = _runs_in_order(rows.join(hot, "p", "left_anti"), ["p"]).select("p", "run_start", "k", "v")
        runs = cold.unionByName(_chunked_runs(rows.join(hot, "p", "left_semi"), chunk_size)
                                .select("p", "run_start", "k", "v"))
    return (runs.groupBy("p", "run_start")
            .agg(F.first("k").alias(key), F.count(F.lit(1)).alias("rows"), F.sum("v").alias("total"))
            .withColumnRenamed("p", partition_by))


def _chunked_runs(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Run starts for rows of hot partition values, computed chunk by chunk."""
    rows = rows.withColumn("c", F.floor(F.col("o") / F.lit(chunk_size)))
    local = Window.partitionBy("p", "c").orderBy("o")
    # Previous row inside the same chunk (a struct, so a null key still counts as a row).
    rows = rows.withColumn("prev", F.lag(F.struct("k")).over(local))
    # Last key of every chunk, and the last key of the chunk before it.
    chunks = rows.groupBy("p", "c").agg(F.max_by(F.struct("k"), F.col("o")).alias("last"))
    chunk_order = Window.partitionBy("p").orderBy("c")
    chunks = chunks.withColumn("before", F.lag("last").over(chunk_order)).drop("last")
    rows = rows.join(chunks, ["p", "c"])
    prev = F.coalesce(F.col("prev"), F.col("before"))
    starts = rows.withColumn(
        "start", prev.isNull() | ~F.col("k").eqNullSafe(prev.getField("k")))
    # Latest run start at or before each row: inside the chunk, else carried in.
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("local_start", F.max(F.when(F.col("start"), F.col("o"))).over(running))
    carry = (starts.groupBy("p", "c").agg(F.max(F.when(F.col("start"), F.col("o"))).alias("chunk_last_start"))
             .withColumn("carried", F.max("chunk_last_start").over(
                 chunk_order.rowsBetween(Window.unboundedPreceding, -1)))
             .drop("chunk_last_start"))
    return (starts.join(carry, ["p", "c"])
            .withColumn("run_start", F.coalesce(F.col("local_start"), F.col("carried"))))
