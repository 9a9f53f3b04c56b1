"""Ordering operators: top-k reports and a distributed dense ranking.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only k rows per task reach the final merge.

``rank_rows`` numbers every row of a large result in a total order without a
single-partition window: rows are range-partitioned and sorted, the sorted
result is materialized in the shared checkpoint folder (so partition bounds
cannot change between reads), per-partition row counts give each partition's
starting offset, and each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), numbered from 1."""
    best = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded work.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` (a total order), distributed over tasks."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stable = cut_lineage(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_local", F.monotonically_increasing_id()
                                     - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    sizes = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, prefix-summed and broadcast.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (stable.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    item: str, rank_col: str = "rank", spread: int = 16) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (total within a group), numbered from 1.

    A group is first split into ``spread`` sub-groups by a hash of ``item``;
    each keeps its own top ``k``, and the final ranking sees at most
    ``k * spread`` candidates per group.  The result is exact, and a group
    with very many items is still ranked by many tasks.
    """
    sub = F.pmod(F.xxhash64(F.col(item)), F.lit(spread))
    first = Window.partitionBy(*[F.col(g) for g in group], sub).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")) \
        .where(F.col(rank_col) <= k)
