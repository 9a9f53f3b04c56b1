"""Mixing sources to target weights by systematic sampling.

Each source gets a target size.  A document is expected ``target / source size``
times in the mix.  The expected copies are summed up document by document within
a source, from one random offset, and a document is taken once for each whole number
that the running sum crosses.  Every document gets its expected copies rounded up or
down, and since documents are visited by size, each source comes close to its target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.texts import store
from eventide.operators.ranking import rank_rows

# Expected copies are counted in whole units of 2**-26, so sums are exact in any order.
ONE = 1 << 26
# Documents of a source are summed up in groups of like size, each dealt into this many parts.
PARTS = 64


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    The targets share ``share`` times the total size in proportion to ``weight`` of the
    source's position (0, 1, ... by code point, null last).  A target stops at
    ``most_copies`` times its source's size, and what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_rows(sources, [F.col("source").asc_nulls_last()], "place")
    table = store(ranked.select("source", "source_size", (F.col("source_size") * most_copies).alias("most"),
                                weight(F.col("place") - 1).cast("double").alias("weight")), "source_sizes")
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    # The size that one unit of weight buys rises each time that sources reach their limit.
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level >= F.col("most")
        now, spent, weights = table.agg(
            F.count_if(over), F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight")))).first()
        if now == full or not weights:
            break
        full, level = now, (total - (spent or 0)) / weights
    return table.select("source", "source_size",
                        F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, doc_id: str, source: str, size: Column, weight: Callable[[Column], Column],
                share: float = 1.5, most_copies: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` as the struct ``row``, with ``size, source_size, target, copies``.

    ``copies`` says how often the mix takes the row: 0 or more, at most ``most_copies``.
    Documents of size 0 count as the smallest ones.  A null source is a source of its own.  The
    same rows and seed give the same mix; rows equal in id and size may swap copies.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                       F.col(doc_id).alias("id"))
    targets = source_targets(rows.select("source", "size"), weight, share, most_copies)
    # Groups of like size keep the order by size; their parts keep a hot source on many tasks.
    group = [F.floor(8 * F.log2(F.col("size") + 1)).alias("band"),
             F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")]
    units = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)) \
        .otherwise(0).cast("bigint")
    targets = store(targets.withColumn("units", units), "source_targets").withColumnRenamed("source", "of")
    counts = rows.groupBy("source", *group).count()
    counted = counts.join(targets, F.col("source").eqNullSafe(F.col("of")))
    before = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(ONE))
    starts = counted.select(
        F.col("source").alias("of"), F.col("band").alias("_band"), F.col("part").alias("_part"),
        "source_size", "target", "units",
        (offset + F.coalesce(F.sum(F.col("count") * F.col("units")).over(before), F.lit(0))).alias("start"))
    banded = rows.select("*", *group)
    placed = banded.join(starts, banded["source"].eqNullSafe(starts["of"])
                         & (F.col("band") == F.col("_band")) & (F.col("part") == F.col("_part")))
    place = F.row_number().over(Window.partitionBy("source", "band", "part").orderBy("size", "id"))
    end = F.col("start") + place * F.col("units")
    copies = F.floor(end / F.lit(ONE)) - F.floor((end - F.col("units")) / F.lit(ONE))
    return placed.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def repeat_rows(mix: DataFrame) -> DataFrame:
    """The mix itself: each row as often as it was taken."""
    return (mix.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))
