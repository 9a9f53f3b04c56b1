"""Keyed, ordered results that go on from one micro-batch, and one call, to the next.

Spark numbers the rows of each micro-batch with the split-key windows of
:mod:`eventide.operators.ordered`, so a busy key still runs on many tasks.
Between batches only a small state is kept per key: how many rows it has had
and its last few rows.  Each batch writes the state it leaves to a folder of its
own and reads that of the batch before, so a retried batch gives the same
rows again.

Rows are ordered by ``seq`` within a batch, and a batch takes everything that
landed since the last one; a row that lands in a later call comes after those
before it, whatever its ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import keyed_sequence
from eventide.streaming.runner import run_available


def number_on(rows: DataFrame, saved: DataFrame | None, keys: list[str], seq: str,
              order: list[str] | None = None, previous: str | None = None) -> DataFrame:
    """``rows`` with ``rn``, their position within their key counted on from ``saved``, and
    optionally ``previous``, the value of that column in the key's row before."""
    numbered = keyed_sequence(rows, keys, seq, order, previous=previous)
    if saved is None:
        return numbered
    state = saved.select(*[F.col(k).alias(f"_saved_{k}") for k in keys], "seen", "recent")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_saved_{k}")) for k in keys])
    joined = numbered.join(state, same, "left")
    if previous:
        last = F.try_element_at("recent", F.lit(-1))[previous]
        joined = joined.withColumn("previous", F.when(F.col("rn") == 1, last).otherwise(F.col("previous")))
    return joined.withColumn("rn", F.col("rn") + F.coalesce("seen", F.lit(0))).select(*numbered.columns)


def recent_rows(saved: DataFrame, keys: list[str]) -> DataFrame:
    """The saved last rows of each key."""
    return saved.select(*keys, F.inline("recent"))


def next_state(numbered: DataFrame, saved: DataFrame | None, keys: list[str],
               columns: list[str], size: int) -> DataFrame:
    """Per key, the number of rows so far (``seen``) and the last ``size`` of them (``recent``).

    The last rows are found by plain maxima, one for each remainder of the row
    number, so no task gathers the rows of a key.
    """
    rows = numbered.select(*keys, "rn", *columns)
    if saved is not None:
        rows = rows.unionByName(recent_rows(saved, keys))
    last = [F.max_by(F.struct("rn", *columns), F.when(F.col("rn") % size == i, F.col("rn")))
            for i in range(size)]
    return rows.groupBy(*keys).agg(F.max("rn").alias("seen"),
                                   F.array_sort(F.array_compact(F.array(*last))).alias("recent"))


def run_keyed(stream: DataFrame, out: str, keys: list[str], seq: str,
              result: Callable[[DataFrame], DataFrame], order: list[str] | None = None,
              previous: str | None = None, columns: list[str] | None = None, size: int = 1) -> DataFrame:
    """Number what landed in ``stream`` since the last call and return ``result`` over all calls.

    ``result`` gets the numbered rows of a batch with ``fresh`` true, and
    before them the last ``size`` rows of their keys (``columns`` of them) with ``fresh`` false.
    """
    columns = columns or ([previous] if previous else [])

    def write(batch: DataFrame, batch_id: int) -> None:
        saved = batch.sparkSession.read.parquet(f"{out}/keys/batch_id={batch_id - 1}") if batch_id else None
        # The stream's own state is read and committed once, however often the rows are used below.
        batch.persist()
        numbered = number_on(batch, saved, keys, seq, order, previous).persist()
        try:
            rows = numbered.withColumn("fresh", F.lit(True))
            if saved is not None:
                rows = rows.unionByName(recent_rows(saved, keys).withColumn("fresh", F.lit(False)),
                                        allowMissingColumns=True)
            result(rows).write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
            next_state(numbered, saved, keys, columns, size).write.mode("overwrite") \
                .parquet(f"{out}/keys/batch_id={batch_id}")
        finally:
            numbered.unpersist()
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return stream.sparkSession.read.parquet(f"{out}/rows").drop("batch_id")
