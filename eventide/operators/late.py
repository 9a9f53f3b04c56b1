"""Which rows of a stream came too late, told from their order of arrival alone.

A streaming engine drops late rows by the watermark of earlier micro-batches, so the same rows
may be late or not depending on how they were cut into batches.  Here a row is late if one that
arrived before it has an event time past the row's own deadline, however the input was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_late(rows: DataFrame, arrived: str, seq: str, event_time: str, deadline: Column,
              segment_seconds: int = 1) -> DataFrame:
    """``rows`` with ``late``: whether an earlier row, by ``(arrived, seq)``, reached ``deadline``.

    The running maximum of ``event_time`` is taken within short segments of arrival time, on many tasks,
    and carried over from one segment to the next through a table with one row per segment.
    """
    segment = F.floor(F.unix_micros(F.col(arrived)) / (segment_seconds * 1_000_000))
    cut = rows.withColumn("_segment", segment).withColumn("_deadline", deadline)
    earlier = Window.partitionBy("_segment").orderBy(arrived, seq).rowsBetween(Window.unboundedPreceding, -1)
    # As many rows as the input spans segments of time, however many rows arrive in each.
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy("_segment").agg(F.max(event_time).alias("_latest")) \
        .select("_segment", F.max("_latest").over(before).alias("_carried"))
    reached = F.greatest(F.max(event_time).over(earlier), F.col("_carried"))
    return cut.join(carried, "_segment").withColumn("late", F.coalesce(reached >= F.col("_deadline"), F.lit(False))) \
        .drop("_segment", "_deadline", "_carried")
