"""Streaming pipelines over landed files, each a function of a streaming DataFrame.

They run unchanged on a file stream of any folder where files keep
landing; :func:`eventide.streaming.runner.run_available` drives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.records import parse_measure
from eventide.operators import windows
from eventide.streaming.runner import dedupe_stream

MEASURE_SCHEMA = "seq bigint, event_ts timestamp, arrived_at timestamp, value string"
LINE_SCHEMA = "seq bigint, arrived_at timestamp, source string, value string"


def line_pairs(lines: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """``(seq, value, one = 1)`` for every delivered line, redeliveries removed."""
    unique = dedupe_stream(lines, ["seq"], "arrived_at", dedupe_delay)
    return unique.select("seq", "value", F.lit(1).alias("one"))


def window_maxima(measures: DataFrame, delay: str = "10 seconds", size: str = "3 seconds") -> DataFrame:
    """Per sensor and event-time window, the reading with the largest value
    (first one on ties), emitted once the watermark passes the window's end.

    Readings arriving after the watermark has passed their window are dropped.
    """
    parsed = parse_measure(measures.select("seq", "event_ts", "arrived_at", "value"))
    valid = parsed.where("valid").select("seq", "event_ts", "key",
                                         F.col("reading").alias("value"), "payload")
    unique = valid.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["seq"])
    return windows.window_max_by(unique, "key", "event_ts", "value", "seq",
                                 ["seq", "value", "payload"], size)


def asof_enrich_writer(read_updates, out: str, key: str, ts: str, seq: str, value: str,
                       result: str, segment_seconds: int = 60):
    """A ``foreachBatch`` function giving each micro-batch of facts the latest
    update of its key at or before the fact's time.

    ``read_updates()`` returns the updates landed so far (a batch read, taken
    afresh for every micro-batch), so a fact sees every update that landed
    before its batch ran; earlier output is never revised.  Each batch is
    written to its own folder, replaced if the batch is retried.
    """
    from eventide.operators.joins import latest_before

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = latest_before(batch, read_updates(), key, ts, seq, value, result,
                                 segment_seconds=segment_seconds)
        enriched.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write
