"""Early-firing tumbling windows on a stream.

Per key and event-time window, rows are released in panes of ``every`` rows
as soon as a pane fills, and the rest of the window fires when the
watermark passes the window's end (an event-time timer).  State per key and
window: the pane count and the sequence numbers of the unfired rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.session import ship_package

PANE_SCHEMA = ("key string, window_start timestamp, window_end timestamp, pane int, n bigint, "
               "first_seq bigint, last_seq bigint, at_close boolean")


class PaneProcessor(StatefulProcessor):
    """Emit full panes at once and the remainder when the window closes."""

    def __init__(self, every: int, size_ms: int):
        self.every = every
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.fired = handle.getValueState("fired", "panes int")
        self.pending = handle.getListState("pending", "seq bigint")

    def _pane(self, key, pane, seqs, at_close):
        start = pd.Timestamp(key[1])
        return {"key": key[0], "window_start": start,
                "window_end": start + pd.Timedelta(milliseconds=self.size_ms), "pane": pane,
                "n": len(seqs), "first_seq": min(seqs), "last_seq": max(seqs), "at_close": at_close}

    def handleInputRows(self, key, rows, timerValues):
        seqs = sorted(int(s) for batch in rows for s in batch["seq"])
        if not self.fired.exists():
            start_ms = int(pd.Timestamp(key[1]).timestamp() * 1000)
            self.handle.registerTimer(start_ms + self.size_ms)
            self.fired.update((0,))
        panes = self.fired.get()[0]
        waiting = sorted([int(r[0]) for r in self.pending.get()] + seqs)
        out = []
        while len(waiting) >= self.every:
            out.append(self._pane(key, panes, waiting[:self.every], False))
            waiting, panes = waiting[self.every:], panes + 1
        self.fired.update((panes,))
        self.pending.clear()
        if waiting:
            self.pending.put([(s,) for s in waiting])
        if out:
            yield pd.DataFrame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        waiting = [int(r[0]) for r in self.pending.get()] if self.pending.exists() else []
        panes = self.fired.get()[0] if self.fired.exists() else 0
        self.fired.clear()
        self.pending.clear()
        if waiting:
            yield pd.DataFrame([self._pane(key, panes, waiting, True)])

    def close(self) -> None:
        pass


def early_fire_panes(stream: DataFrame, key: str, ts: str, seq: str, every: int = 3,
                     size_seconds: int = 3, delay: str = "10 seconds") -> DataFrame:
    """Panes of ``every`` rows per key and tumbling window of ``ts``, on a stream.

    Requires the RocksDB state store provider.
    """
    ship_package(stream.sparkSession)
    windowed = (stream.withWatermark(ts, delay)
                .withColumn("window_start", F.window(ts, f"{size_seconds} seconds").start)
                .select(key, "window_start", seq, ts))
    return windowed.groupBy(key, "window_start").transformWithStateInPandas(
        statefulProcessor=PaneProcessor(every, size_seconds * 1000),
        outputStructType=PANE_SCHEMA, outputMode="Append", timeMode="EventTime")
