"""Event-time windows.  Windows are ``[start, end)``, aligned to the epoch in UTC.

Every window aggregate here is a grouped built-in aggregate over
``(key, window)``, so it keeps partial aggregation and works unchanged on a
streaming DataFrame (with a watermark on the time column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import wide_partitions


def _seconds(duration: str) -> int:
    n, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(n) * scale[unit]


def window_column(ts: str, size: str, slide: str | None = None,
                  ends_on_slide: bool = False) -> Column:
    """The ``window`` struct of ``ts``.

    With ``ends_on_slide`` window ends, rather than starts, fall on multiples
    of the slide, as in a "last ``size``, every ``slide``" report.
    """
    if slide is None:
        return F.window(ts, size)
    start = "0 seconds"
    if ends_on_slide:
        start = f"{(-_seconds(size)) % _seconds(slide)} seconds"
    return F.window(ts, size, slide, start)


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None,
                ends_on_slide: bool = False) -> DataFrame:
    """Add ``window_start``/``window_end`` (one row per window a row falls in)."""
    return (df.withColumn("_w", window_column(ts, size, slide, ends_on_slide))
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def best_row(cols: list[str], value: str, seq: str, last_wins: bool = False) -> Column:
    """Struct of ``cols`` from the row with the largest ``value``.

    Ties go to the smallest ``seq`` (first row) or, with ``last_wins``, the
    largest ``seq`` (as a pairwise reduce with a strict comparison does).
    """
    tie = F.col(seq) if last_wins else -F.col(seq)
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(value), tie))


def window_max_by(df: DataFrame, key: str, ts: str, value: str, seq: str, carry: list[str],
                  size: str, slide: str | None = None, last_wins: bool = False) -> DataFrame:
    """Per key and window, the whole row with the largest value."""
    return (df.groupBy(key, window_column(ts, size, slide).alias("_w"))
            .agg(best_row(carry, value, seq, last_wins).alias("_best"))
            .select(key, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "_best.*"))


def window_agg(df: DataFrame, keys: list[str], ts: str, size: str, *aggs: Column,
               slide: str | None = None, ends_on_slide: bool = False) -> DataFrame:
    """Pre-aggregate per keys and window, then attach the window bounds.

    Grouping on the window struct itself lets a streaming query tie the
    window to the watermark on ``ts`` and emit it when it closes.
    """
    grouped = df.groupBy(window_column(ts, size, slide, ends_on_slide).alias("_w"), *keys).agg(*aggs)
    return grouped.select(F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *[c for c in grouped.columns
                                                                 if c != "_w"])


def process_groups(df: DataFrame, keys: list[str], order: list[str], fn, schema: str,
                   partitions: int | None = None) -> DataFrame:
    """Call ``fn`` once per group of rows equal in ``keys``, with the group as a pandas frame.

    ``fn`` returns a frame, or a dict for a single row, which costs far less to make.

    Rows are hash-partitioned by ``keys`` and sorted within partitions, then
    streamed through ``mapInPandas``: each Arrow batch is cut at key changes,
    and a group running past the end of a batch is carried into the next one.
    One group is held in memory at a time, and many groups share one Python
    call, so small groups cost little.
    """
    import pandas as pd

    def joined(outputs: list) -> pd.DataFrame:
        if all(isinstance(out, dict) for out in outputs):
            return pd.DataFrame({name: [out[name] for out in outputs] for name in outputs[0]})
        return pd.concat([pd.DataFrame([out]) if isinstance(out, dict) else out for out in outputs], ignore_index=True)

    dealt = df.repartition(partitions or wide_partitions(df.sparkSession), *keys)
    ordered = dealt.sortWithinPartitions(*keys, *order)

    def group(batch: pd.DataFrame, start: int, end: int) -> pd.DataFrame:
        rows = batch.iloc[start:end]
        rows.index = pd.RangeIndex(end - start)
        return rows

    def run(batches):
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            # Row positions where a new group starts; the last group may
            # continue in the next batch, so it waits.
            before = batch[keys].shift()
            changed = (batch[keys].ne(before) & ~(batch[keys].isna() & before.isna())).any(axis=1).to_numpy()
            changed[0] = True
            starts = changed.nonzero()[0].tolist()
            pending = batch.iloc[starts[-1]:]
            bounds = starts + [starts[-1]]
            outputs = [fn(group(batch, a, b)) for a, b in zip(bounds, bounds[1:]) if b > a]
            if outputs:
                # One Arrow batch per input batch, not one per group.
                yield joined(outputs)
        if pending is not None and not pending.empty:
            yield joined([fn(pending.reset_index(drop=True))])

    return ordered.mapInPandas(run, schema)
