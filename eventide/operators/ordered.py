"""Keyed operators over rows ordered by a sequence column.

These are the batch forms of keyed stream operators: running counts, the
previous value of a key, count windows.  A plain ``Window.partitionBy(key)``
would send every row of a key to one task, and a hot key can hold a third of
all rows.  Instead rows are cut into segments ``(key, seq div width)``:

1. inside each segment a window gives the local position and previous value;
2. a per-segment summary (row count and last value, read off the window's
   output so the input is shuffled only once) is small, and a window
   over it, per key and ordered by segment, gives each segment's starting
   offset and the last value of the segment before it;
3. joining the summary back turns local results into per-key results.

Segments of one key run in parallel, so a hot key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers per segment.  Large enough that a segment of an ordinary
# key holds few rows, small enough that a hot key splits into many tasks.
SEGMENT_WIDTH = 1 << 18


def _cols(names):
    return [F.col(n) for n in names]


def _fill(dtype: str) -> Column:
    """A stand-in value of type ``dtype`` for a null key (told apart by a null flag)."""
    if dtype == "string":
        return F.lit("")
    if dtype == "date":
        return F.to_date(F.lit("1970-01-01"))
    return F.lit(0).cast(dtype)


def keyed_sequence(df: DataFrame, keys: list[str], seq: str, order: list[str] | None = None,
                   previous: str | None = None, rn: str = "rn", prev_col: str = "previous",
                   width: int = SEGMENT_WIDTH, distinct: bool = False,
                   count_before: str | None = None) -> DataFrame:
    """Add ``rn``, each row's 1-based position within its key, and optionally
    ``prev_col``, the ``previous`` column of the key's row just before.

    ``count_before`` names a boolean column; ``n_before`` then holds how many
    earlier rows of the key have it true.

    Rows are ordered by ``order`` (default ``[seq]``); ``seq`` must be the
    first ordering column and numeric, as segments are ranges of it.  A null
    key is a key like any other, and rows with a null ``seq`` come first, as
    they do in a window ordered by ``seq``.

    With ``distinct``, identical rows (redelivered copies) count once.  Copies
    share their key and ``seq``, so they meet in the same segment: the rows are
    shuffled once by segment, and both the de-duplication and the window run
    on that one partitioning.
    """
    order = order or [seq]
    seg = "_segment"
    # Keys become never-null columns (a filled value plus a null flag), so the
    # join back is a plain equi-join on the window's own partitioning and no
    # row is lost to null comparison.
    types = dict(df.dtypes)
    local = df
    flags = []
    for k in keys:
        flag = f"_null_{k}"
        local = local.withColumn(flag, F.col(k).isNull()) \
            .withColumn(k, F.coalesce(F.col(k), _fill(types[k])))
        flags.append(flag)
    all_keys = keys + flags
    local_w = Window.partitionBy(*_cols(all_keys), F.col(seg)).orderBy(*_cols(order))
    first_segment = F.lit(-(1 << 62)).cast("bigint")
    local = local.withColumn(seg, F.coalesce(F.floor(F.col(seq) / F.lit(width)), first_segment))
    if distinct:
        local = local.repartition(*_cols(all_keys), F.col(seg)).distinct()
    local = local.withColumn("_local_rn", F.row_number().over(local_w))
    # The summary reads the window's own output, so both branches share one
    # scan and one shuffle (Spark reuses the exchange) and the summary's
    # grouping needs no new shuffle.
    aggs = [F.max("_local_rn").alias("_seg_n")]
    if previous:
        local = local.withColumn("_local_prev", F.lag(previous).over(local_w))
        aggs.append(F.max_by(F.col(previous), F.col("_local_rn")).alias("_seg_last"))
    earlier = Window.unboundedPreceding, -1
    if count_before:
        hit = F.col(count_before).cast("bigint")
        local = local.withColumn("_local_before", F.coalesce(F.sum(hit).over(local_w.rowsBetween(*earlier)), F.lit(0)))
        aggs.append(F.coalesce(F.sum(hit), F.lit(0)).alias("_seg_hits"))
    summary = local.groupBy(*_cols(all_keys), F.col(seg)).agg(*aggs)
    seg_w = Window.partitionBy(*_cols(all_keys)).orderBy(seg)
    carried = [F.coalesce(F.sum("_seg_n").over(seg_w.rowsBetween(*earlier)), F.lit(0)).alias("_offset")]
    if previous:
        carried.append(F.lag("_seg_last").over(seg_w).alias("_prev_seg_last"))
    if count_before:
        carried.append(F.coalesce(F.sum("_seg_hits").over(seg_w.rowsBetween(*earlier)), F.lit(0)).alias("_hits_offset"))
    summary = summary.select(*all_keys, seg, *carried)
    joined = local.join(summary, all_keys + [seg])
    out = joined.withColumn(rn, F.col("_offset") + F.col("_local_rn"))
    if previous:
        out = out.withColumn(prev_col, F.when(F.col("_local_rn") == 1, F.col("_prev_seg_last"))
                             .otherwise(F.col("_local_prev")))
        out = out.drop("_local_prev", "_prev_seg_last")
    if count_before:
        out = out.withColumn("n_before", F.col("_hits_offset") + F.col("_local_before")) \
            .drop("_hits_offset", "_local_before")
    for k, flag in zip(keys, flags):
        out = out.withColumn(k, F.when(F.col(flag), F.lit(None).cast(types[k])).otherwise(F.col(k)))
    return out.drop(seg, "_local_rn", "_offset", *flags)


def running_count(df: DataFrame, keys: list[str], seq: str, order: list[str] | None = None,
                  out: str = "running_n", width: int = SEGMENT_WIDTH,
                  distinct: bool = False) -> DataFrame:
    """Number of rows of the same key at or before each row, for every row."""
    return keyed_sequence(df, keys, seq, order, rn=out, width=width, distinct=distinct)


def compare_previous(df: DataFrame, keys: list[str], seq: str, value: str,
                     width: int = SEGMENT_WIDTH, distinct: bool = False) -> DataFrame:
    """Each row with ``previous`` (the key's prior value, null first) and ``rose``."""
    out = keyed_sequence(df, keys, seq, previous=value, width=width, distinct=distinct).drop("rn")
    return out.withColumn("rose", F.col(value) > F.col("previous"))


def _best(cols: list[str], by: Column) -> Column:
    return F.max_by(F.struct(*_cols(cols)), by)


def count_window_tumbling(df: DataFrame, keys: list[str], seq: str, value: str,
                          carry: list[str], size: int = 3,
                          width: int = SEGMENT_WIDTH, distinct: bool = False) -> DataFrame:
    """Per key, the row with the largest ``value`` in each full group of ``size``
    consecutive rows (smallest ``seq`` on ties).  A partial last group emits nothing."""
    numbered = keyed_sequence(df, keys, seq, width=width, distinct=distinct)
    return full_groups(numbered.withColumn("fresh", F.lit(True)), keys, seq, value, carry, size)


def full_groups(numbered: DataFrame, keys: list[str], seq: str, value: str, carry: list[str],
                size: int = 3) -> DataFrame:
    """The best row of each full group of ``size`` rows numbered by ``rn``.

    Groups whose last row is not ``fresh`` were given out before and are left out.
    """
    grouped = (numbered.withColumn("grp", F.floor((F.col("rn") - 1) / size).cast("bigint"))
               .groupBy(*keys, "grp")
               .agg(F.count(F.lit(1)).alias("_n"), F.max_by("fresh", "rn").alias("_fresh"),
                    _best(carry, F.struct(F.col(value), -F.col(seq))).alias("_best")))
    return grouped.where((F.col("_n") == size) & F.col("_fresh")).select(*keys, "grp", "_best.*")


def count_window_sliding(df: DataFrame, keys: list[str], seq: str, value: str,
                         carry: list[str], size: int = 3, slide: int = 2,
                         width: int = SEGMENT_WIDTH, distinct: bool = False) -> DataFrame:
    """Per key, at every ``slide``-th row r, the best of rows ``max(1, r-size+1)..r``."""
    numbered = keyed_sequence(df, keys, seq, width=width, distinct=distinct)
    return sliding_groups(numbered.withColumn("fresh", F.lit(True)), keys, seq, value, carry, size, slide)


def sliding_groups(numbered: DataFrame, keys: list[str], seq: str, value: str, carry: list[str],
                   size: int = 3, slide: int = 2) -> DataFrame:
    """The best of the last ``size`` rows at every ``slide``-th row numbered by ``rn``.

    Each row is copied to the (at most ``size``) firings that see it; a firing
    at r counts only if row r exists and is ``fresh``.
    """
    firings = F.filter(F.sequence(F.col("rn"), F.col("rn") + size - 1),
                       lambda f: f % slide == 0)
    exploded = numbered.withColumn("_fire", F.explode(firings))
    grouped = (exploded.groupBy(*keys, "_fire")
               .agg(F.max("rn").alias("_last"), F.max_by("fresh", "rn").alias("_fresh"),
                    _best(carry, F.struct(F.col(value), -F.col(seq))).alias("_best")))
    return (grouped.where((F.col("_last") == F.col("_fire")) & F.col("_fresh"))
            .select(*keys, F.col("_fire").alias("rn"), "_best.*"))


def first_per_key(df: DataFrame, keys: list[str], seq: str, carry: list[str]) -> DataFrame:
    """The row with the smallest ``seq`` of each key (a partial aggregate, skew-safe).

    Identical copies of a row cannot change the result, so none need removing.
    """
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*_cols(carry)), F.col(seq)).alias("_first"))
            .select(*keys, "_first.*"))


def panes(df: DataFrame, keys: list[str], seq: str, every: int = 3,
          width: int = SEGMENT_WIDTH, distinct: bool = False) -> DataFrame:
    """Cut each key's rows, in ``seq`` order, into panes of ``every`` rows.

    Returns one row per pane: ``pane``, ``n``, ``first_seq``, ``last_seq`` and
    ``at_close`` (a short last pane, emitted only when its group closes).
    """
    numbered = keyed_sequence(df, keys, seq, width=width, distinct=distinct)
    return (numbered.withColumn("pane", F.floor((F.col("rn") - 1) / every).cast("int"))
            .groupBy(*keys, "pane")
            .agg(F.count(F.lit(1)).alias("n"), F.min(seq).alias("first_seq"),
                 F.max(seq).alias("last_seq"))
            .withColumn("at_close", F.col("n") < every))
