"""The most frequent items of long windows that slide by short steps.

Each row counts once, in the slice of time of one step.  A window's counts follow from those
of the window before: the new slice is added and the one that fell out is subtracted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_k_per_group
from eventide.session import ship_package

# Counts of items by slice that one Python call takes, about.
ROWS_PER_PART = 200_000


def _window_tops(part: pd.DataFrame, span: int, k: int) -> pd.DataFrame:
    """The first ``k`` items of each window that ends in this part's stretch, one slice after the other."""
    stretch = int(part["stretch"].iloc[0])
    items, item = np.unique(part["item"].to_numpy(object), return_inverse=True)  # by code point
    slices, n = part["slice"].to_numpy(), part["n"].to_numpy()
    order = np.argsort(slices, kind="stable")
    slices, item, n = slices[order], item[order], n[order]
    ends = np.arange(stretch * span, (stretch + 1) * span)
    counts, ends_found, items_found, counts_found = np.zeros(len(items), np.int64), [], [], []
    # A window that ends at slice e holds the slices from e - span to e - 1.
    added, dropped = np.searchsorted(slices, ends), np.searchsorted(slices, ends - span)
    have, gone = 0, 0
    for end, upto, below in zip(ends.tolist(), added.tolist(), dropped.tolist()):
        np.add.at(counts, item[have:upto], n[have:upto])
        np.subtract.at(counts, item[gone:below], n[gone:below])
        have, gone = upto, below
        best = np.flatnonzero(counts)
        if len(best) > k:
            least = -np.partition(-counts[best], k - 1)[k - 1]
            best = best[counts[best] >= least]
        best = best[np.lexsort((best, -counts[best]))][:k]
        ends_found += [end] * len(best)
        items_found += items[best].tolist()
        counts_found += counts[best].tolist()
    return pd.DataFrame({"window": ends_found, "item": items_found, "n": counts_found})


def sliding_top_k(rows: DataFrame, item: str, ts: str, k: int, window_seconds: int,
                  slide_seconds: int) -> DataFrame:
    """``window_end, rank, item, n``: the ``k`` most frequent items of each window, ties by code point.

    A window covers ``[window_end - window_seconds, window_end)`` and ends at each multiple of
    ``slide_seconds`` since the epoch, also after the last row while it still holds any.
    The work is divided by stretches of time, as long as a window, and by items, and each
    part's own best are ranked once more.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a multiple of its slide")
    ship_package(rows.sparkSession)
    span = window_seconds // slide_seconds
    counts = rows.select(F.col(item).alias("item"), F.floor(F.unix_micros(F.col(ts)) / (slide_seconds * 1_000_000))
                         .alias("slice")).groupBy("slice", "item").agg(F.count("*").alias("n")).persist()
    parts = counts.count() // ROWS_PER_PART + 1
    # A slice is in windows that end up to ``span`` slices later: in its own stretch or the next.
    first = F.floor((F.col("slice") + 1) / span)
    last = F.floor((F.col("slice") + span) / span)
    placed = counts.select("slice", "item", "n", F.explode(F.sequence(first, last)).alias("stretch"),
                           F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"))
    tops = placed.groupBy("stretch", "part").applyInPandas(
        lambda part: _window_tops(part, span, k), "window bigint, item string, n bigint")
    ranked = top_k_per_group(tops, ["window"], [F.desc("n"), F.col("item")], k, "item", spread=1)
    return ranked.select(F.timestamp_seconds(F.col("window") * slide_seconds).alias("window_end"), "rank", "item", "n")
