"""Aggregates that the caller supplies, called by name in SQL.

An aggregate keeps a buffer: it starts from ``zero``, takes in rows with ``reduce``, is put together with
``merge`` and gives its result with ``finish``.  SQL calls it in two steps, so that a group of any size
is spread over tasks:

    SELECT key, mean_age(part) FROM (
        SELECT key, mean_age_part(age) AS part FROM people GROUP BY key, pmod(xxhash64(id), 64)
    ) GROUP BY key

The inner query makes one buffer for each part of a group, in any division that spreads its rows;
the outer one merges the buffers.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce as fold
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package


@dataclass(frozen=True)
class Aggregate:
    """``reduce(buffer, *columns)`` takes in the columns of some rows at once, as pandas series.

    ``zero`` and all buffers must pickle.  ``merge(a, b)`` must not depend on the order of its
    buffers, unless the aggregate orders them itself in ``finish``.
    """

    zero: Any
    reduce: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Make ``name_part(columns...)`` and ``name(part)`` known to this session's SQL."""
    ship_package(spark)

    def part(*columns: pd.Series) -> bytes:
        return pickle.dumps(aggregate.reduce(aggregate.zero, *columns))

    def whole(parts: pd.Series) -> Any:
        return aggregate.finish(fold(aggregate.merge, map(pickle.loads, parts), aggregate.zero))

    spark.udf.register(f"{name}_part", F.pandas_udf(part, "binary"))
    spark.udf.register(name, F.pandas_udf(whole, aggregate.returns))


def _add_average(buffer: tuple[int, int], values: pd.Series) -> tuple[int, int]:
    known = values.dropna()
    return buffer[0] + sum(map(int, known)), buffer[1] + len(known)


# Average of whole numbers, cut to a whole number towards zero; null without any.
TRUNCATED_AVERAGE = Aggregate(
    zero=(0, 0), reduce=_add_average, merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    finish=lambda b: abs(b[0]) // b[1] * (1 if b[0] >= 0 else -1) if b[1] else None, returns="bigint")


def _add_span(spans: tuple, at: pd.Series, seq: pd.Series, value: pd.Series) -> tuple:
    rows = pd.DataFrame({"at": at, "seq": seq, "value": value}).sort_values(["at", "seq"])
    times, values = rows["at"].tolist(), rows["value"].tolist()
    # Whole numbers of any size, so that equal readings average to exactly themselves.
    area = sum(v * (end - start) for v, start, end in zip(values, times, times[1:]))
    return (*spans, (times[0], times[-1], values[-1], area))


def _mean_of_spans(spans: tuple) -> float | None:
    spans = sorted(spans)
    area = sum(span[3] for span in spans)
    area += sum(value * (later[0] - end) for (_, end, value, _), later in zip(spans, spans[1:]))
    length = spans[-1][1] - spans[0][0] if spans else 0
    return area / length if length else None


# Mean of a value over time, each value holding until the next one: called with the time in
# microseconds, the order among equal times, and the value.  Parts must be stretches of time.
TIME_WEIGHTED_MEAN = Aggregate(zero=(), reduce=_add_span, merge=lambda a, b: a + b, finish=_mean_of_spans,
                               returns="double")
