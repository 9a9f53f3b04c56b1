"""Streaming forms of the keyed ordered operators, with per-key state.

Spark does not run ``OVER`` windows on streams, so these keep the needed
per-key state explicitly with ``applyInPandasWithState``: a running total, the
last value, a seen flag, or the rows of an unfinished count group.  State
lives in the checkpointed state store and survives restarts.

Each call receives one key's rows of one micro-batch; they are ordered by
``seq`` before use.  Rows of a key must arrive in ``seq`` order across
micro-batches (true for arrival sequence numbers).  A micro-batch bounds how
many rows one call holds, so limit input per trigger (``maxFilesPerTrigger``,
``maxOffsetsPerTrigger``) when one key can be very hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from eventide.session import ship_package


def _rows(batches: Iterator[pd.DataFrame], seq: str) -> pd.DataFrame:
    return pd.concat(list(batches), ignore_index=True).sort_values(seq, kind="stable")


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


def running_count(stream: DataFrame, key: str, seq: str, out: str = "running_n") -> DataFrame:
    """Each row with the number of rows of its key up to and including it; state: the total."""
    ship_package(stream.sparkSession)
    schema = _with(stream.schema, StructField(out, LongType()))
    state_schema = StructType([StructField("total", LongType())])

    def step(_, batches, state: GroupState):
        rows = _rows(batches, seq)
        total = state.get[0] if state.exists else 0
        rows[out] = total + np.arange(1, len(rows) + 1, dtype="int64")
        state.update((int(total + len(rows)),))
        yield rows

    return stream.groupBy(key).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def compare_previous(stream: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Each row with ``previous`` (its key's prior value) and ``rose``; state: the last value."""
    ship_package(stream.sparkSession)
    from pyspark.sql.types import BooleanType
    schema = _with(stream.schema, StructField("previous", LongType()), StructField("rose", BooleanType()))
    state_schema = StructType([StructField("last", LongType())])

    def step(_, batches, state: GroupState):
        rows = _rows(batches, seq)
        prev = rows[value].shift(1).astype("Int64")
        if state.exists:
            prev.iloc[0] = state.get[0]
        rows["previous"] = prev
        rows["rose"] = (rows[value].astype("Int64") > prev).astype("boolean")
        state.update((int(rows[value].iloc[-1]),))
        yield rows

    return stream.groupBy(key).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def first_per_key(stream: DataFrame, key: str, seq: str) -> DataFrame:
    """Each key's first row; later rows emit nothing.  State: a seen flag."""
    ship_package(stream.sparkSession)
    state_schema = StructType([StructField("seen", LongType())])

    def step(_, batches, state: GroupState):
        rows = _rows(batches, seq)
        if state.exists:
            return
        state.update((1,))
        yield rows.iloc[:1]

    return stream.groupBy(key).applyInPandasWithState(
        step, stream.schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def count_window_tumbling(stream: DataFrame, key: str, seq: str, value: str,
                          payload: str, size: int = 3) -> DataFrame:
    """Per key, the best row (largest value, first on ties) of each full group of
    ``size`` consecutive rows.  State: rows seen so far and the pending partial group."""
    ship_package(stream.sparkSession)
    out_schema = StructType([stream.schema[key], StructField("grp", LongType()), stream.schema[seq],
                             stream.schema[value], stream.schema[payload]])
    from pyspark.sql.types import ArrayType, StringType
    state_schema = StructType([StructField("seen", LongType()),
                               StructField("seqs", ArrayType(LongType())),
                               StructField("values", ArrayType(LongType())),
                               StructField("payloads", ArrayType(StringType()))])

    def step(key_value, batches, state: GroupState):
        rows = _rows(batches, seq)[[seq, value, payload]]
        seen = 0
        if state.exists:
            seen, seqs, values, payloads = state.get
            pending = pd.DataFrame({seq: list(seqs), value: list(values), payload: list(payloads)})
            rows = pd.concat([pending, rows], ignore_index=True)
        start = seen - (seen % size)  # position of the pending group's first row
        full = (len(rows) // size) * size
        out = []
        for i in range(0, full, size):
            group = rows.iloc[i:i + size]
            best = group.sort_values([value, seq], ascending=[False, True]).iloc[0]
            out.append((key_value[0], (start + i) // size, int(best[seq]), int(best[value]), best[payload]))
        rest = rows.iloc[full:]
        total = start + len(rows)
        state.update((int(total), [int(x) for x in rest[seq]], [int(x) for x in rest[value]],
                      [None if pd.isna(x) else str(x) for x in rest[payload]]))
        if out:
            yield pd.DataFrame(out, columns=[key, "grp", seq, value, payload])

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
