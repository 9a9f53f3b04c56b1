"""Keyed ordered operators and event-time windows on a small hand-checked stream,
plus properties: splitting keys into segments never changes a result."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import ordered, windows

# One key; ts is seconds since the epoch.
STREAM = [(1, 0, 5, "a"), (2, 1, 9, "b"), (3, 2, 9, "c"), (4, 3, 2, "d"),
          (5, 4, 7, "e"), (6, 6, 1, "f"), (7, 7, 8, "g")]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def stream(spark):
    rows = [("k", seq, EPOCH + dt.timedelta(seconds=ts), v, p) for seq, ts, v, p in STREAM]
    return spark.createDataFrame(rows, "key string, seq bigint, ts timestamp, value bigint, payload string")


def secs(t):
    return int((t.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()) if t.tzinfo is None \
        else int((t - EPOCH).total_seconds())


def by_window(df):
    return sorted((secs(r.window_start), secs(r.window_end), r.payload) for r in df.collect())


BEST = ["seq", "value", "payload"]


def test_tumbling_max_first_wins(spark):
    got = by_window(windows.window_max_by(stream(spark), "key", "ts", "value", "seq", BEST, "3 seconds"))
    assert got == [(0, 3, "b"), (3, 6, "e"), (6, 9, "g")]


def test_sliding_max(spark):
    got = by_window(windows.window_max_by(stream(spark), "key", "ts", "value", "seq", BEST,
                                          "4 seconds", "2 seconds"))
    assert got == [(-2, 2, "b"), (0, 4, "b"), (2, 6, "c"), (4, 8, "g"), (6, 10, "g")]


def test_tumbling_reduce_last_wins(spark):
    got = by_window(windows.window_max_by(stream(spark), "key", "ts", "value", "seq", BEST,
                                          "3 seconds", last_wins=True))
    assert got == [(0, 3, "c"), (3, 6, "e"), (6, 9, "g")]


def test_tumbling_count(spark):
    got = windows.window_agg(stream(spark), ["key"], "ts", "3 seconds", F.count(F.lit(1)).alias("n"))
    assert sorted((secs(r.window_start), r.n) for r in got.collect()) == [(0, 3), (3, 2), (6, 2)]


def test_sliding_count_ends_on_slide(spark):
    got = windows.window_agg(stream(spark), ["key"], "ts", "9 seconds", F.count(F.lit(1)).alias("n"),
                             slide="6 seconds", ends_on_slide=True)
    assert sorted((secs(r.window_start), secs(r.window_end), r.n) for r in got.collect()) == [
        (-3, 6, 5), (3, 12, 4)]


def test_panes_in_six_second_windows(spark):
    df = windows.with_window(stream(spark), "ts", "6 seconds")
    got = ordered.panes(df, ["key", "window_start"], "seq", every=3, width=2)
    assert sorted((secs(r.window_start), r.pane, r.first_seq, r.last_seq, r.at_close)
                  for r in got.collect()) == [(0, 0, 1, 3, False), (0, 1, 4, 5, True),
                                              (6, 0, 6, 7, True)]


def test_count_windows(spark):
    tumbling = ordered.count_window_tumbling(stream(spark), ["key"], "seq", "value", BEST, width=2)
    assert sorted((r.grp, r.payload) for r in tumbling.collect()) == [(0, "b"), (1, "e")]
    sliding = ordered.count_window_sliding(stream(spark), ["key"], "seq", "value", BEST, width=3)
    assert sorted((r.rn, r.payload) for r in sliding.collect()) == [(2, "b"), (4, "b"), (6, "e")]


def test_previous_rise_first(spark):
    cmp = ordered.compare_previous(stream(spark), ["key"], "seq", "value", width=2)
    assert [r.rose for r in cmp.orderBy("seq").collect()] == [None, True, False, False, True, False, True]
    rises = [r.payload for r in cmp.where("rose").orderBy("seq").collect()]
    assert rises == ["b", "e", "g"]
    first = ordered.first_per_key(stream(spark), ["key"], "seq", BEST)
    assert [r.payload for r in first.collect()] == ["a"]


def test_running_count(spark):
    got = ordered.running_count(stream(spark), ["key"], "seq", width=3)
    assert [r.running_n for r in got.orderBy("seq").collect()] == [1, 2, 3, 4, 5, 6, 7]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["h", "h", "h", "x", "y", ""]), st.integers(-5, 40)),
    min_size=1, max_size=60, unique_by=lambda r: r[1])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 7))
def test_segments_match_plain_windows(spark, rows, width):
    df = spark.createDataFrame([(k, s, (s * 7) % 11) for k, s in rows], "key string, seq bigint, v bigint")
    w = Window.partitionBy("key").orderBy("seq")
    want = {(r.seq, r.rn, r.prev) for r in df.select(
        "seq", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("prev")).collect()}
    got = ordered.keyed_sequence(df, ["key"], "seq", previous="v", width=width, prev_col="prev")
    assert {(r.seq, r.rn, r.prev) for r in got.collect()} == want


def test_null_keys_and_seq_keep_every_row(spark):
    rows = [(None, 1, 5), (None, 2, 7), ("", 3, 1), ("a", None, 4), ("a", 5, 2), ("", 6, 9)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    got = ordered.keyed_sequence(df, ["key"], "seq", previous="v", width=2)
    w = Window.partitionBy("key").orderBy("seq")
    want = {(r.key, r.seq, r.rn, r.prev) for r in df.select(
        "key", "seq", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("prev")).collect()}
    assert {(r.key, r.seq, r.rn, r.previous) for r in got.collect()} == want
    assert got.count() == len(rows)
