"""Streaming keyed operators equal their batch forms over several micro-batches
and a restart."""

from collections import Counter

from eventide.operators import ordered
from eventide.session import run_folder
from eventide.streaming import keyed_state
from eventide.streaming.runner import run_available

SCHEMA = "key string, seq bigint, value bigint, payload string"


def readings():
    keys = ["hot", "hot", "hot", "a", "b", "hot", "a"]
    return [(keys[i % len(keys)], i, (i * 37) % 11, f"p{i}") for i in range(1, 60)]


def run_in_batches(spark, name, build, rows, cuts=(10, 25, 40)):
    run = run_folder(spark, name)
    bounds = [0, *cuts, len(rows)]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        spark.createDataFrame(rows[lo:hi], SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{run}/in")
        run_available(build(stream).writeStream.format("parquet").outputMode("append"),
                      f"{run}/ckpt", path=f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def as_set(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_running_count_stream_equals_batch(spark):
    rows = readings()
    got = run_in_batches(spark, "t_run", lambda s: keyed_state.running_count(s, "key", "seq"), rows)
    want = ordered.running_count(spark.createDataFrame(rows, SCHEMA), ["key"], "seq", width=7)
    assert as_set(got, ["seq", "running_n"]) == as_set(want, ["seq", "running_n"])


def test_compare_previous_stream_equals_batch(spark):
    rows = readings()
    got = run_in_batches(spark, "t_prev",
                         lambda s: keyed_state.compare_previous(s, "key", "seq", "value"), rows)
    want = ordered.compare_previous(spark.createDataFrame(rows, SCHEMA), ["key"], "seq", "value")
    assert as_set(got, ["seq", "previous", "rose"]) == as_set(want, ["seq", "previous", "rose"])


def test_first_per_key_stream_equals_batch(spark):
    rows = readings()
    got = run_in_batches(spark, "t_first", lambda s: keyed_state.first_per_key(s, "key", "seq"), rows)
    want = ordered.first_per_key(spark.createDataFrame(rows, SCHEMA), ["key"], "seq",
                                 ["seq", "value", "payload"])
    assert as_set(got, ["key", "seq"]) == as_set(want, ["key", "seq"])


def test_count_window_stream_equals_batch(spark):
    rows = readings()
    got = run_in_batches(spark, "t_cw", lambda s: keyed_state.count_window_tumbling(
        s, "key", "seq", "value", "payload"), rows)
    want = ordered.count_window_tumbling(spark.createDataFrame(rows, SCHEMA), ["key"], "seq", "value",
                                         ["seq", "value", "payload"])
    cols = ["key", "grp", "seq", "value", "payload"]
    assert as_set(got, cols) == as_set(want.select(*cols), cols)
