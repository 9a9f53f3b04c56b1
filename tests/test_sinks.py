"""Sinks: keyed stores, time-bucketed and rolling text files, failover and tailing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import one_line
from eventide.operators import sinks
from eventide.plans import events
from eventide.plans.events import time_buckets
from eventide.session import run_folder
from eventide.sources import tail


def test_keyed_store_last_write_wins_and_is_idempotent(spark):
    store = run_folder(spark, "test_store")
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (1, "c", 3)], "id bigint, v string, seq bigint")
    latest = sinks.latest_per_key(rows, ["id"], "seq")
    sinks.write_keyed_batch(latest, store, 0)
    sinks.write_keyed_batch(latest, store, 1)
    sinks.write_keyed_batch(latest, store, 1)
    got = sinks.read_keyed(spark, store, ["id"], ["seq"])
    assert sorted((r.id, r.v) for r in got.collect()) == [(1, "c"), (2, "b")]


def test_time_bucket_folders_keep_leading_zeros(spark):
    out = run_folder(spark, "test_buckets")
    ts = dt.datetime(2024, 1, 1, 12, 37, 45, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "line\none"), (ts, "two")], "received_at timestamp, body string")
    sinks.write_text_lines(df.select("body", *time_buckets("received_at")), out, F.col("body"),
                           partition_by=["day", "hm", "ss"])
    got = sinks.read_text_partitions(spark, out, ["day", "hm", "ss"]).collect()
    assert sorted((r.day, r.hm, r.ss, r.value) for r in got) == [
        ("24-01-01", "1230", "00", "line one"), ("24-01-01", "1230", "00", "two")]


def test_rolling_files_hold_at_most_ten(spark):
    out = run_folder(spark, "test_rolling")
    df = spark.range(0, 95, numPartitions=3).select(F.col("id").cast("string").alias("body"))
    sinks.write_text_lines(df, out, F.col("body"), max_records_per_file=10)
    files = sinks.files_with_counts(spark, out).collect()
    assert all(1 <= r.n_records <= 10 for r in files)
    assert sum(r.n_records for r in files) == 95
    assert sorted(int(r.value) for r in spark.read.text(out).collect()) == list(range(95))


def test_failover_uses_next_target(spark):
    out = run_folder(spark, "test_failover")
    df = spark.createDataFrame([("x",), ("y",)], "body string")
    calls = []

    def broken(batch, batch_id):
        calls.append("k2")
        raise OSError("down")

    def working(batch, batch_id):
        calls.append("k1")
        batch.write.mode("overwrite").parquet(f"{out}/k1/batch_id={batch_id}")

    write = sinks.failover_writer([("k1", 5, working), ("k2", 10, broken)])
    write(df, 0)
    write(df, 0)  # a retried batch overwrites its own output
    assert calls == ["k2", "k1", "k2", "k1"]
    assert sorted(r.body for r in spark.read.parquet(f"{out}/k1").collect()) == ["x", "y"]
    with pytest.raises(RuntimeError):
        sinks.failover_writer([("k2", 10, broken)])(df, 1)


def test_tail_resumes_from_saved_positions(spark):
    state = run_folder(spark, "test_tail")
    lines = [("/a.log", 0, "HELLO one"), ("/a.log", 10, "héllo two"), ("/a.log", 21, ""),
             ("/b.log", 0, "x"), ("/b.log", 0, "x")]
    df = spark.createDataFrame(lines, "file_name string, byte_pos bigint, value string")
    tail.tail_once(spark, df.where("byte_pos < 10"), state)
    tail.tail_once(spark, df, state)
    tail.tail_once(spark, df, state)
    got = sorted((r.file_name, r.pos, r.body) for r in tail.emitted_lines(spark, state).collect())
    assert got == sorted(set(lines))
    pos = {r.file_name: r.pos for r in tail.saved_positions(spark, state).collect()}
    assert pos == {"/a.log": 22, "/b.log": 2}


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_merge_statement_upserts_idempotently():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE people (id BIGINT, name VARCHAR, seq BIGINT)")
    con.execute("INSERT INTO people VALUES (1, 'a', 1), (3, 'old', 9)")
    con.execute("CREATE TABLE staged AS SELECT * FROM (VALUES (1, 'c', 3), (2, 'b', 2), (3, 'stale', 5)) v(id, name, seq)")
    stmt = sinks.merge_statement("people", "staged", ["id"], ["id", "name", "seq"], order="seq")
    con.execute(stmt)
    con.execute(stmt)
    assert con.execute("SELECT * FROM people ORDER BY id").fetchall() == [
        (1, "c", 3), (2, "b", 2), (3, "old", 9)]


def test_compacted_store_reads_the_same(spark):
    store = run_folder(spark, "test_compact")
    schema = "id bigint, v string, seq bigint"
    sinks.write_keyed_batch(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), store, 0)
    sinks.write_keyed_batch(spark.createDataFrame([(1, "c", 3)], schema), store, 1)
    assert sinks.compact_keyed(spark, store, ["id"], ["seq"]) == 1
    sinks.write_keyed_batch(spark.createDataFrame([(3, "d", 4), (2, "e", 5)], schema), store, 2)
    got = sorted(tuple(r) for r in sinks.read_keyed(spark, store, ["id"], ["seq"]).collect())
    assert got == [(1, "c", 3), (2, "e", 5), (3, "d", 4)]
    # A retried batch after compaction still replaces only its own folder.
    sinks.write_keyed_batch(spark.createDataFrame([(3, "d", 4), (2, "e", 5)], schema), store, 2)
    assert sorted(tuple(r) for r in sinks.read_keyed(spark, store, ["id"], ["seq"]).collect()) == got


def test_time_buckets_with_two_levels_of_ten_seconds(spark):
    df = spark.sql("select timestamp'2024-03-04 05:06:17' as ts")
    row = df.select(*time_buckets("ts", 10, {"day": "yyyyMMdd", "time": "HHmmss"})).first()
    assert row.asDict() == {"day": "20240304", "time": "050610"}


def test_size_rolled_files_keep_both_limits(spark, small_dir):
    """Files by folder: bytes, lines and their number; every body is read back."""
    found = [tuple(row) for row in events.size_rolled_archive(spark, small_dir).collect()]
    bodies = events.events(spark, small_dir).select(one_line("body").alias("body"), "received_at").collect()
    assert sorted((folder, body) for folder, _, body in found) == sorted(
        (row.received_at.strftime("%Y/%m/%d/%H%M"), row.body) for row in bodies)
    check_rolled(found)


def check_rolled(rows, max_bytes=1024, max_lines=10):
    files, folders = {}, {}
    for folder, name, body in rows:
        files.setdefault(name, []).append((folder, len(body.encode()) + 1))
        folders.setdefault(folder, []).append((name, len(body.encode()) + 1))
    for lines in files.values():
        assert len({folder for folder, _ in lines}) == 1 and len(lines) <= max_lines
        assert sum(size for _, size in lines) <= max_bytes or len(lines) == 1
    for lines in folders.values():
        assert len({name for name, _ in lines}) <= 1 + 2 * len(lines) / max_lines + 2 * sum(
            size for _, size in lines) / max_bytes


def test_small_files_lie_in_few_folders(spark, tmp_path):
    """The commit moves whole folders, so their number must not grow with that of the files."""
    lines = spark.range(4000).selectExpr("'f' AS folder", "if(id % 9 = 0, '', repeat('é', int(id % 97))) AS value")
    sinks.write_rolled_text(lines, f"{tmp_path}/rolled", ["folder"], 1024, 10)
    read = sinks.read_rolled_text(spark, f"{tmp_path}/rolled", ["folder"]).collect()
    check_rolled([(row.folder, row.file, row.value) for row in read])
    assert sorted(row.value for row in read) == sorted(row.value for row in lines.collect())
    assert all((tmp_path / "rolled" / row.file.replace("f/", "folder=f/part=", 1)).is_file() for row in read)

    sinks.write_text_lines(lines, f"{tmp_path}/counted", F.col("value"), max_records_per_file=10)
    counts = [row.n_records for row in sinks.files_with_counts(spark, f"{tmp_path}/counted").collect()]
    assert sum(counts) == 4000 and max(counts) == 10
    for kind in ("rolled", "counted"):
        files = [path for path in (tmp_path / kind).rglob("part-*")]
        assert len(files) >= 400 and len({path.parent for path in files}) <= 8


def test_a_large_folder_rolls_in_parts(spark):
    lines = spark.range(3000).selectExpr("'f' AS folder", "repeat('é', int(id % 97 * (id % 7))) AS value")
    rolled = sinks.rolled_files(lines, ["folder"], 1024, 10, lines_per_part=400)
    check_rolled([(row.folder, row.file, row.value) for row in rolled.collect()])


def test_host_folders_keep_empty_and_missing_hosts_apart(spark, tmp_path):
    rows = [({"host": host} if host is not None else {"other": "x"}, b"body") for host in ("", None, "a/b=c", "=")]
    spark.createDataFrame([("a", None, *row) for row in rows],
                          "agent string, received_at timestamp, headers map<string,string>, body binary") \
        .write.parquet(f"{tmp_path}/agent_events.parquet")
    found = events.header_path_sink(spark, str(tmp_path)).collect()
    assert {row.host for row in found} == {"", None, "a/b=c", "="}
