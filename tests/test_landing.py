"""Streams over tables that grow by files, unfinished files, retried deliveries and strict JSON.

Payloads and lines written out here are made up for the tests.
"""

import os
from collections import Counter

import pytest

from brute import envelope_events as brute_events
from eventide.functions.records import parse_user_json
from eventide.operators import sinks, windows
from eventide.plans import collectors, events, lines, sensors, shoppers, streams, topics
from eventide.session import run_folder, shared_root
from eventide.sources import envelopes, files
from eventide.streaming.runner import run_available

GROWING = {
    "line_stream": [streams.cumulative_word_count, streams.per_batch_line_archive, streams.resumable_line_pairs,
                    lines.running_sum_per_line, lines.running_char_count],
    "measure_lines": [sensors.compare_previous, sensors.emit_on_rise, sensors.first_per_key,
                      sensors.count_window_tumbling, sensors.count_window_sliding],
    "action_log": [streams.streaming_category_counts, streams.spool_dir_ingest, streams.tail_resume_lines,
                   shoppers.user_activity_totals],
    "agent_events": [events.decorated_text_sink, events.failover_delivery],
    "topic_records": [topics.consume_topics],
}


def local(path):
    return path.removeprefix("file:")


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("table, job", [(t, job) for t, jobs in GROWING.items() for job in jobs],
                         ids=lambda x: getattr(x, "__name__", x))
def test_second_call_takes_in_what_landed_since(spark, small_dir, tmp_path, table, job):
    order = {"action_log": ["byte_pos"], "topic_records": ["offset"], "line_stream": ["seq"],
             "measure_lines": ["seq"]}.get(table, [])
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    parts = rows.repartitionByRange(3, *order) if order else rows.repartition(3)
    parts.write.parquet(str(tmp_path / "all"))
    found = sorted((tmp_path / "all").glob("part-*"))
    assert len(found) == 3
    landed, state = tmp_path / f"{table}.parquet", str(tmp_path / "state")
    landed.mkdir()
    for file in found[:2]:
        os.link(file, landed / file.name)
    first = job(spark, str(tmp_path), state=state).count()
    os.link(found[2], landed / found[2].name)
    assert bag(job(spark, str(tmp_path), state=state)) == bag(job(spark, small_dir))
    assert first > 0


def test_unfinished_file_stays_until_renamed(spark):
    root = local(run_folder(spark, "test_unfinished"))
    os.makedirs(f"{root}/in")
    for name in ("a.log", "b.log.tmp", "p"):
        with open(f"{root}/in/{name}", "w") as f:
            f.write(f"from {name}\n")

    def drain():
        stream = files.stream_spool_dir(spark, f"{root}/in", archive_dir=f"{root}/done")
        run_available(stream.writeStream.format("parquet"), f"{root}/_checkpoint", path=f"{root}/out")
        return sorted(r.body for r in spark.read.parquet(f"{root}/out").collect())

    assert drain() == ["from a.log", "from p"]
    assert os.path.exists(f"{root}/in/b.log.tmp")
    os.rename(f"{root}/in/b.log.tmp", f"{root}/in/b.log")
    assert drain() == ["from a.log", "from b.log.tmp", "from p"]


def test_retried_batch_counts_once_in_whichever_target_took_it(spark):
    stored, holder, down = {}, {}, {"k2"}

    def target(name):
        def write(batch, batch_id):
            if name in down:
                raise OSError(name)
            stored[name, batch_id] = batch.count()
        return write

    write = sinks.failover_writer([("k1", 5, target("k1")), ("k2", 10, target("k2"))], holder.__setitem__)
    write(spark.range(5), 0)
    down.clear()
    write(spark.range(5), 0)
    assert stored == {("k1", 0): 5, ("k2", 0): 5} and holder == {0: "k2"}


def test_envelopes_are_exactly_one_array(spark):
    posts = [(0, '[{"headers": {"a": "1", "n": 2}, "body": "x"}, 5, {"body": 7}]'), (1, '[{"body":"a"}] garbage'),
             (2, '[{"body":"a"}][{"body":"b"}]'), (3, '[{"body":"a","body":"b"}]'), (4, '{"body":"a"}'),
             (5, " [] "), (6, ""), (7, '[{"body":"a"}],[1]'), (8, "[1]]"), (9, '[{"headers": null}]')]
    table = spark.createDataFrame(posts, "post_id int, payload string")
    found = Counter((r.post_id, r.idx, tuple(sorted(r.headers.items())), r.body)
                    for r in envelopes.envelope_events(table, ["post_id"]).collect())
    assert found == brute_events(posts)
    assert {r.post_id for r in envelopes.quarantined_posts(table).collect()} == {1, 2, 4, 6, 7, 8}


def test_host_traffic_counts_each_intake(spark, small_dir):
    def read(name, *columns):
        return spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()

    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)

    want = Counter((dict(r.headers).get("host"), hour(r.received_at), 0)
                   for r in read("agent_events", "headers", "received_at"))
    for r in read("envelope_posts", "received_at", "payload"):
        for (_, _, headers, _), n in brute_events([(0, r.payload)]).items():
            want[dict(headers).get("host"), hour(r.received_at), 1] += n
    want.update((r.sender, hour(r.recv_ts), 2) for r in read("syslog_lines", "sender", "recv_ts"))
    got = Counter()
    for r in collectors.host_traffic_by_hour(spark, small_dir).collect():
        got.update({(r.host, r.hour, i): n for i, n in enumerate((r.agent, r.http, r.syslog)) if n})
    assert got == want


def test_user_lines_are_exactly_one_object(spark):
    lines = ['{"username":"u","age":1}', '{"username":"u"} {"username":"v"}', '{"age":1,"age":2}', '{"age":1} x', "[1]"]
    rows = parse_user_json(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [r.valid for r in rows] == [True, False, True, False, False] and rows[2].age == 2


def test_null_keys_form_one_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), (None, 4)], "key string, seq int")
    sizes = windows.process_groups(rows, ["key"], ["seq"], lambda g: g.head(1).assign(seq=len(g)),
                                   "key string, seq int").collect()
    assert {(r.key, r.seq) for r in sizes} == {(None, 3), ("a", 1)} and len(sizes) == 2


def test_group_functions_return_rows_or_frames(spark):
    """One row as a dict, any number as a frame, also mixed."""
    rows = spark.range(30).selectExpr("id % 3 AS key", "id AS seq")

    def first(group):
        row = {"key": group["key"].iat[0], "seq": group["seq"].iat[0]}
        return row if row["key"] < kinds else group.head(2)

    for kinds, want in ((3, [0, 1, 2]), (1, [0, 1, 2, 4, 5])):
        found = windows.process_groups(rows, ["key"], ["seq"], first, "key bigint, seq bigint").collect()
        assert sorted(row.seq for row in found) == want


def test_missing_shared_folder_is_a_clear_error():
    class Session:
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session)
