"""Streaming jobs give the batch answer whatever the micro-batch split, and resume
from their checkpoint after a stop without loss or repeats."""

from collections import Counter

from eventide.operators.sinks import read_keyed, write_keyed_batch
from eventide.plans import streams
from eventide.session import run_folder
from eventide.streaming import jobs
from eventide.streaming.runner import run_available

LINES = "seq bigint, arrived_at timestamp, source string, value string"


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def sample_lines(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 6, 10, tzinfo=dt.timezone.utc)
    texts = ["a b", "a  b ", "", "   ", "hello world", "a b", "x\ty", "Hello hello"]
    return [(i, t0 + dt.timedelta(seconds=i), "src", texts[i % len(texts)]) for i in range(40)]


def keyed_writer(path):
    def write(batch, batch_id):
        write_keyed_batch(batch, path, batch_id)
    return write


def test_word_totals_any_batch_split_and_restart(spark):
    run = run_folder(spark, "test_word_totals")
    rows = sample_lines(spark)
    # Redelivered lines (same seq, identical row) across landings.
    batches = [rows[:15] + rows[3:5], rows[15:30] + rows[10:12], rows[30:]]
    for part in batches:
        land(spark, f"{run}/landing", part, LINES)
        stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", "1").parquet(f"{run}/landing")
        run_available(streams.word_totals(stream).writeStream.outputMode("update")
                      .foreachBatch(keyed_writer(f"{run}/totals")), f"{run}/ckpt")
    got = {r.word: r.n for r in read_keyed(spark, f"{run}/totals", ["word"], []).collect()}
    batch = spark.createDataFrame(rows, LINES)
    want = {r.word: r.n for r in streams.word_totals(batch).collect()}
    assert got == want


def test_line_pairs_resume_without_loss(spark):
    run = run_folder(spark, "test_pairs")
    rows = sample_lines(spark)
    for part in (rows[:20], rows[18:]):
        land(spark, f"{run}/landing", part, LINES)
        stream = spark.readStream.schema(LINES).parquet(f"{run}/landing")
        run_available(jobs.line_pairs(stream).writeStream.format("parquet"), f"{run}/ckpt",
                      path=f"{run}/out")
    got = Counter((r.seq, r.value, r.one) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == Counter((s, v, 1) for s, _, _, v in rows)


def test_window_maxima_emit_closed_windows_only(spark):
    import datetime as dt
    run = run_folder(spark, "test_maxima")
    t0 = dt.datetime(2024, 3, 6, 10, tzinfo=dt.timezone.utc)
    schema = jobs.MEASURE_SCHEMA

    def row(seq, sec, text):
        t = t0 + dt.timedelta(seconds=sec)
        return (seq, t, t, text)

    # Spark drops a late row once the watermark from the previous micro-batch
    # has passed it, so the late reading lands two batches after the jump.
    landings = [[row(1, 0, "s,5,a"), row(2, 1, "s,9,b"), row(3, 2, "s,9,c")],
                [row(4, 30, "s,1,d")],
                [row(7, 31, "s,0,f")],
                [row(5, 1, "s,99,late")],
                [row(6, 60, "s,2,e")]]
    for part in landings:
        land(spark, f"{run}/landing", part, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{run}/landing")
    run_available(jobs.window_maxima(stream, delay="5 seconds").writeStream.format("parquet")
                  .outputMode("append"), f"{run}/ckpt", path=f"{run}/out")
    got = sorted((r.seq, r.payload) for r in spark.read.parquet(f"{run}/out").collect())
    assert (2, "b") in got
    assert all(payload != "late" for _, payload in got)
    assert (6, "e") not in got  # its window is still open


def test_early_fire_panes_on_a_stream(spark):
    import datetime as dt

    from eventide.streaming.early_fire import early_fire_panes

    run = run_folder(spark, "test_early_fire")
    t0 = dt.datetime(2024, 3, 6, 10, tzinfo=dt.timezone.utc)
    schema = "key string, seq bigint, ts timestamp"

    def at(seq, ms):
        return ("s", seq, t0 + dt.timedelta(milliseconds=ms))

    landings = [[at(1, 0), at(2, 100), at(3, 200), at(4, 300)],
                [at(5, 1000), at(6, 2000), at(8, 2500)],
                [at(7, 40000)],                      # moves the watermark past the first window
                [at(9, 41000)]]
    for part in landings:
        land(spark, f"{run}/in", part, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{run}/in")
    run_available(early_fire_panes(stream, "key", "ts", "seq", delay="5 seconds")
                  .writeStream.format("parquet").outputMode("append"), f"{run}/ckpt", path=f"{run}/out")
    got = sorted((r.pane, r.n, r.first_seq, r.last_seq, r.at_close)
                 for r in spark.read.parquet(f"{run}/out").collect())
    assert (0, 3, 1, 3, False) in got
    assert (1, 3, 4, 6, False) in got
    assert (2, 1, 8, 8, True) in got


def test_category_totals_count_a_reshipped_line_once(spark):
    from eventide.plans import streams

    run = run_folder(spark, "test_category_stream")
    schema = "file_name string, byte_pos bigint, value string"
    base = "2024-03-04_1_s_2_2024-03-04 00:00:0{}_null_{}_9_{}_null_{}_null_7"
    lines = [("/a.log", 0, base.format(1, 5, "null", "null")),
             ("/a.log", 60, base.format(2, -1, "5,6", "null")),
             ("/a.log", 120, base.format(3, -1, "null", "6")),
             ("/b.log", 0, base.format(4, 6, "null", "null")),
             ("/b.log", 60, "truncated_line")]
    landings = [lines[:2], lines[1:3] + [lines[0]], lines[3:]]     # copies in later batches
    for part in landings:
        land(spark, f"{run}/in", part, schema)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{run}/in")
        run_available(streams.category_totals(stream).writeStream.outputMode("update")
                      .foreachBatch(keyed_writer(f"{run}/counts")), f"{run}/ckpt")
    got = sorted(tuple(r) for r in read_keyed(spark, f"{run}/counts", ["category"], [])
                 .select("category", "clicks", "orders", "pays").collect())
    assert got == [(5, 1, 1, 0), (6, 1, 1, 1)]
