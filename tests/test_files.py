"""Readers for landed files, typed records and per-task setup, on files the tests write."""

import os

from pyspark.sql import functions as F

from eventide.functions.records import typed_records
from eventide.operators.aggregate import map_with_setup
from eventide.session import run_folder
from eventide.sources import files
from eventide.streaming.runner import run_available


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_scan_text_and_json(spark):
    root = local(run_folder(spark, "test_files"))
    write_lines(f"{root}/t", "a.log", ["one", "", "two"])
    got = files.scan_text_lines(spark, f"{root}/t").collect()
    assert [r.value for r in got] == ["one", "", "two"]
    assert all(r.file_name.endswith("/a.log") for r in got)
    write_lines(f"{root}/j", "u.json", ['{"username": "a", "age": 20}', '{"username": "b"', '{"age": 30}'])
    users = files.scan_json(spark, f"{root}/j", "username string, age bigint").collect()
    assert [(r.username, r.age, r._corrupt_record is None) for r in users] == [
        ("a", 20, True), (None, None, False), (None, 30, True)]


def test_spool_dir_skips_unfinished_and_reads_once(spark):
    root = local(run_folder(spark, "test_spool"))
    write_lines(f"{root}/in", "a.log", ["x", "y"])
    write_lines(f"{root}/in", "b.log.tmp", ["partial"])
    for _ in range(2):
        stream = files.stream_spool_dir(spark, f"{root}/in")
        run_available(stream.writeStream.format("parquet"), f"{root}/ckpt", path=f"{root}/out")
    write_lines(f"{root}/in", "c.log", ["z"])
    stream = files.stream_spool_dir(spark, f"{root}/in")
    run_available(stream.writeStream.format("parquet"), f"{root}/ckpt", path=f"{root}/out")
    got = sorted((r.base_name, r.body) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("a.log", "x"), ("a.log", "y"), ("c.log", "z")]


def test_file_groups_add_headers(spark):
    root = local(run_folder(spark, "test_groups"))
    write_lines(f"{root}/g1", "app.log", ["early line"])
    write_lines(f"{root}/g1", "app.txt", ["ignored"])
    write_lines(f"{root}/g2", "web.log", ["late line"])
    stream = files.stream_file_groups(spark, {
        "f1": (f"{root}/g1", "\\.log$", {"period": "early"}),
        "f2": (f"{root}/g2", "\\.log$", {"period": "late"}),
    })
    run_available(stream.writeStream.format("parquet"), f"{root}/ckpt", path=f"{root}/out")
    got = sorted((r.grp, r.headers["period"], r.headers["file"].endswith(".log"), r.body)
                 for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("f1", "early", True, "early line"), ("f2", "late", True, "late line")]


def test_typed_records(spark):
    df = spark.createDataFrame([("zhangsan", "20"), ("lisi", "30")], ["_1", "_2"])
    got = typed_records(df, "username string, age int")
    assert got.schema.simpleString() == "struct<username:string,age:int>"
    assert [r.age + 1 for r in got.collect()] == [21, 31]


def test_map_with_setup_runs_once_per_task(spark):
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("reading"))

    def setup():
        return {"lo": 16.2, "hi": 37.2}

    def label(bounds, batch):
        inside = (batch["reading"] > bounds["lo"]) & (batch["reading"] < bounds["hi"])
        return batch.assign(label=inside.map({True: "normal", False: "abnormal"}))

    got = map_with_setup(df, setup, label, "reading long, label string")
    counts = {r.label: r["count"] for r in got.groupBy("label").count().collect()}
    assert counts == {"normal": 21, "abnormal": 79}


def test_numbered_lines(spark):
    root = local(run_folder(spark, "test_numbered"))
    write_lines(f"{root}/d", "codes.csv", ["code,label", "1,男", "", " 12 , x"])
    got = [(r.line_no, r.value) for r in files.scan_numbered_lines(spark, f"{root}/d").orderBy("line_no").collect()]
    assert got == [(1, "code,label"), (2, "1,男"), (3, ""), (4, " 12 , x")]


def test_rolling_text_stream(spark):
    from eventide.operators.sinks import files_with_counts, rolling_text_stream

    root = local(run_folder(spark, "test_rolling_stream"))
    spark.range(0, 35).select(F.col("id").cast("string").alias("body")).coalesce(1) \
        .write.parquet(f"{root}/in")
    stream = spark.readStream.schema("body string").parquet(f"{root}/in")
    query = rolling_text_stream(stream, f"{root}/out", f"{root}/ckpt", F.col("body"),
                                max_records_per_file=10, interval=None)
    query.awaitTermination()
    counts = sorted(r.n_records for r in files_with_counts(spark, f"{root}/out").collect())
    assert counts == [5, 10, 10, 10]
