"""Topic records: decoding, stamping, produced records and audits on hand-built records."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.sources import topics

SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp, timestampType int")
T = dt.datetime(2024, 3, 6, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


def records(spark):
    # Invalid UTF-8 bytes below are made up for the test.
    rows = [(b"k1", b"hello", "app-log", 0, 5, T, 0),
            (None, b"", "app-log", 0, 9, T, 0),
            (None, None, "app-log", 1, 3, T, 0),
            (b"\xff", b"caf\xc3", "app-log", 1, 4, T, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_and_stamp(spark):
    got = topics.stamp_values(topics.decoded(records(spark))).orderBy("partition", "offset").collect()
    ms = int(T.timestamp() * 1000)
    assert [r.value for r in got] == [f"{ms},hello", f"{ms},", None, f"{ms},caf�"]
    assert [r.key for r in got] == ["k1", None, None, "�"]


def test_produced_records_and_audit(spark):
    src = records(spark)
    out = src.select(*topics.produced("relay-out", F.col("value"), F.col("key"), F.lit(2)))
    assert out.columns == ["topic", "partition", "key", "value"]
    assert dict(out.dtypes) == {"topic": "string", "partition": "int", "key": "binary", "value": "binary"}
    audit = {(r.partition, r.lo, r.hi, r.n) for r in topics.offset_audit(src).collect()}
    assert audit == {(0, 5, 9, 2), (1, 3, 4, 2)}


def test_delivery_counts(spark):
    receipts = spark.createDataFrame([(1, 5), (2, None), (3, None)], "send_id bigint, offset bigint")
    row = topics.delivery_counts(receipts).first()
    assert (row.success, row.fail) == (1, 2)


def test_chain_stamps_then_produces(spark, small_dir):
    from eventide.plans import topics as jobs

    source = {r.offset: r for r in spark.read.parquet(f"{small_dir}/topic_records.parquet")
              .where("topic = 'app-log' AND partition = 0").collect()}
    sent = jobs.interceptor_chain_produce(spark, small_dir).where("partition = 0").collect()
    assert len(sent) == len(source) and {r.topic for r in sent} == {"app-log-stamped"}
    for r in sent:
        record = source[r.offset]
        ms = int(record.timestamp.timestamp() * 1000)
        text = None if record.value is None else f"{ms}," + bytes(record.value).decode("utf-8", "replace")
        assert (None if r.value is None else bytes(r.value).decode()) == text
