"""Jobs over message-topic records (``topic_records``) and the producer's
delivery log (``delivery_receipts``).

The tables hold landed topic records in the topic row shape; the same
functions run on a live subscription from :func:`eventide.sources.topics.subscribe`,
and results that are records to produce go to :func:`eventide.sources.topics.publish`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_measure
from eventide.functions.text import text_before
from eventide.operators import windows
from eventide.session import run_folder
from eventide.sources import topics
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import run_available

LOG_TOPICS = ["app-log", "app-log-stamped"]


def records(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Records of the named topics."""
    return read_table(spark, data_dir, "topic_records").where(F.col("topic").isin(*names))


def consume_topics(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Consume the two log topics from the earliest offset, decoding keys and values.

    Runs as a stream whose checkpoint tracks consumed input; a later call with the
    same ``state`` folder adds the records that landed since.
    """
    out = state or run_folder(spark, "consume_topics")
    stream = stream_table(spark, data_dir, "topic_records").where(F.col("topic").isin(*LOG_TOPICS))
    rows = topics.decoded(stream).select("topic", "partition", "offset", "key", "value", "timestamp")
    run_available(rows.writeStream.format("parquet"), f"{out}/_checkpoint", path=f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records to produce: every non-empty ``app-log`` value, to ``app-log-relay``, without key."""
    src = records(spark, data_dir, "app-log")
    return src.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *topics.produced("app-log-relay", F.col("value")))


def stamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``app-log`` records with each value prefixed by its epoch-millisecond timestamp."""
    src = topics.decoded(records(spark, data_dir, "app-log"))
    return topics.stamp_values(src).select("topic", "partition", "offset", "key", "value")


def apply_chain(df: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply record transforms in the declared order."""
    for step in steps:
        df = df.transform(step)
    return df


def interceptor_chain_produce(spark: SparkSession, data_dir: str,
                              steps: list[Callable[[DataFrame], DataFrame]] | None = None,
                              target: str = "app-log-stamped") -> DataFrame:
    """Records to produce after a declared chain of transforms.

    The default chain decodes records and stamps each value with its record
    time, as a producer's hooks would before publishing ``app-log`` records
    to ``target``.
    """
    chain = steps or [topics.decoded, topics.stamp_values,
                      lambda d: d.withColumn("value", F.col("value").cast("binary"))]
    out = apply_chain(records(spark, data_dir, "app-log"), chain)
    return out.select("offset", *topics.produced(target, F.col("value"),
                                                   F.col("key"), F.col("partition")))


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged and failed sends in the delivery log."""
    return topics.delivery_counts(read_table(spark, data_dir, "delivery_receipts"))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where records landed: offset range and count per topic partition."""
    return topics.offset_audit(read_table(spark, data_dir, "topic_records"))


def constant_partition(_: DataFrame) -> Column:
    """The partition rule: every record to partition 2."""
    return F.lit(2)


def constant_partition_produce(spark: SparkSession, data_dir: str,
                               rule: Callable[[DataFrame], Column] = constant_partition) -> DataFrame:
    """``app-log`` records to produce to ``relay-out``, partition chosen by ``rule``."""
    src = records(spark, data_dir, "app-log")
    return src.select(*topics.produced("relay-out", F.col("value"), F.col("key"), rule(src)))


def publish_measures_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-empty sensor line as a record to ``sensor-raw`` keyed by sensor id."""
    lines = read_table(spark, data_dir, "measure_lines").select("seq", "value").distinct()
    return lines.where(F.length("value") > 0).select(
        F.lit("sensor-raw").alias("topic"), text_before("value", ",").alias("key"), "value")


def sensor_topic_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 3 s windows of record time, from the ``sensor-raw`` topic."""
    src = topics.decoded(records(spark, data_dir, "sensor-raw")).where(F.col("value").isNotNull())
    parsed = parse_measure(src.select("timestamp", "value")).where("valid")
    return (windows.window_agg(parsed, ["key"], "timestamp", "3 seconds",
                               F.count(F.lit(1)).alias("n"), F.max("reading").alias("max_reading"))
            .select(F.col("key").alias("sensor"), "window_start", "n", "max_reading"))
