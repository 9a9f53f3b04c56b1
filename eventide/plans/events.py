"""Jobs over events received by collection agents (table ``agent_events``).

Events carry no id and may repeat, so nothing here removes duplicates: every
input row is delivered.  Bodies are bytes and are decoded as UTF-8 with
invalid sequences replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import one_line, utf8_text
from eventide.operators import routing, sinks
from eventide.session import run_folder
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import run_available

DIGIT_LEADING = "^[0-9].*$"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the body decoded: agent, received_at, headers, body."""
    return read_table(spark, data_dir, "agent_events").select(
        "agent", "received_at", "headers", utf8_text("body").alias("body"))


def tag_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set header ``type`` to ``Test`` when the body contains ``hello``, else ``TMP``."""
    ev = events(spark, data_dir)
    tagged = ev.withColumn("headers", routing.set_headers(
        "headers", {"type": routing.tag_by_content("body")}))
    return tagged.select("agent", "received_at", routing.header("headers", "host").alias("host"),
                         routing.header("headers", "type").alias("type"), "body")


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag by content, then deliver ``Test`` events to channel c1 and ``TMP`` to c2."""
    out = run_folder(spark, "route_by_type")
    ev = events(spark, data_dir)
    channel = routing.route_multiplex(routing.tag_by_content("body"), {"Test": "c1", "TMP": "c2"})
    routing.deliver_by_route(ev.select(channel.alias("channel"), "agent", "received_at", "body"),
                             out, route="channel")
    return spark.read.parquet(out).select("channel", "agent", "received_at", "body")


def regex_filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events whose body matches ``^[0-9].*$`` (Java regular-expression semantics)."""
    return events(spark, data_dir).where(F.col("body").rlike(DIGIT_LEADING)) \
        .select("agent", "received_at", "body")


def replicate_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every event to both k1 and k2 from one read of the input."""
    out = run_folder(spark, "replicate_fan_out")
    ev = events(spark, data_dir).select("agent", "received_at", "body")
    routing.deliver_by_route(routing.route_replicate(ev, ["k1", "k2"]), out)
    return spark.read.parquet(out).select("route", "agent", "received_at", "body")


def load_balanced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event to exactly one of k1 and k2 by a hash of the whole event."""
    ev = events(spark, data_dir)
    by = [F.col("agent"), F.col("received_at"), routing.sorted_entries("headers"), F.col("body")]
    return routing.route_balanced(ev, ["k1", "k2"], by).select("route", "agent", "received_at", "body")


# Folder levels of a time bucket: column name and date pattern.
BUCKET_LEVELS = {"day": "yy-MM-dd", "hm": "HHmm", "ss": "ss"}


def time_buckets(ts: str, seconds: int = 600, levels: dict[str, str] = BUCKET_LEVELS) -> list:
    """One column per folder level, in order, of ``ts`` rounded down to ``seconds``."""
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / seconds) * seconds)
    return [F.date_format(bucket, pattern).alias(name) for name, pattern in levels.items()]


def time_bucket_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bodies as text under folders of the arrival time rounded down to 10 minutes."""
    out = run_folder(spark, "time_bucket_sink")
    ev = events(spark, data_dir).select("body", *time_buckets("received_at"))
    sinks.write_text_lines(ev, out, F.col("body"), partition_by=["day", "hm", "ss"])
    return sinks.read_text_partitions(spark, out, ["day", "hm", "ss"]) \
        .select("day", "hm", "ss", F.col("value").alias("body"))


def header_path_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bodies to one output per ``host`` header value; read them back."""
    out = run_folder(spark, "header_path_sink")
    # Spark reads a folder without a name back as null, so each name starts with a mark.
    folder = F.concat(F.lit("="), routing.header("headers", "host"))
    sinks.write_text_lines(events(spark, data_dir).select("body", folder.alias("host")), out, F.col("body"),
                           partition_by=["host"])
    return sinks.read_text_partitions(spark, out, ["host"]).select(
        F.substring("host", 2, 1 << 30).alias("host"), F.col("value").alias("body"))


def rolling_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bodies to text files of at most 10 lines; list the files with their line counts."""
    out = run_folder(spark, "rolling_file_sink")
    sinks.write_text_lines(events(spark, data_dir), out, F.col("body"), max_records_per_file=10)
    return sinks.files_with_counts(spark, out)


# Folder levels of an archive by minute.
MINUTE_LEVELS = {"year": "yyyy", "month": "MM", "day": "dd", "minute": "HHmm"}


def size_rolled_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bodies as text in a folder per minute, in files of at most 1,024 bytes and 10 lines."""
    out = run_folder(spark, "size_rolled_archive")
    lines = events(spark, data_dir).select(one_line(F.col("body")).alias("value"),
                                           *time_buckets("received_at", 60, MINUTE_LEVELS))
    sinks.write_rolled_text(lines, out, list(MINUTE_LEVELS), max_bytes=1024, max_lines=10)
    return sinks.read_rolled_text(spark, out, list(MINUTE_LEVELS)).select(
        F.concat(F.concat_ws("/", "year", "month", "day"), F.lit("/"), "minute").alias("folder"),
        F.col("file").alias("file_name"), F.col("value").alias("body"))


def decorated_text_sink(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream events to text lines ``START--body--END`` through the exactly-once file sink.

    A later call with the same ``state`` folder adds the events that landed since.
    """
    out = state or run_folder(spark, "decorated_text_sink")
    stream = stream_table(spark, data_dir, "agent_events")
    lines = stream.select(sinks.decorate(one_line(utf8_text("body"))).alias("value"))
    run_available(lines.writeStream.format("text").outputMode("append"),
                  f"{out}/_checkpoint", path=f"{out}/lines")
    return spark.read.text(f"{out}/lines").select(F.col("value").alias("line"))


CATALOG_COLUMNS = ["agent", "received_at", "host", "type", "state", "body", "dt"]


def events_to_catalog_table(spark: SparkSession, data_dir: str, table: str | None = None,
                            state: str | None = None) -> DataFrame:
    """Append events to a day-partitioned warehouse table, each exactly once.

    A later call with the same ``table`` and ``state`` folder adds the events that landed since.
    """
    out = state or run_folder(spark, "events_to_catalog_table")
    table = table or f"collected_events_{uuid.uuid4().hex[:12]}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (
            agent STRING, received_at TIMESTAMP, host STRING, type STRING, state STRING,
            body STRING, dt DATE)
        USING parquet PARTITIONED BY (dt) LOCATION '{out}/table'""")
    stream = stream_table(spark, data_dir, "agent_events")
    rows = stream.select(
        "agent", "received_at",
        routing.header("headers", "host").alias("host"),
        routing.header("headers", "type").alias("type"),
        routing.header("headers", "state").alias("state"),
        utf8_text("body").alias("body"),
        F.to_date(F.col("received_at")).alias("dt"))
    run_available(rows.select(*CATALOG_COLUMNS).writeStream.outputMode("append"),
                  f"{out}/_checkpoint", table=table)
    return spark.table(table).select("dt", "agent", "received_at", "host", "type", "state", "body")


def failover_delivery(spark: SparkSession, data_dir: str,
                      fail_targets: tuple[str, ...] = (), state: str | None = None) -> DataFrame:
    """Deliver each micro-batch to k2 (priority 10), falling back to k1 (priority 5).

    ``fail_targets`` names targets whose writes fail, to exercise the fallback.
    Each target keeps one folder per batch id, and a record per batch names the
    target that holds it, so a retried batch counts once even if its first attempt
    reached another target.  A later call with the same ``state`` folder delivers what landed since.
    """
    out = state or run_folder(spark, "failover_delivery")

    def target(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            if name in fail_targets:
                raise OSError(f"target {name} is unavailable")
            batch.write.mode("overwrite").parquet(f"{out}/delivered/target={name}/batch_id={batch_id}")
        return write

    def record(batch_id: int, name: str) -> None:
        holder = spark.range(1).select(F.lit(name).alias("target"))
        holder.write.mode("overwrite").parquet(f"{out}/holders/batch_id={batch_id}")

    stream = stream_table(spark, data_dir, "agent_events").select(
        "agent", "received_at", utf8_text("body").alias("body"))
    writer = stream.writeStream.foreachBatch(
        sinks.failover_writer([("k2", 10, target("k2")), ("k1", 5, target("k1"))], record))
    run_available(writer, f"{out}/_checkpoint")
    delivered = spark.read.schema(
        "agent string, received_at timestamp, body string, target string, batch_id bigint")
    holders = spark.read.schema("target string, batch_id bigint").parquet(f"{out}/holders")
    return delivered.parquet(f"{out}/delivered").join(holders, ["target", "batch_id"]) \
        .select("target", "agent", "received_at", "body")


def events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records forwarding every event body unchanged to topic ``first`` with no key.

    Publish the result with :func:`eventide.sources.topics.publish`.
    """
    return read_table(spark, data_dir, "agent_events").select(
        F.lit("first").alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.col("body").alias("value"))
