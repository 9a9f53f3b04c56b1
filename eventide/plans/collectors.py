"""Jobs over syslog lines (``syslog_lines``) and posted envelopes (``envelope_posts``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import routing
from eventide.session import run_folder
from eventide.sources.envelopes import envelope_events, quarantined_posts
from eventide.sources.syslog import parse_syslog
from eventide.sources.tables import read_table


def syslog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received syslog line with facility and severity split from its prefix."""
    parsed = parse_syslog(read_table(spark, data_dir, "syslog_lines"))
    return parsed.select("recv_ts", "sender", "facility", "severity", "body", "valid")


def syslog_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per severity in 10-minute buckets; invalid lines counted under a null severity."""
    parsed = parse_syslog(read_table(spark, data_dir, "syslog_lines"))
    bucket = F.window("recv_ts", "10 minutes").start
    return (parsed.groupBy(bucket.alias("bucket_start"), F.col("severity"))
            .agg(F.count(F.lit(1)).alias("n")))


def syslog_enrich_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as an event with headers timestamp, hostname and hn, overwriting earlier values."""
    src = read_table(spark, data_dir, "syslog_lines")
    empty = F.create_map().cast("map<string,string>")
    headers = routing.set_headers(empty, {
        "timestamp": F.floor(F.unix_micros("recv_ts") / 1000),
        "hostname": F.col("sender"),
        "hn": F.lit("collector-01"),
    })
    ev = src.select("recv_ts", headers.alias("headers"), F.col("line").alias("body"))
    return ev.select("recv_ts", *[routing.header("headers", k).alias(k)
                                  for k in ("timestamp", "hostname", "hn")], "body")


def ingest_envelopes(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One row per event in each posted JSON array; posts that are not arrays are quarantined.

    The quarantine (post id, time, content type and payload) is written
    to ``quarantine`` (a fresh folder by default); the job returns the events.
    """
    posts = read_table(spark, data_dir, "envelope_posts")
    quarantined_posts(posts).write.mode("overwrite").parquet(
        quarantine or run_folder(spark, "envelope_quarantine"))
    return envelope_events(posts, ["post_id"]).select("post_id", "idx", "headers", "body")


STATE_CHANNELS = {"USER": "c1", "ORDER": "c2"}


def envelope_state_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted events delivered to channels by their ``state`` header (default c1)."""
    out = run_folder(spark, "envelope_state_routing")
    ev = envelope_events(read_table(spark, data_dir, "envelope_posts"), ["post_id"])
    state = routing.header("headers", "state")
    routed = ev.select("post_id", "idx", state.alias("state"),
                       routing.route_multiplex(state, STATE_CHANNELS, "c1").alias("channel"), "body")
    routing.deliver_by_route(routed, out, route="channel")
    return spark.read.parquet(out).select("post_id", "idx", "state", "channel", "body")


def host_traffic_by_hour(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Events per host and UTC hour from agents, posted envelopes and syslog, side by side.

    Events without a host form a group of their own.  Posts that are not JSON
    arrays are written to ``quarantine`` (a fresh folder by default).
    """
    posts = read_table(spark, data_dir, "envelope_posts")
    quarantined_posts(posts).write.mode("overwrite").parquet(
        quarantine or run_folder(spark, "host_traffic_quarantine"))
    host = routing.header("headers", "host").alias("host")
    feeds = {
        "agent": read_table(spark, data_dir, "agent_events").select(host, F.col("received_at").alias("ts")),
        "http": envelope_events(posts, ["received_at"]).select(host, F.col("received_at").alias("ts")),
        "syslog": read_table(spark, data_dir, "syslog_lines").select(
            F.col("sender").alias("host"), F.col("recv_ts").alias("ts")),
    }
    events = reduce(DataFrame.unionByName, [feed.withColumn("feed", F.lit(name)) for name, feed in feeds.items()])
    return events.groupBy("host", F.date_trunc("hour", "ts").alias("hour")) \
        .agg(*[F.count_if(F.col("feed") == name).alias(name) for name in feeds])
