"""Jobs over sensor readings (table ``measure_lines``, lines ``key,reading,payload``).

Readings are typed by position; invalid lines are skipped (or, for
:func:`parse_measure_lines`, kept in a reject table).  A redelivered line has
the same ``seq`` and is an identical row, so a key-only ``distinct`` over the
typed columns removes copies with a hash aggregate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_measure
from eventide.operators import ordered, windows
from eventide.operators.aggregate import range_counts, range_label
from eventide.operators.late import mark_late
from eventide.operators.user_aggregate import TIME_WEIGHTED_MEAN, register_aggregate
from eventide.session import run_folder, ship_package
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.carried import run_keyed
from eventide.streaming.runner import dedupe_stream, land_stream

READING = ["seq", "event_ts", "arrived_at", "key", "value", "payload"]
BEST = ["seq", "value", "payload"]
WINDOWED = ["key", "event_ts", "value", "payload"]
# A sensor's readings are put in order ten minutes at a time, so a busy one is spread over tasks.
INCIDENT_SEGMENT_US = 600_000_000


def typed_measures(lines: DataFrame) -> DataFrame:
    """All lines typed, with ``valid`` and ``reason`` (``short`` / ``bad_value``)."""
    parsed = parse_measure(lines.select("seq", "event_ts", "arrived_at", "value"))
    return parsed.select("seq", "event_ts", "arrived_at", F.col("value").alias("line"),
                         "key", F.col("reading").alias("value"), "payload", "valid", "reason")


def valid_measures(spark: SparkSession, data_dir: str, *cols: str, unique: bool = True) -> DataFrame:
    """Valid readings with ``seq`` and ``cols`` (default: all).

    With ``unique`` a redelivered reading counts once.  ``seq`` identifies a
    reading, so removing copies needs only the columns the job uses: the
    de-duplicating shuffle carries nothing else.  Jobs whose result a copy
    cannot change (maxima, first rows), or that remove copies within their
    own shuffle, pass ``unique=False``.
    """
    typed = typed_measures(read_table(spark, data_dir, "measure_lines"))
    keep = ["seq"] + [c for c in (cols or READING) if c != "seq"]
    rows = typed.where("valid").select(*keep)
    return rows.distinct() if unique else rows


def parse_measure_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings; rejected lines are written with their reason.

    One pass writes both, partitioned by status; the job returns the typed
    readings read back.  Rejects hold ``seq``, the line text and ``reason``;
    read them with :func:`measure_rejects` from ``out`` (a fresh folder by
    default).
    """
    out = out or run_folder(spark, "parse_measure_lines")
    typed = typed_measures(read_table(spark, data_dir, "measure_lines")).distinct()
    (typed.withColumn("status", F.when(F.col("valid"), "valid").otherwise("reject"))
     .drop("valid").write.mode("overwrite").partitionBy("status").parquet(out))
    return spark.read.parquet(out).where(F.col("status") == "valid").select(*READING)


def measure_rejects(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).where(F.col("status") == "reject")
            .select("seq", F.col("line").alias("value"), "reason"))


def keyed_readings(spark: SparkSession, data_dir: str, job: str, result, state: str | None,
                   dedupe_delay: str | None, **carried_on) -> DataFrame:
    """``result`` over each sensor's readings in ``seq`` order, continued from the last call.

    ``state`` is the folder that calls share (a fresh one by default).  A
    redelivered reading counts once; ``dedupe_delay`` bounds how long its
    ``seq`` is remembered, by a watermark on the arrival time.
    """
    readings = typed_measures(stream_table(spark, data_dir, "measure_lines")).where("valid") \
        .select("seq", "event_ts", "arrived_at", "key", "value", "payload")
    unique = dedupe_stream(readings, ["seq"], "arrived_at", dedupe_delay)
    return run_keyed(unique, state or run_folder(spark, job), ["key"], "seq", result, **carried_on)


def with_rise(rows: DataFrame) -> DataFrame:
    """New readings with their sensor's previous one and whether they are higher."""
    return rows.where("fresh").select("key", "seq", "value", "payload", "previous",
                                      (F.col("value") > F.col("previous")).alias("rose"))


def compare_previous(spark: SparkSession, data_dir: str, state: str | None = None,
                     dedupe_delay: str | None = None) -> DataFrame:
    """Each reading with its sensor's previous reading and whether it rose."""
    return keyed_readings(spark, data_dir, "compare_previous", lambda rows: with_rise(rows).drop("payload"),
                          state, dedupe_delay, previous="value") \
        .select("key", "seq", "value", "previous", "rose")


def emit_on_rise(spark: SparkSession, data_dir: str, state: str | None = None,
                 dedupe_delay: str | None = None) -> DataFrame:
    """Only readings strictly higher than the sensor's previous reading."""
    return keyed_readings(spark, data_dir, "emit_on_rise", lambda rows: with_rise(rows).where("rose"),
                          state, dedupe_delay, previous="value") \
        .select("key", "seq", "value", "payload", "previous")


def first_per_key(spark: SparkSession, data_dir: str, state: str | None = None,
                  dedupe_delay: str | None = None) -> DataFrame:
    """Each sensor's first reading by seq, and nothing for its later ones."""
    return keyed_readings(spark, data_dir, "first_per_key", lambda rows: rows.where("fresh AND rn = 1"),
                          state, dedupe_delay) \
        .select("key", "seq", "value", "payload", "event_ts")


def count_window_tumbling(spark: SparkSession, data_dir: str, state: str | None = None,
                          dedupe_delay: str | None = None) -> DataFrame:
    """Largest reading of each full group of 3 consecutive readings per sensor."""
    return keyed_readings(spark, data_dir, "count_window_tumbling",
                          lambda rows: ordered.full_groups(rows, ["key"], "seq", "value", BEST, size=3),
                          state, dedupe_delay, columns=BEST, size=3) \
        .select("key", "grp", "seq", "value", "payload")


def count_window_sliding(spark: SparkSession, data_dir: str, state: str | None = None,
                         dedupe_delay: str | None = None) -> DataFrame:
    """On every 2nd reading per sensor, the largest of the last 3."""
    return keyed_readings(spark, data_dir, "count_window_sliding",
                          lambda rows: ordered.sliding_groups(rows, ["key"], "seq", "value", BEST, size=3, slide=2),
                          state, dedupe_delay, columns=BEST, size=3) \
        .select("key", "rn", "seq", "value", "payload")


def range_classify(spark: SparkSession, data_dir: str,
                   observation: Observation | None = None) -> DataFrame:
    """Label each reading normal or abnormal; counters are gathered in the same pass.

    The counters land in ``observation`` (a :class:`pyspark.sql.Observation`) when the
    returned DataFrame is first evaluated, or without one under the name
    ``reading_ranges`` in the metrics that query listeners get.
    """
    m = valid_measures(spark, data_dir, "key", "value")
    labelled = m.select("seq", "key", "value", range_label(F.col("value")).alias("label"))
    return labelled.observe(observation or "reading_ranges", F.count_if(F.col("label") == "normal").alias("normal"),
                            F.count_if(F.col("label") == "abnormal").alias("abnormal"))


def range_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-wide numbers of normal and abnormal readings."""
    return range_counts(valid_measures(spark, data_dir, "value"), "value")


def tumbling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 3 s event-time window, the reading with the largest value (first wins ties)."""
    return windows.window_max_by(valid_measures(spark, data_dir, *WINDOWED, unique=False), "key",
                                 "event_ts", "value", "seq", BEST, "3 seconds")


def sliding_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the largest reading in 4 s windows sliding every 2 s."""
    return windows.window_max_by(valid_measures(spark, data_dir, *WINDOWED, unique=False), "key",
                                 "event_ts", "value", "seq", BEST, "4 seconds", "2 seconds")


def tumbling_reduce_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """As a pairwise max reduce per sensor and 3 s window: the later row wins ties."""
    return windows.window_max_by(valid_measures(spark, data_dir, *WINDOWED, unique=False), "key",
                                 "event_ts", "value", "seq", BEST, "3 seconds", last_wins=True)


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 3 s event-time window."""
    return windows.window_agg(valid_measures(spark, data_dir, "key", "event_ts"), ["key"], "event_ts",
                              "3 seconds", F.count(F.lit(1)).alias("n")) \
        .select("key", "window_start", "window_end", "n")


def tumbling_agg_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per sensor and 3 s window, with the window's bounds."""
    return windows.window_agg(valid_measures(spark, data_dir, "key", "event_ts", "value"), ["key"],
                              "event_ts", "3 seconds", F.count(F.lit(1)).alias("n"),
                              F.sum("value").alias("total")) \
        .select("key", "window_start", "window_end", "n", "total")


def window_summary(rows: pd.DataFrame) -> dict:
    """Default per-window function: count, extremes and median of one window's readings
    (rows arrive in ``seq`` order)."""
    values, seqs = sorted(rows["value"].tolist()), rows["seq"]
    middle = values[(len(values) - 1) // 2], values[len(values) // 2]
    return {
        "key": rows["key"].iat[0],
        "window_start": rows["window_start"].iat[0],
        "window_end": rows["window_end"].iat[0],
        "n": len(values),
        "min_value": values[0],
        "max_value": values[-1],
        "median_value": (float(middle[0]) + float(middle[1])) / 2,
        "first_seq": seqs.iat[0],
        "last_seq": seqs.iat[-1],
    }


WINDOW_SUMMARY_SCHEMA = ("key string, window_start timestamp, window_end timestamp, n bigint, "
                         "min_value bigint, max_value bigint, median_value double, "
                         "first_seq bigint, last_seq bigint")


def tumbling_process(spark: SparkSession, data_dir: str, fn=window_summary,
                     schema: str = WINDOW_SUMMARY_SCHEMA) -> DataFrame:
    """Hand all readings of each sensor's 3 s window to ``fn`` (see :func:`windows.process_groups`).

    A window bounds the rows one call sees; the default function returns
    holistic statistics (such as the median) that need every row.
    """
    ship_package(spark)
    m = windows.with_window(valid_measures(spark, data_dir, *WINDOWED), "event_ts", "3 seconds")
    rows = m.select("key", "window_start", "window_end", "seq", "value", "payload")
    return windows.process_groups(rows, ["key", "window_start", "window_end"], ["seq"], fn, schema)


def tumbling_early_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panes of 3 readings per sensor window, the short remainder flagged as fired at close."""
    m = windows.with_window(valid_measures(spark, data_dir, "key", "event_ts", unique=False),
                            "event_ts", "3 seconds")
    return ordered.panes(m, ["key", "window_start", "window_end"], "seq", every=3, distinct=True) \
        .select("key", "window_start", "window_end", "pane", "n", "first_seq", "last_seq",
                "at_close")


def interval_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each reading value per 3 s arrival interval, across sensors."""
    return windows.window_agg(valid_measures(spark, data_dir, "arrived_at", "value"), ["value"],
                              "arrived_at",
                              "3 seconds", F.count(F.lit(1)).alias("n")) \
        .select("window_start", "window_end", "value", "n")


def abnormal_readings_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute: valid readings and abnormal ones, for windows with any abnormal."""
    label = range_label(F.col("value"))
    return (windows.window_agg(valid_measures(spark, data_dir, "key", "event_ts", "value"), ["key"],
                               "event_ts", "60 seconds",
                               F.count(F.lit(1)).alias("n"),
                               F.count_if(label == "abnormal").alias("abnormal"))
            .where(F.col("abnormal") > 0)
            .select("key", "window_start", "window_end", "n", "abnormal"))


def sensor_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of a sensor's abnormal readings as one incident, with its recovery time.

    Readings are ordered by event time, then ``seq``.  The normal readings
    before a reading number its run, and the next normal reading has the same
    number, so one grouped pass finds both an incident and the reading that ends it.
    """
    m = valid_measures(spark, data_dir, "key", "event_ts", "value", unique=False)
    timed = m.withColumn("us", F.unix_micros("event_ts")) \
        .withColumn("normal", range_label(F.col("value")) == "normal")
    runs = ordered.keyed_sequence(timed, ["key"], "us", order=["us", "seq"], width=INCIDENT_SEGMENT_US,
                                  distinct=True, count_before="normal")
    abnormal = ~F.col("normal")

    def of_incident(column: str):
        return F.when(abnormal, F.col(column))

    return (runs.groupBy("key", "n_before")
            .agg(F.min_by("seq", F.when(abnormal, F.struct("us", "seq"))).alias("first_seq"),
                 F.min(of_incident("event_ts")).alias("start_ts"), F.max(of_incident("event_ts")).alias("end_ts"),
                 F.count_if(abnormal).alias("n"), F.min(of_incident("value")).alias("lowest"),
                 F.max(of_incident("value")).alias("highest"),
                 F.max(F.when(F.col("normal"), F.col("event_ts"))).alias("recovered_at"))
            .where(F.col("n") > 0).drop("n_before"))


def sensor_time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per sensor, each reading weighted by how long it held until the next one.

    The mean is an aggregate of our own, called by name; ten minutes of a sensor make one part.
    """
    register_aggregate(spark, "time_weighted_mean", TIME_WEIGHTED_MEAN)
    readings = valid_measures(spark, data_dir, "key", "event_ts", "value")
    return spark.sql("""
        SELECT key, n, first_ts, last_ts, mean
        FROM (SELECT key, count(*) AS n, min(event_ts) AS first_ts, max(event_ts) AS last_ts
              FROM {readings} GROUP BY key)
        JOIN (SELECT key, time_weighted_mean(part) AS mean
              FROM (SELECT key, time_weighted_mean_part(unix_micros(event_ts), seq, value) AS part
                    FROM {readings} GROUP BY key, unix_micros(event_ts) div 600000000)
              GROUP BY key) USING (key)""", readings=readings)


def late_window_revisions(spark: SparkSession, data_dir: str, state: str | None = None,
                          window_seconds: int = 3, delay_seconds: int = 10) -> DataFrame:
    """The windows that got readings after they closed: how many, and the maximum before and after.

    A window closes when a reading arrives that is ``delay_seconds`` past its end.  That depends on the order
    of arrival alone, not on how the stream comes in batches.  A later call with the same
    ``state`` folder takes in what landed since.
    """
    folder = state or run_folder(spark, "late_window_revisions")
    typed = typed_measures(stream_table(spark, data_dir, "measure_lines")).where("valid") \
        .select("seq", "event_ts", "arrived_at", "key", "value")
    start = F.timestamp_seconds(F.floor(F.unix_micros("event_ts") / (window_seconds * 1_000_000)) * window_seconds)
    readings = land_stream(typed, folder).distinct().withColumn("window_start", start)
    closing = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds + delay_seconds))
    marked = mark_late(readings, "arrived_at", "seq", "event_ts", closing)
    return marked.groupBy("key", "window_start").agg(
        F.count_if("late").alias("late"), F.max(F.when(~F.col("late"), F.col("value"))).alias("reported_max"),
        F.max("value").alias("final_max")).where("late > 0")
