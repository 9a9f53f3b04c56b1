"""Tailing growing files from saved per-file byte positions.

Landed lines are ``(file_name, byte_pos, value)``.  Each run emits the lines
at or past the saved position of their file and then saves new positions:
the end of the last emitted line plus its line break.  Runs are numbered;
a run writes its lines and then its positions, both into folders named by
its number with mode ``overwrite``.  A run that dies before saving positions
is simply repeated under the same number, replacing its partial output, so
every line is emitted exactly once however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import path_exists


def _last_run(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame | None]:
    if not path_exists(spark, f"{state_dir}/positions"):
        return -1, None
    saved = spark.read.schema("file_name string, pos bigint, run bigint") \
        .parquet(f"{state_dir}/positions")
    last = saved.agg(F.max("run")).first()[0]
    if last is None:
        return -1, None
    return int(last), saved.where(F.col("run") == last).select("file_name", "pos")


def saved_positions(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The positions saved by the last completed run (``file_name``, ``pos``)."""
    return _last_run(spark, state_dir)[1]


def tail_once(spark: SparkSession, lines: DataFrame, state_dir: str) -> int:
    """Emit lines past the saved positions and save new positions; returns the run number."""
    last, positions = _last_run(spark, state_dir)
    run = last + 1
    fresh = lines.select("file_name", "byte_pos", "value")
    if positions is not None:
        fresh = (fresh.join(positions, "file_name", "left")
                 .where(F.col("pos").isNull() | (F.col("byte_pos") >= F.col("pos")))
                 .drop("pos"))
    emitted = fresh.distinct().select("file_name", F.col("byte_pos").alias("pos"), F.col("value").alias("body"))
    emitted.write.mode("overwrite").parquet(f"{state_dir}/lines/run={run}")
    done = spark.read.parquet(f"{state_dir}/lines/run={run}")
    ends = done.groupBy("file_name").agg(
        F.max_by(F.col("pos") + F.octet_length("body") + 1, F.col("pos")).alias("pos"))
    if positions is not None:
        ends = ends.unionByName(positions).groupBy("file_name").agg(F.max("pos").alias("pos"))
    ends.write.mode("overwrite").parquet(f"{state_dir}/positions/run={run}")
    return run


def emitted_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every line emitted by completed runs: file_name, pos, body."""
    last, _ = _last_run(spark, state_dir)
    lines = spark.read.schema("file_name string, pos bigint, body string, run bigint") \
        .parquet(f"{state_dir}/lines")
    return lines.where(F.col("run") <= last).drop("run")
