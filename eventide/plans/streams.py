"""Incremental jobs that keep state between runs.

Each job reads its table as a file stream and runs to completion with
``availableNow``.  Offsets, state and output are kept in the ``state`` folder:
calling a job again with the same folder resumes where the last call stopped and takes
in what landed since.  Without one, a call starts afresh.  Results are read back
from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_action_line
from eventide.functions.text import space_tokens
from eventide.operators.aggregate import category_action_counts
from eventide.operators.sinks import batch_folder_writer, read_keyed, write_keyed_batch
from eventide.session import run_folder
from eventide.sources import tail
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import jobs
from eventide.streaming.runner import dedupe_stream, run_available


def keyed_store_writer(path: str):
    """``foreachBatch`` function appending each batch of updated keys to a keyed store."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch, path, batch_id)
    return write


def word_totals(lines: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Running word totals (single-space tokens) over a stream of ``seq, arrived_at, value``."""
    unique = dedupe_stream(lines, ["seq"], "arrived_at", dedupe_delay)
    return (unique.select(F.explode(space_tokens("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def category_totals(actions: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Running category counts over a stream of landed action lines, each line once.

    Copies of a line share its action time, so with ``dedupe_delay`` the
    remembered line keys expire once the watermark on the action time has
    passed them (choose a delay longer than lines can arrive late);
    by default every line key is remembered.
    """
    valid = parse_action_line(actions).where("valid").select(
        "file_name", "byte_pos", "event_time", "click_category", "order_categories",
        "pay_categories")
    unique = dedupe_stream(valid, ["file_name", "byte_pos"], "event_time", dedupe_delay)
    return category_action_counts(unique)


def cumulative_word_count(spark: SparkSession, data_dir: str,
                          dedupe_delay: str | None = None, state: str | None = None) -> DataFrame:
    """Word totals over the whole line stream, kept in streaming state across micro-batches.

    Each micro-batch emits the words whose totals changed (update mode) into a
    keyed store; reading the store gives the latest total per word.
    ``dedupe_delay`` bounds the redelivery-check state by a watermark on the
    arrival time; by default every line id is remembered.
    """
    out = state or run_folder(spark, "cumulative_word_count")
    stream = stream_table(spark, data_dir, "line_stream").select("seq", "arrived_at", "value")
    counts = word_totals(stream, dedupe_delay)
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(keyed_store_writer(f"{out}/totals")), f"{out}/_checkpoint")
    return read_keyed(spark, f"{out}/totals", ["word"], []).select("word", "n")


def streaming_category_counts(spark: SparkSession, data_dir: str, state: str | None = None,
                              dedupe_delay: str | None = None) -> DataFrame:
    """Click, order and payment counts per category, kept up to date as action files land.

    A line shipped twice is counted once even when its copies arrive in
    different micro-batches: line keys are remembered in streaming state, for
    ``dedupe_delay`` after their action time if that is given.
    """
    out = state or run_folder(spark, "streaming_category_counts")
    counts = category_totals(stream_table(spark, data_dir, "action_log"), dedupe_delay)
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(keyed_store_writer(f"{out}/counts")), f"{out}/_checkpoint")
    return read_keyed(spark, f"{out}/counts", ["category"], []) \
        .select("category", "clicks", "orders", "pays")


def spool_dir_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Each line of each finished landed file exactly once, with path and base name.

    Files still being written (``*.tmp``) are skipped; the exactly-once file
    sink and the checkpoint make a restart add nothing twice.
    """
    out = state or run_folder(spark, "spool_dir_ingest")
    stream = stream_table(spark, data_dir, "action_log")
    finished = stream.where(~F.col("file_name").endswith(".tmp"))
    lines = finished.dropDuplicates(["file_name", "byte_pos"]).select(
        "file_name", F.substring_index("file_name", "/", -1).alias("base_name"),
        "byte_pos", F.col("value").alias("body"))
    run_available(lines.writeStream.format("parquet"), f"{out}/_checkpoint", path=f"{out}/lines")
    return spark.read.parquet(f"{out}/lines").select("file_name", "base_name", "byte_pos", "body")


def per_batch_line_archive(spark: SparkSession, data_dir: str, state: str | None = None,
                           dedupe_delay: str | None = None) -> DataFrame:
    """Write each micro-batch of distinct lines to its own folder named by batch id.

    The batch step leaves rows unchanged; a retried batch replaces its folder.  With
    ``dedupe_delay`` a line's ``seq`` is remembered that long after its arrival, else for good.
    """
    out = state or run_folder(spark, "per_batch_line_archive")
    stream = stream_table(spark, data_dir, "line_stream")
    lines = dedupe_stream(stream, ["seq"], "arrived_at", dedupe_delay)
    run_available(lines.writeStream.foreachBatch(batch_folder_writer(f"{out}/batches")),
                  f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/batches").select("seq", "arrived_at", "source", "value")


def tail_resume_lines(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Lines of growing files past each file's saved byte position; positions persist.

    A later call with the same ``state`` folder reads only what landed since and resumes from
    the saved positions, so the lines of a file must land in the order of their positions.
    """
    state = state or run_folder(spark, "tail_resume_lines")

    def emit(batch: DataFrame, batch_id: int) -> None:
        tail.tail_once(batch.sparkSession, batch, state)

    run_available(stream_table(spark, data_dir, "action_log").writeStream.foreachBatch(emit),
                  f"{state}/_checkpoint")
    return tail.emitted_lines(spark, state).select("file_name", "pos", "body")


# Named file groups: regular expression on the full path, and constant headers.
FILE_GROUPS = {
    "f1": ("^/landing/actions/2024-03-0[4-6]/.*\\.log$", {"period": "early"}),
    "f2": ("^/landing/actions/2024-03-(0[7-9]|10)/.*\\.log$", {"period": "late"}),
}


def ingest_file_groups(lines: DataFrame, groups: dict[str, tuple[str, dict[str, str]]],
                       header_names: list[str]) -> DataFrame:
    """Lines of files matching each group's pattern, with the group's constant headers.

    A line is given out once for each group that its file belongs to.
    """
    members = F.array_compact(F.array(*[
        F.when(F.col("file_name").rlike(pattern), F.struct(
            F.lit(name).alias("grp"),
            *[F.lit(headers.get(h)).cast("string").alias(h) for h in header_names]))
        for name, (pattern, headers) in groups.items()]))
    return lines.select(F.inline(members), "file_name", "byte_pos", F.col("value").alias("body"))


def file_group_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the two named file groups, each with its ``period`` header and the file path."""
    lines = read_table(spark, data_dir, "action_log").select("file_name", "byte_pos", "value").distinct()
    return ingest_file_groups(lines, FILE_GROUPS, ["period"]) \
        .select("grp", "period", "file_name", "byte_pos", "body")


def resumable_line_pairs(spark: SparkSession, data_dir: str, state: str | None = None,
                         dedupe_delay: str | None = None) -> DataFrame:
    """``(seq, value, 1)`` for each delivered line, each once over all calls with one ``state`` folder."""
    out = state or run_folder(spark, "resumable_line_pairs")
    pairs = jobs.line_pairs(stream_table(spark, data_dir, "line_stream"), dedupe_delay)
    run_available(pairs.writeStream.format("parquet"), f"{out}/_checkpoint", path=f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs").select("seq", "value", "one")


def streaming_window_late_rows(spark: SparkSession, data_dir: str, state: str | None = None,
                               max_files_per_trigger: int = 8) -> DataFrame:
    """Per-sensor 3 s window maxima, emitted once the watermark has passed a window.

    Readings that land in a later micro-batch than the one that closed their window are dropped.
    """
    out = state or run_folder(spark, "streaming_window_late_rows")
    measures = stream_table(spark, data_dir, "measure_lines", max_files_per_trigger)
    run_available(jobs.window_maxima(measures).writeStream.format("parquet").outputMode("append"),
                  f"{out}/_checkpoint", path=f"{out}/maxima")
    return spark.read.parquet(f"{out}/maxima").select(
        "key", "window_start", "window_end", "seq", "value", "payload")
