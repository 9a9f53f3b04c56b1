"""Sinks: partitioned files, keyed stores, per-batch folders and fallbacks.

Delivery rules kept by every sink here:

* Spark's file commit protocol makes a write visible only when the job
  commits, so a failed attempt leaves nothing a reader picks up.
* A micro-batch writes to a folder named by its batch id with mode
  ``overwrite``, so a retried batch replaces its own output instead of
  adding to it.
* Keyed stores are idempotent: the reader keeps the latest row per key,
  so writing the same input again leaves the same contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import one_line
from eventide.session import wide_partitions


# ---------------------------------------------------------------------------
# text files
# ---------------------------------------------------------------------------

# A text file being filled: its number, bytes and lines, and the file of each line so far.
FILLED = "struct<file: int, bytes: int, lines: int, files: array<int>>"

# Rows per output file when writing into partition folders.
FOLDER_FILE_ROWS = 5_000_000

# Settings for writing very many small files.  On a mounted or local disk, Hadoop adds a checksum file to each
# file and, without its native library, starts a process for every permission it sets, which takes far longer than
# writing a few lines; this leaves the checksum files out.  Paths in other stores are written as always.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_text_lines(df: DataFrame, path: str, line: Column, partition_by: list[str] | None = None,
                     max_records_per_file: int | None = None, mode: str = "overwrite") -> None:
    """Write one text line per row (LF and CR inside a line become spaces).

    With ``partition_by`` rows are first rebalanced by the folder columns
    (the ``REBALANCE`` hint): each folder is written by few tasks, so it gets
    few files, while adaptive execution merges small partitions and splits a
    folder holding a large share of the rows over several tasks.  Files hold
    at most ``FOLDER_FILE_ROWS`` lines unless ``max_records_per_file`` says
    otherwise.

    With ``max_records_per_file`` alone each task starts a new file after
    that many lines; when the input has fewer partitions than the cluster has
    task slots, rows are spread first so that many small files are written in
    parallel rather than by one task.  Each task fills a folder of its own below
    ``path``, named ``part=<number>``, so that the commit moves a few folders
    rather than every file.
    """
    cols = [one_line(line).alias("value")] + [F.col(c) for c in (partition_by or [])]
    out, small_files = df.select(*cols), {}
    if partition_by:
        out = out.hint("rebalance", *partition_by)
        max_records_per_file = max_records_per_file or FOLDER_FILE_ROWS
    elif max_records_per_file:
        slots = df.sparkSession.sparkContext.defaultParallelism
        if out.rdd.getNumPartitions() < slots:
            out = out.repartition(slots)
        out, partition_by = out.withColumn("part", F.spark_partition_id()), ["part"]
        small_files = SMALL_FILES
    writer = out.write.mode(mode).options(**small_files)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_text_partitions(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame:
    """Read text lines back with partition values kept as text (leading zeros intact)."""
    schema = ", ".join(["value string"] + [f"`{c}` string" for c in partition_cols])
    return spark.read.schema(schema).text(path)


def files_with_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per written text file: its name and number of lines."""
    return (spark.read.text(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def rolled_files(lines: DataFrame, folder: list[str], max_bytes: int, max_lines: int,
                 lines_per_part: int = 2000) -> DataFrame:
    """``lines`` (folder columns and ``value``) with ``part`` and ``file``, so that no file exceeds either limit.

    Lines are filled into a file until the next one would not fit; only a line that is longer than
    ``max_bytes`` by itself exceeds it, alone in its file.  A folder of L lines and B bytes gets at most
    ``1 + 2 L / max_lines + 2 B / max_bytes`` files.  A large folder is filled in parts of
    about ``lines_per_part`` lines, on different tasks.
    """
    # Equal lines may recur without end, so parts are drawn by row, not by text.
    numbered = lines.select("*", F.monotonically_increasing_id().alias("_row"))
    totals = numbered.groupBy(*folder).agg(F.ceil(F.count("*") / lines_per_part).alias("_parts"))
    drawn = numbered.join(totals, folder).withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")))
    parts = drawn.repartition(wide_partitions(lines.sparkSession), *folder, "_part").groupBy(*folder, "_part") \
        .agg(F.sort_array(F.collect_list(F.struct("_row", "value"))).alias("_lines"))

    def fill(state: Column, line: Column) -> Column:
        size = F.octet_length(line["value"]) + 1
        full = (state["lines"] >= max_lines) | (state["lines"] > 0) & (state["bytes"] + size > max_bytes)
        file = F.when(full, state["file"] + 1).otherwise(state["file"])
        return F.struct(file.alias("file"), F.when(full, 0).otherwise(state["bytes"]) + size,
                        F.when(full, 0).otherwise(state["lines"]) + 1,
                        F.concat(state["files"], F.array(file)).alias("files")).cast(FILLED)

    empty = F.struct(F.lit(0), F.lit(0), F.lit(0), F.array().cast("array<int>")).cast(FILLED)
    files = F.aggregate("_lines", empty, fill)["files"]
    filled = parts.select(*folder, "_part", F.explode(F.arrays_zip(F.col("_lines.value").alias("value"),
                                                                    files.alias("file"))).alias("_line"))
    return filled.select(*folder, "_line.value", F.col("_part").alias("part"),
                         F.concat_ws("-", *folder, "_part", "_line.file").alias("file"))


def write_rolled_text(lines: DataFrame, path: str, folder: list[str], max_bytes: int, max_lines: int) -> None:
    """Write ``lines`` as text files below ``path``, in one folder per value of the folder columns.

    The lines of a file are joined to one text, and each text gets a file of its own.  A part of a folder
    (see :func:`rolled_files`) is written by one task to a folder ``part=<number>``, which the commit moves as a whole.
    """
    rolled = rolled_files(lines, folder, max_bytes, max_lines)
    texts = rolled.groupBy(*folder, "part", "file").agg(
        F.array_join(F.collect_list(F.coalesce("value", F.lit(""))), "\n").alias("value"))
    texts.drop("file").write.mode("overwrite").options(**SMALL_FILES).option("maxRecordsPerFile", "1") \
        .partitionBy(*folder, "part").text(path)


def read_rolled_text(spark: SparkSession, path: str, folder: list[str]) -> DataFrame:
    """The lines that :func:`write_rolled_text` wrote: folder columns, ``file`` (its path below ``path``) and ``value``."""
    lines = read_text_partitions(spark, path, [*folder, "part"])
    return lines.select(*folder, F.concat_ws("/", *folder, "part", "_metadata.file_name").alias("file"), "value")


def decorate(body: Column, prefix: str = "START", suffix: str = "END", sep: str = "--") -> Column:
    """``prefix--body--suffix``."""
    return F.concat_ws(sep, F.lit(prefix), body, F.lit(suffix))


# ---------------------------------------------------------------------------
# keyed stores (hash, search index, relational upsert)
# ---------------------------------------------------------------------------

def write_keyed_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch of keyed rows to the store at ``path``.

    The batch goes to its own folder; writing the same batch id again
    replaces it.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _compaction_marker(spark: SparkSession, path: str):
    """The latest compaction of the store, as ``(through_batch, snapshot_path)``, or None."""
    from eventide.session import path_exists

    if not path_exists(spark, f"{path}/_compacted"):
        return None
    marks = spark.read.schema("through bigint, snapshot string").parquet(f"{path}/_compacted")
    last = marks.orderBy(F.desc("through")).limit(1).collect()
    return (last[0].through, last[0].snapshot) if last else None


def read_keyed(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """Current contents of a keyed store: per key, the row that sorts last by
    ``order`` and then by batch id (a later write wins).

    After :func:`compact_keyed`, only the snapshot and the batches written
    since are read.
    """
    rows = spark.read.parquet(path)
    marker = _compaction_marker(spark, path)
    if marker is not None:
        through, snapshot = marker
        base = spark.read.parquet(snapshot).withColumn("batch", F.lit(-1).cast(rows.schema["batch"].dataType))
        rows = base.unionByName(rows.where(F.col("batch") > through))
    value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
    ordering = F.struct(*[F.col(c) for c in order], F.col("batch"))
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), ordering).alias("_row"))
            .select(*keys, "_row.*"))


def compact_keyed(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> int:
    """Snapshot the store's current contents so readers skip older batches.

    The snapshot is written first and then recorded in the marker, so a
    failure in between leaves readers on the previous state.  Returns the last
    batch id the snapshot covers.  Old batch folders stay; removing them is
    left to the store's retention policy.
    """
    import uuid

    through = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    snapshot = f"{path}/_snapshots/{uuid.uuid4().hex}"
    read_keyed(spark, path, keys, order).write.parquet(snapshot)
    marks = spark.createDataFrame([(int(through), snapshot)], "through bigint, snapshot string")
    marks.write.mode("append").parquet(f"{path}/_compacted")
    return int(through)


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Last write wins: per key, the row with the largest ``order`` (a partial aggregate)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
            .select(*keys, "_row.*"))


def write_partitions(df: DataFrame, open_client: Callable[[], object],
                     send: Callable[[object, list], None], batch_size: int = 500) -> None:
    """Send rows to an external store: one client per partition, ``batch_size`` rows per call.

    ``open_client`` runs on the executor; the client is closed (when it has
    ``close``) after the partition.  Senders must be idempotent (upserts by
    key), since a retried task sends its rows again.
    """
    def per_partition(rows: Iterable) -> None:
        client = open_client()
        try:
            buf = []
            for row in rows:
                buf.append(row)
                if len(buf) >= batch_size:
                    send(client, buf)
                    buf = []
            if buf:
                send(client, buf)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(per_partition)


# ---------------------------------------------------------------------------
# per-batch folders and failover
# ---------------------------------------------------------------------------

def batch_folder_writer(path: str, fmt: str = "parquet",
                        step: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = step(batch) if step else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def failover_writer(targets: list[tuple[str, int, Callable[[DataFrame, int], None]]],
                    record: Callable[[int, str], None] | None = None):
    """A ``foreachBatch`` function trying targets by descending priority.

    Each target is ``(name, priority, write)``; ``write(batch, batch_id)``
    must be idempotent per batch id.  The batch goes to the first target whose
    write succeeds; if all fail the last error is raised and the batch is
    retried from the checkpoint.  A retry may end in another target than the
    first attempt, so ``record(batch_id, name)`` is told, after the write, which target
    holds the batch; readers take each batch from that target alone.
    """
    ranked = sorted(targets, key=lambda t: -t[1])

    def write(batch: DataFrame, batch_id: int) -> None:
        error = None
        batch.persist()
        try:
            for name, _, target in ranked:
                try:
                    target(batch, batch_id)
                    break
                except Exception as exc:
                    error = exc
            else:
                raise RuntimeError(f"every target failed for batch {batch_id}") from error
        finally:
            batch.unpersist()
        if record:
            record(batch_id, name)
    return write


# ---------------------------------------------------------------------------
# relational upsert
# ---------------------------------------------------------------------------

def merge_statement(table: str, staging: str, keys: list[str], columns: list[str],
                    order: str | None = None) -> str:
    """Standard SQL ``MERGE`` applying a staging table of latest rows to ``table``.

    Rows update when the key exists (and, with ``order``, only when the staged
    row is not older), and insert otherwise, so applying it twice is harmless.
    """
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    guard = f" AND s.{order} >= t.{order}" if order else ""
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} AS t USING {staging} AS s ON {on} "
            f"WHEN MATCHED{guard} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_upsert_writer(url: str, table: str, keys: list[str], order: str,
                       run_statement: Callable[[str], None],
                       properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function upserting each batch into a relational table.

    The batch is reduced to the last row per key, written in parallel over
    JDBC to a staging table named by the batch id, and applied with one
    ``MERGE`` that ``run_statement`` executes on the database.  A retried
    batch rewrites its staging table and re-applies the same merge.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, keys, order)
        staging = f"{table}_staging_{batch_id}"
        latest.write.mode("overwrite").jdbc(url, staging, properties=properties or {})
        run_statement(merge_statement(table, staging, keys, latest.columns, order))
        run_statement(f"DROP TABLE {staging}")
    return write


def rolling_text_stream(stream: DataFrame, path: str, checkpoint: str, line: Column,
                        max_records_per_file: int = 10, interval: str | None = "60 seconds"):
    """Start a text-file stream whose files roll by record count and by time.

    Each trigger (every ``interval``) commits new files, and no file holds
    more than ``max_records_per_file`` lines.  The file sink's log makes every
    committed file visible exactly once.  Returns the started query.
    """
    writer = (stream.select(one_line(line).alias("value")).writeStream.format("text")
              .option("maxRecordsPerFile", str(max_records_per_file))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(path)
