"""Readers for landed text and JSON files, in batch and as file streams.

Each line becomes a row with its file path; streams pick up new files as
they land and remember, in the query checkpoint, which files they have read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import use_utc

UNFINISHED = ".tmp"


def names_not_ending(suffix: str) -> str:
    """A file-name pattern for all names but those that end in ``suffix``."""
    tails = [suffix[i:] for i in range(len(suffix) + 1)]
    return "{" + ",".join([f"*[^{a[0]}]{b}" for a, b in zip(tails, tails[1:])] + tails[1:-1]) + "}"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder: ``file_name``, ``value``."""
    use_utc(spark)
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON-lines records; with ``schema`` nothing is inferred and bad lines keep
    their text in ``_corrupt_record``."""
    use_utc(spark)
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(f"{schema}, _corrupt_record string") \
            .option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.json(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``path``, as a stream: ``file_name``, ``value``."""
    use_utc(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def stream_spool_dir(spark: SparkSession, path: str, unfinished: str = UNFINISHED,
                     archive_dir: str | None = None) -> DataFrame:
    """Lines of finished files in a landing folder, each file read once.

    Files whose name ends in ``unfinished`` are still being written: they are not even
    listed, and are read once they have their final name.  With ``archive_dir`` the source moves each file
    there after its batch commits, so the landing folder only holds new work.
    Adds ``file_name`` (full path) and ``base_name``.
    """
    use_utc(spark)
    reader = spark.readStream.format("text").option("pathGlobFilter", names_not_ending(unfinished))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    lines = reader.load(path)
    name = F.col("_metadata.file_name")
    return lines.select(F.col("_metadata.file_path").alias("file_name"), name.alias("base_name"),
                        F.col("value").alias("body"))


def stream_file_groups(spark: SparkSession, groups: dict[str, tuple[str, str, dict[str, str]]]) -> DataFrame:
    """Lines from several named file groups in one stream.

    ``groups`` maps a group name to ``(folder, file-name regex, headers)``;
    each row carries ``grp``, ``headers`` (the group's constant headers plus
    ``file``, the path) and ``body``.
    """
    parts = []
    for name, (folder, pattern, headers) in groups.items():
        lines = spark.readStream.format("text").load(folder)
        path = F.col("_metadata.file_path")
        constant = [x for k, v in headers.items() for x in (F.lit(k), F.lit(v))]
        parts.append(lines.where(F.col("_metadata.file_name").rlike(pattern)).select(
            F.lit(name).alias("grp"),
            F.map_concat(F.create_map(*constant), F.create_map(F.lit("file"), path)).alias("headers"),
            F.col("value").alias("body")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small files with their 1-based line numbers: ``file_name``, ``line_no``, ``value``.

    Each file is read whole (``wholetext``) so line order is known; use it for
    bounded inputs such as dimension files, not for large logs.  A final line
    break does not add an empty last line.
    """
    use_utc(spark)
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), "value")
    body = F.regexp_replace("value", "\\n\\z", "")
    return whole.select("file_name", F.posexplode(F.split(body, "\\n", -1)).alias("pos", "value")) \
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")
