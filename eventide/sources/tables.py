"""Named input tables stored as Parquet, each a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned by the caller's select."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: each new file is new input.

    The table may be one file or a folder of part files that keeps growing; each
    micro-batch takes at most ``max_files_per_trigger`` of them.
    """
    use_utc(spark)
    reader = spark.readStream.format("parquet").schema(table_schema(spark, data_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream's path must be a folder or a pattern; the pattern also matches a single file.
    return reader.load(f"{data_dir.rstrip('/')}/{name}[.]parquet")
