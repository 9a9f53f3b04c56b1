"""Session settings and the shared working folder.

Jobs that write (sinks, checkpoints, lineage cuts) need a folder every
executor can reach.  The setting ``spark.checkpoint.dir`` names it; the jobs
only read that setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time so windows and dates are the same
# everywhere, adaptive execution for skewed joins and partition sizing, and
# the RocksDB state store for large streaming state, which saves only the changes of a batch.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Session settings that results depend on: UTC event times, repeated JSON members allowed."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects may repeat a member; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, which every job that writes needs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            "jobs keep checkpoints and sink output there")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lineage")
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where a result must be stable across two reads (for example a range
    partitioning whose bounds come from sampling).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lineage")
    return df.checkpoint(eager=True)


def wide_partitions(spark: SparkSession) -> int:
    """Partitions for work that costs far more than its rows weigh, such as Python calls or many small files.

    Adaptive execution merges partitions by their bytes, which would leave such work to few tasks; a
    fixed number is kept.  It is never below the number of task slots, and grows with
    ``spark.sql.shuffle.partitions``, which is set for the size of the data.
    """
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python functions on executors call this once per session.
    The package is zipped on the driver's machine, and Spark sends the archive
    to every executor, so the shared folder may be of any storage kind.
    """
    sc = spark.sparkContext
    if hasattr(sc, "_eventide_archive"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    # Executors fetch the archive when they need it, so the folder lives as long as the context.
    folder = tempfile.TemporaryDirectory(prefix="eventide-")
    archive = os.path.join(os.path.realpath(folder.name), "eventide.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    sc._eventide_archive = folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked with Hadoop's FileSystem for the path's
    scheme and the session's Hadoop settings (so it works for any storage)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
