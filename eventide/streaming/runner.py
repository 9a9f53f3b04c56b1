"""Running incremental streaming jobs.

``run_available`` processes everything that has arrived, then stops cleanly
(``availableNow``): the graceful stop after draining accepted input.  The
checkpoint records offsets and state, so the next run resumes exactly where
the last one committed, with nothing lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  path: str | None = None, table: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` and wait until it has drained its input."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if table:
        query = writer.toTable(table)
    elif path:
        query = writer.start(path)
    else:
        query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def dedupe_stream(df: DataFrame, keys: list[str], event_time: str | None = None,
                  delay: str | None = None) -> DataFrame:
    """Drop redelivered rows in a stream, across micro-batches.

    With ``event_time`` and ``delay`` the de-duplication state for a key is
    dropped once the watermark passes it (copies share their event time), so
    state stays bounded; without them every key is remembered.
    """
    if event_time and delay:
        return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
    return df.dropDuplicates(keys)


def land_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append all that has arrived to a table in ``folder``, each row once, and return the whole table.

    What is computed from the table then depends on the rows alone, not on how
    they came in batches.  A later call with the same folder adds what arrived since.
    """
    run_available(stream.writeStream.format("parquet").outputMode("append"), f"{folder}/_checkpoint",
                  path=f"{folder}/rows")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")
