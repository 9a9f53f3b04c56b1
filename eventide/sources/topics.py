"""Message-topic records in Spark's topic row shape
(``key binary, value binary, topic, partition, offset, timestamp, timestampType``).

Reading subscribes with the Kafka source and writing publishes with the
Kafka sink; both need the connector on the classpath and broker addresses.
Landed topic records (such as an archived topic dump) have the same shape,
so the decoding and record-building functions here apply to both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import utf8_text


def subscribe(spark: SparkSession, servers: str, topics: list[str],
              starting: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A stream of records from ``topics``, from the earliest offset by default.

    Consumed offsets are tracked in the streaming query's checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decoded(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (invalid sequences replaced, null kept)."""
    return records.withColumn("key", utf8_text("key")).withColumn("value", utf8_text("value"))


def produced(topic: Column | str, value: Column, key: Column | None = None,
             partition: Column | None = None) -> list[Column]:
    """Columns of a record to publish: topic, optional partition, key and value."""
    cols = [(F.lit(topic) if isinstance(topic, str) else topic).alias("topic")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    cols.append((key if key is not None else F.lit(None)).cast("binary").alias("key"))
    cols.append(value.alias("value"))
    return cols


def publish(records: DataFrame, servers: str, options: dict[str, str] | None = None) -> None:
    """Publish records (``topic``, optional ``partition``, ``key``, ``value``).

    Producer settings pass through as ``kafka.*`` options, for example
    ``{"kafka.acks": "all", "kafka.batch.size": "16384", "kafka.linger.ms": "1"}``;
    the producer sends records in batches.  Delivery is at least once.
    """
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stamp_values(records: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Prefix each value with its record time in epoch milliseconds: ``<ms>,<value>``.

    Topic, partition and key are kept; a null value stays null.
    """
    ms = F.floor(F.unix_micros(F.col(ts)) / 1000).cast("string")
    return records.withColumn("value", F.when(F.col("value").isNotNull(),
                                              F.concat(ms, F.lit(","), F.col("value"))))


def delivery_counts(receipts: DataFrame) -> DataFrame:
    """Acknowledged sends (with an offset) and failed ones (without)."""
    return receipts.agg(F.count_if(F.col("offset").isNotNull()).alias("success"),
                        F.count_if(F.col("offset").isNull()).alias("fail"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Lowest and highest offset and record count per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
