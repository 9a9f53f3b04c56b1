"""Helpers the corpus operators share: per-text Python functions, stored intermediate tables, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder, ship_package

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Texts handed to a Python worker at once; its memory grows with this, and idle workers keep most of it.
BATCH_BYTES = "3m"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def per_text(spark: SparkSession, setup: Callable[[], Callable[[list], dict]], returns: str):
    """A column function that runs Python over whole texts, one Arrow batch at a time.

    ``setup()`` runs once per task and returns a function from a list of values
    (null stays ``None``) to a dict with one sequence per field of ``returns``.
    The function counts as non-deterministic so that Spark evaluates it once
    per row instead of again inside each filter on its result.  The session's
    Arrow batches are set to ``BATCH_BYTES``, as whole texts are large rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(spark)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run = setup()
        for batch in batches:
            yield pd.DataFrame(run(batch.tolist()))

    return F.pandas_udf(apply, returns).asNondeterministic()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return the table read back.

    Later steps then start from stored rows, also after an executor is lost, so Spark
    may free the shuffle data of this write as soon as it ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                    rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as ``(text, label)``, stored for repeated reading.

    The labels are drawn first, in hash order of the id; the drawn table is
    bounded by ``rows``, so it is sent to the tasks that scan the texts and no
    text is shuffled.  Rows with a null id or label are never drawn.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    return store(texts.join(F.broadcast(drawn), "_id").select("text", "label"), "labelled_sample")
