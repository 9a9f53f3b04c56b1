"""Exact deduplication that treats very frequent texts apart.

A Misra-Gries summary finds the digests that may make up a large share of the
rows.  Their exact counts and winners fit in a small table that is sent to every
task, so rows of a huge group of copies are decided where they are read and
never meet in one task.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import store
from eventide.session import ship_package

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def misra_gries(items: Iterator, counters: int) -> dict:
    """Counters left after one pass: every item seen more than ``n / (counters + 1)`` times
    keeps one, at most that much below its count."""
    counts: dict = {}
    for item in items:
        if item in counts or len(counts) < counters:
            counts[item] = counts.get(item, 0) + 1
        else:
            counts = {kept: n - 1 for kept, n in counts.items() if n > 1}
    return counts


def frequent_digests(rows: DataFrame, digest: str, counters: int) -> DataFrame:
    """At most ``counters + 1`` digests, among them all that hold over ``2 / (counters + 1)`` of the rows.

    Each task sums up its own rows; the summaries add up to a lower bound of
    each digest's count.
    """
    ship_package(rows.sparkSession)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = misra_gries((x for batch in batches for x in batch[digest]), counters)
        yield pd.DataFrame({digest: pd.Series(counts.keys(), dtype=str),
                            "n": pd.Series(counts.values(), dtype="int64")})

    total = rows.count()
    summaries = rows.select(digest).mapInPandas(summarise, f"{digest} string, n bigint")
    return (summaries.groupBy(digest).agg(F.sum("n").alias("n"))
            .where(F.col("n") * (counters + 1) >= F.greatest(F.lit(total), F.lit(2 * (counters + 1))))
            .select(digest))


def exact_copies(docs: DataFrame, doc_id: str, text: str, counters: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, size``.

    ``size`` is the length of the whole text.

    Texts are equal when they are identical without white space.  Of equal
    texts the row with the most characters stays, then the one with the
    smallest id; a null id comes last.  Exactly one row of a group stays, also where
    rows repeat or share an id.  Null texts count as empty and are copies
    of each other.  ``docs`` may have any other columns; they are not read.
    """
    rows = store(docs.select(
        F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"),
        F.coalesce(F.length(text), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("row")), "text_digests")  # stored, so the row numbers stay
    best = F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    winners = [best.alias("best"), F.count("*").alias("group_size")]
    # Stored, so that the summary is made once; its size is bounded by the counters.
    frequent = F.broadcast(store(frequent_digests(rows, "text_sha256", counters), "frequent_digests"))
    frequent_winners = rows.join(frequent, "text_sha256", "left_semi").groupBy("text_sha256").agg(*winners)
    others = rows.join(frequent, "text_sha256", "left_anti")
    decided = rows.join(F.broadcast(frequent_winners), "text_sha256").unionByName(
        others.join(others.groupBy("text_sha256").agg(*winners), "text_sha256"))
    return decided.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "size")
