"""Quality rules judged by document and by host.

Every document is measured and held to a few rules.  A host most of whose documents
break a rule is dropped as a whole.  The failure rate of a host with few documents says
little, so rates are drawn towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import per_text, store

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 5  # words in a window that may repeat

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one whole text; null counts as empty."""
    text = text or ""
    words = text.encode().split()
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            copies += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), copies, repeated_words(words))


def repeated_words(words: list) -> int:
    """Words that lie in a window of ``RUN`` words found twice or more, the first included."""
    windows = list(zip(*(words[k:] for k in range(RUN))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, covered = 0, 0  # words before ``covered`` are counted already
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + RUN - max(at, covered)
            covered = at + RUN
    return total


def host_rates(rows: DataFrame) -> DataFrame:
    """``host, host_failure_rate`` from ``host, failed``, drawn towards the prior.

    The prior's mean is the overall failure rate; its weight, in documents, follows from
    how much more the hosts' rates differ than chance would have it.
    """
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    rate = F.col("failures") / F.col("n")
    overall = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.avg(rate).alias("avg"),
                        F.avg(rate * rate).alias("square"), F.avg(1 / F.col("n")).alias("noise"))
    chance = F.col("mean") * (1 - F.col("mean"))
    differ = F.col("square") - 2 * F.col("mean") * F.col("avg") + F.col("mean") ** 2 - chance * F.col("noise")
    weight = F.when(differ > chance / 1000, F.greatest(chance / differ - 1, F.lit(1.0))).otherwise(1000.0)
    prior = overall.select("mean", weight.alias("weight"))  # one row
    return hosts.crossJoin(F.broadcast(prior)).select("host", (
        (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    ).alias("host_failure_rate"))


def judge_documents(docs: DataFrame, doc_id: str, text: str, host: str,
                    highest_rate: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``host_failure_rate``.

    A document fails by itself with under 10 words or over 20% repeated words.  Towards its
    host's rate it also counts as failed with over 10% symbols or over 10 repeated lines.
    It is kept unless it fails by itself or the rate of its host exceeds ``highest_rate``.
    Documents without a host are judged as those of one host.  Other columns are not read.
    """
    def setup():
        return lambda texts: dict(zip(MEASURES, zip(*map(measure, texts), strict=True)))

    measured = per_text(docs.sparkSession, setup, ", ".join(f"{name} bigint" for name in MEASURES))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = store(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"),
                             measured(F.col(text)).alias("m"))
                 .select("doc_id", "host", "m.*").withColumn("base_failed", base_failed), "measured_documents")
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars")) | (F.col("n_dup_lines") > 10)
    rates = store(host_rates(rows.select("host", failed.alias("failed"))), "host_rates") \
        .withColumnRenamed("host", "of")
    return rows.join(rates, F.col("host").eqNullSafe(F.col("of"))).select(
        "doc_id", *MEASURES, "base_failed",
        (~F.col("base_failed") & (F.col("host_failure_rate") <= highest_rate)).alias("kept"),
        "host_failure_rate")
