"""Jobs over received text lines (table ``line_stream``).

A line redelivered by a collector has the same ``seq`` and is an identical
row; jobs remove copies with a key-only ``distinct`` over the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.tokenizers import letters_and_digits, register_tokenizer
from eventide.functions.text import (code_points, is_blank, space_tokens, utf8_text,
                                     whitespace_tokens)
from eventide.operators import windows
from eventide.operators.delivery import FolderStore, deliver
from eventide.operators.ranking import rank_rows
from eventide.operators.sinks import read_keyed, write_keyed_batch
from eventide.operators.trending import sliding_top_k
from eventide.session import run_folder
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.carried import run_keyed
from eventide.streaming.runner import dedupe_stream, run_available

HOT_SOURCE = "edge-hot.collect.example"


def lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct delivered lines with the given columns (``seq`` always included)."""
    cols = ("seq",) + tuple(c for c in cols if c != "seq")
    return read_table(spark, data_dir, "line_stream").select(*cols).distinct()


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least one character, flagged ``blank`` when all are at or below U+0020."""
    return (lines(spark, data_dir, "value").where(F.length("value") > 0)
            .select("seq", "value", is_blank("value").alias("blank")))


def word_counts(df: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each whitespace-separated word (case and punctuation kept)."""
    return (df.select(F.explode(whitespace_tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its count and its rank by count descending, then word."""
    counts = word_counts(lines(spark, data_dir, "value"))
    return rank_rows(counts, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def interval_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 3 s arrival interval, splitting on single spaces."""
    timed = windows.with_window(lines(spark, data_dir, "arrived_at", "value"), "arrived_at",
                                "3 seconds")
    return (timed.select("window_start", "window_end", F.explode(space_tokens("value")).alias("word"))
            .groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("n")))


def running_char_count(spark: SparkSession, data_dir: str, state: str | None = None,
                       dedupe_delay: str | None = None) -> DataFrame:
    """For every character, how often that code point occurred up to and including it.

    A later call with the same ``state`` folder counts on over the lines that landed since.
    """
    lines = stream_table(spark, data_dir, "line_stream").select("seq", "arrived_at", "value")
    chars = dedupe_stream(lines, ["seq"], "arrived_at", dedupe_delay) \
        .select("seq", F.posexplode(code_points("value")).alias("pos", "ch"))
    counted = run_keyed(chars, state or run_folder(spark, "running_char_count"), ["ch"], "seq",
                        lambda rows: rows.where("fresh"), order=["seq", "pos"])
    return counted.select("seq", F.col("pos").cast("int").alias("pos"), "ch", F.col("rn").alias("running_n"))


def running_sum_per_line(spark: SparkSession, data_dir: str, state: str | None = None,
                         dedupe_delay: str | None = None) -> DataFrame:
    """For every line, how many equal lines arrived up to and including it.

    A later call with the same ``state`` folder counts on over the lines that landed since.
    """
    lines = stream_table(spark, data_dir, "line_stream").select("seq", "arrived_at", "value")
    unique = dedupe_stream(lines, ["seq"], "arrived_at", dedupe_delay).select("seq", "value")
    counted = run_keyed(unique, state or run_folder(spark, "running_sum_per_line"), ["value"], "seq",
                        lambda rows: rows.where("fresh"))
    return counted.select("seq", "value", F.col("rn").alias("running_n"))


def sliding_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whole line in the last 9 s, reported every 6 s."""
    return windows.window_agg(lines(spark, data_dir, "arrived_at", "value"), ["value"],
                              "arrived_at", "9 seconds", F.count(F.lit(1)).alias("n"),
                              slide="6 seconds", ends_on_slide=True) \
        .select("window_start", "window_end", "value", "n")


def interval_line_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal lines from the hot collector and all others within one 3 s interval."""
    timed = windows.with_window(lines(spark, data_dir, "arrived_at", "source", "value"),
                                "arrived_at", "3 seconds")
    left = timed.where(F.col("source") == HOT_SOURCE).select(
        "window_start", "value", F.col("seq").alias("left_seq"))
    right = timed.where(F.col("source") != HOT_SOURCE).select(
        "window_start", "value", F.col("seq").alias("right_seq"))
    return left.join(right, ["window_start", "value"]).select(
        "window_start", "value", "left_seq", "right_seq")


def hash_upsert_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every non-empty line into one hash (field = value = the line); read it back."""
    store = run_folder(spark, "line_hash")
    entries = (read_table(spark, data_dir, "line_stream").where(F.length("value") > 0)
               .select(F.col("value").alias("field"), F.col("value").alias("value")).distinct())
    write_keyed_batch(entries, store, 0)
    return read_keyed(spark, store, ["field"], []).select("field", "value")


def line_delivery(spark: SparkSession, data_dir: str, state: str | None = None,
                  dedupe_delay: str | None = None) -> DataFrame:
    """Hand each received line once to an external store, every micro-batch as one transaction; read it back.

    A later call with the same ``state`` folder delivers what came since.  With ``dedupe_delay`` a
    line's ``seq`` is remembered that long after its arrival, else for good.
    """
    out = state or run_folder(spark, "line_delivery")
    stream = dedupe_stream(stream_table(spark, data_dir, "line_stream"), ["seq"], "arrived_at", dedupe_delay)

    def send(batch: DataFrame, batch_id: int) -> None:
        deliver(batch.select("seq", "value"), FolderStore(f"{out}/store"), f"batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(send), f"{out}/_checkpoint")
    return spark.read.schema("seq bigint, value string").parquet(f"{out}/store").select("seq", "value")


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each non-empty line with id ``line---line`` and a constant body; read the index back."""
    index = run_folder(spark, "line_index")
    docs = (read_table(spark, data_dir, "line_stream").where(F.length("value") > 0)
            .select(F.concat_ws("---", "value", "value").alias("doc_id"),
                    F.to_json(F.struct(F.lit("value").alias("key"))).alias("body"))
            .distinct())
    write_keyed_batch(docs, index, 0)
    return read_keyed(spark, index, ["doc_id"], []).select("doc_id", "body")


def fan_in_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agents' event feed and the socket line feed as one feed, duplicates kept."""
    agent = read_table(spark, data_dir, "agent_events").select(
        F.lit("agent").alias("origin"), F.col("received_at").alias("ts"),
        utf8_text("body").alias("body"))
    socket = read_table(spark, data_dir, "line_stream").select(
        F.lit("socket").alias("origin"), F.col("arrived_at").alias("ts"),
        F.col("value").alias("body"))
    return agent.unionByName(socket)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of the last hour, every ten seconds."""
    words = lines(spark, data_dir, "arrived_at", "value") \
        .select("arrived_at", F.explode(whitespace_tokens("value")).alias("word"))
    top = sliding_top_k(words, "word", "arrived_at", k=10, window_seconds=3600, slide_seconds=10)
    return top.select("window_end", "rank", F.col("item").alias("word"), "n")


def line_search_index(spark: SparkSession, data_dir: str, tokenizer=letters_and_digits) -> DataFrame:
    """Each term with the lines that hold it: how often, weighted by how few lines do.

    ``tokenizer`` takes a text and returns its terms; SQL calls it by name.
    """
    register_tokenizer(spark, "line_terms", tokenizer)
    return spark.sql("""
        WITH postings AS (
            SELECT term, seq, count(*) AS times
            FROM (SELECT seq, explode(line_terms(value)) AS term FROM {lines}) GROUP BY term, seq
        ), terms AS (SELECT term, count(*) AS holders FROM postings GROUP BY term)
        SELECT term, seq, times, times * ln((SELECT count(*) FROM {lines}) / holders) AS weight
        FROM postings JOIN terms USING (term)""", lines=lines(spark, data_dir, "value"))
