"""Jobs over the landed e-commerce action files (table ``action_log``).

A line is identified by ``(file_name, byte_pos)``; blocks re-shipped by the
collectors appear as identical rows and are counted once.  To keep the
de-duplicating shuffle narrow, lines are parsed and projected first, and only
the key plus the few parsed columns a job needs cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.records import action_category_field, parse_action_line
from eventide.operators.aggregate import (CLICK, category_action_counts, category_clicks,
                                         category_contributions, count_kinds)
from eventide.operators.ordered import keyed_sequence
from eventide.operators.ranking import top_k, top_k_per_group
from eventide.session import run_folder
from eventide.sources.tables import read_table

LINE_KEY = ["file_name", "byte_pos"]

ACTION_COLUMNS = ["file_name", "byte_pos", "event_time", "user_id", "session_id", "page_id",
                  "keyword", "click_category", "click_product", "order_categories",
                  "order_products", "pay_categories", "pay_products", "city_id"]


def valid_actions(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed valid action lines, one per ``(file_name, byte_pos)``, with ``columns``."""
    parsed = parse_action_line(lines).where("valid")
    # Copies of a line are identical rows, so a key-only distinct over the
    # narrow projection removes them with a hash aggregate.
    return parsed.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY]).distinct()


COUNT_INPUT = ["click_category", "order_categories", "pay_categories"]


def category_action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment counts per category over valid, de-duplicated lines."""
    actions = valid_actions(read_table(spark, data_dir, "action_log"), COUNT_INPUT)
    return category_action_counts(actions).select("category", "clicks", "orders", "pays")


def category_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of click actions per category."""
    actions = valid_actions(read_table(spark, data_dir, "action_log"), ["click_category"])
    return category_clicks(actions).select("category", "clicks")


def hot_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest categories: clicks, then orders, then payments, all descending."""
    return hottest(category_action_counts_job(spark, data_dir))


def hottest(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of ``counts`` by clicks, orders and payments, ties to the smaller category."""
    order = [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category")]
    return top_k(counts, order, k).select("rank", "category", "clicks", "orders", "pays")


def click_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines recording a click: field 6 present and not exactly ``-1``; no other checks."""
    lines = read_table(spark, data_dir, "action_log")
    category = action_category_field("value")
    return (lines.where(category.isNotNull() & (category != "-1"))
            .select("file_name", "byte_pos", "value")
            .distinct())


def split_actions(lines: DataFrame) -> DataFrame:
    """Every distinct line with its parsed columns and ``status`` valid or quarantine."""
    parsed = parse_action_line(lines.select("file_name", "byte_pos", "value").distinct())
    return parsed.withColumn(
        "status", F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")))


def parse_action_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type action lines into records; invalid lines go to a quarantine.

    One write, partitioned by status, stores both the typed actions and the
    quarantined raw lines (``file_name``, ``byte_pos``, ``value``).  The job
    returns the typed actions read back.  ``out`` names the output folder (a
    fresh one under the shared root by default); read the quarantine with
    :func:`action_quarantine`.
    """
    out = out or run_folder(spark, "parse_action_lines")
    (split_actions(read_table(spark, data_dir, "action_log"))
     .select(*ACTION_COLUMNS, "value", "status")
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return (spark.read.parquet(out).where(F.col("status") == "valid")
            .select(*ACTION_COLUMNS))


def action_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines written by :func:`parse_action_lines` under ``path``."""
    return (spark.read.parquet(path).where(F.col("status") == "quarantine")
            .select("file_name", "byte_pos", "value"))


def hot_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten hottest categories, the ten sessions with the most clicks on it.

    Ties go to the smaller session id.  The ten categories are a bounded
    list, so they are broadcast to filter the clicks.  Ranking and clicks
    read the same parts of the same lines, so Spark parses and shuffles them once.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"), ["session_id", *COUNT_INPUT])
    parts = category_contributions(actions, "session_id")
    top = hottest(count_kinds(parts)).select(F.col("rank").alias("category_rank"), "category")
    per_session = (parts.where(F.col("kind") == CLICK).join(F.broadcast(top), "category")
                   .groupBy("category_rank", "category", "session_id")
                   .agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_k_per_group(per_session, ["category"], [F.desc("clicks"), F.asc("session_id")], 10,
                             "session_id", rank_col="session_rank")
    return ranked.select("category_rank", "category", "session_rank", "session_id", "clicks")


def page_jump_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of pages visited one right after the other in a session, the
    share of all visits to the first page that went straight on to the second.

    Actions in a session are ordered by action time, then file and byte
    position.  Each action is paired with the one before it in its session;
    sessions are cut into one-hour segments so that even a session holding a
    large share of all actions is ordered by many tasks.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"),
                            ["session_id", "event_time", "page_id"])
    timed = actions.withColumn("_us", F.unix_micros("event_time"))
    steps = keyed_sequence(timed, ["session_id"], "_us", order=["_us", "file_name", "byte_pos"],
                           previous="page_id", prev_col="from_page", width=3_600_000_000)
    pairs = steps.groupBy("from_page", "page_id").agg(F.count(F.lit(1)).alias("n"))
    # Each pair is a jump from its first page and so many visits to its second.
    none = F.lit(None).cast("bigint")
    parts = pairs.select(F.inline(F.array(
        F.struct("from_page", F.col("page_id").alias("to_page"), F.col("n").alias("jumps"), none.alias("seen")),
        F.struct(F.col("page_id").alias("from_page"), none.alias("to_page"), none.alias("jumps"),
                 F.col("n").alias("seen")))))
    totals = parts.groupBy("from_page", "to_page").agg(F.sum("jumps").alias("jumps"), F.sum("seen").alias("seen"))
    visits = F.sum("seen").over(Window.partitionBy("from_page"))
    return (totals.withColumn("visits", visits)
            .where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
            .select("from_page", "to_page", "jumps", "visits",
                    (F.col("jumps") / F.col("visits")).alias("rate")))
