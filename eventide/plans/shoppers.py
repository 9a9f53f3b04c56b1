"""What shoppers do over time: jobs over the landed action files for product and user reports.

All of them read valid action lines only, and a line shipped twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.records import parse_action_line
from eventide.operators.ranking import top_k_per_group
from eventide.operators.sinks import read_keyed
from eventide.plans.actions import valid_actions
from eventide.plans.streams import keyed_store_writer
from eventide.session import run_folder, wide_partitions
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import dedupe_stream, run_available


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked products of each area (ties to the smaller product id).

    Clicks are counted per city first, so the join with the city table moves counts, not clicks.
    Clicks from unknown cities and from cities without an area are left out.
    """
    clicks = valid_actions(read_table(spark, data_dir, "action_log"), ["click_product", "city_id"])
    per_city = (clicks.where(F.col("click_product").isNotNull())
                .groupBy("city_id", F.col("click_product").alias("product"))
                .agg(F.count(F.lit(1)).alias("clicks")))
    areas = read_table(spark, data_dir, "cities").where(F.col("area").isNotNull()).select("city_id", "area")
    per_area = per_city.join(areas, "city_id").groupBy("area", "product").agg(F.sum("clicks").alias("clicks"))
    return top_k_per_group(per_area, ["area"], [F.desc("clicks"), F.asc("product")], 10, "product") \
        .select("area", "rank", "product", "clicks")


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others found in most of its sessions (ties to the smaller id).

    A session holds the products clicked, ordered or paid in it.  Each pair is
    counted once, smaller id first, and turned round after counting.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"),
                            ["session_id", "click_product", "order_products", "pay_products"])
    none = F.array().cast("array<bigint>")
    named = F.concat(F.array("click_product"), F.coalesce("order_products", none), F.coalesce("pay_products", none))
    baskets = (actions.select("session_id", F.explode(named).alias("product"))
               .where(F.col("product").isNotNull()).distinct())
    # A session's pairs weigh far more than its rows, by which Spark would merge partitions.
    baskets = baskets.repartition(wide_partitions(spark), "session_id")
    others = baskets.select("session_id", F.col("product").alias("related"))
    pairs = (baskets.join(others, "session_id").where(F.col("product") < F.col("related"))
             .groupBy("product", "related").agg(F.count(F.lit(1)).alias("sessions")))
    both_ways = pairs.select("sessions", F.inline(F.array(
        F.struct(F.col("product").alias("product"), F.col("related").alias("related")),
        F.struct(F.col("related").alias("product"), F.col("product").alias("related")))))
    dealt = both_ways.repartition(wide_partitions(spark), "product")
    return top_k_per_group(dealt, ["product"], [F.desc("sessions"), F.asc("related")], 10, "related") \
        .select("product", "rank", "related", "sessions")


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the users who clicked it, those who then ordered it, and those who then paid.

    An order counts from the user's first click on, a payment from the first such order on.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"),
                            ["user_id", "event_time", "click_category", "order_categories", "pay_categories"]) \
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    none = F.array().cast("array<bigint>")

    def steps(categories, step: str):
        return F.transform(F.coalesce(categories, none), lambda c: F.struct(c.alias("category"), F.lit(step).alias("step")))

    events = actions.select("user_id", "event_time", F.inline(F.concat(
        steps(F.array("click_category"), "click"), steps(F.col("order_categories"), "order"),
        steps(F.col("pay_categories"), "pay")))).where(F.col("category").isNotNull())
    user = ["user_id", "category"]
    # First click and last payment settle two of the steps; only orders need the time in between.
    bounds = (events.groupBy(*user)
              .agg(F.min(F.when(F.col("step") == "click", F.col("event_time"))).alias("first_click"),
                   F.max(F.when(F.col("step") == "pay", F.col("event_time"))).alias("last_pay"))
              .where(F.col("first_click").isNotNull()))
    orders = (events.where(F.col("step") == "order").join(bounds.select(*user, "first_click"), user)
              .where(F.col("event_time") >= F.col("first_click"))
              .groupBy(*user).agg(F.min("event_time").alias("first_order")))
    return (bounds.join(orders, user, "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("clicked"), F.count("first_order").alias("ordered"),
                 F.count_if(F.col("last_pay") >= F.col("first_order")).alias("paid")))


def daily_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first-visit day come back on each later day.

    A user's active days are a set no longer than the calendar of the files;
    copies of a line cannot change it, so none are removed.
    """
    actions = parse_action_line(read_table(spark, data_dir, "action_log")).where("valid")
    users = actions.groupBy("user_id").agg(F.collect_set(F.to_date("event_time")).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = (active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset"))
              .agg(F.count(F.lit(1)).alias("users")))
    # Every user of a cohort is active on its first day.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size) \
        .select("cohort_day", "day_offset", "users", "cohort_size", (F.col("users") / F.col("cohort_size")).alias("share"))


def daily_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, clicks, orders and payments per day and area, with totals per day, per area and overall.

    In a total, ``all_days`` or ``all_areas`` is true and the column summed over is null; an area
    that is null otherwise is that of cities without one.  Lines are added up per user and city
    first, so the totals count users from rows far fewer than the lines.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"), [
        "event_time", "user_id", "city_id", "click_category", "order_categories", "pay_categories"])
    counts = ["clicks", "orders", "pays"]
    per_city = actions.groupBy(F.to_date("event_time").alias("day"), "city_id", "user_id").agg(
        *[F.count(c).alias(n) for c, n in zip(["click_category", "order_categories", "pay_categories"], counts)])
    areas = read_table(spark, data_dir, "cities").groupBy("city_id").agg(F.min("area").alias("area"))
    day, area, user = (F.col(c) for c in ("day", "area", "user_id"))
    per_user = per_city.join(areas, "city_id", "left").groupingSets(
        [[day, area, user], [day, user], [area, user], [user]], day, area, user).agg(
            (F.grouping("day") == 1).alias("all_days"), (F.grouping("area") == 1).alias("all_areas"),
            *[F.sum(n).alias(n) for n in counts])
    return per_user.groupBy("day", "area", "all_days", "all_areas").agg(
        F.count(F.lit(1)).alias("visitors"), *[F.sum(n).alias(n) for n in counts])


def search_keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search keyword, its searches and sessions, and the sessions that clicked, ordered or paid after it.

    A step counts from the session's first search for the keyword on, so the session's last click,
    order and payment settle it.
    """
    actions = valid_actions(read_table(spark, data_dir, "action_log"), [
        "event_time", "session_id", "keyword", "click_category", "order_categories", "pay_categories"])
    steps = {"clicked": "click_category", "ordered": "order_categories", "paid": "pay_categories"}
    searched = actions.groupBy("session_id", "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.min("event_time").alias("first_search"),
        *[F.max(F.when(F.col(c).isNotNull(), F.col("event_time"))).alias(step) for step, c in steps.items()])
    # One row for each keyword of a session, and one for its lines without a keyword.
    session = Window.partitionBy("session_id")
    reached = searched.select("keyword", "searches", *[
        (F.max(step).over(session) >= F.col("first_search")).alias(step) for step in steps])
    return reached.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(step).alias(step) for step in steps])


def user_visits(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's visits, which end where the user pauses for more than ``pause_minutes``.

    Lines less than a pause apart always share a visit, so the lines of one slot, a pause long,
    are added up first.  Only the slots are put in order, and a user has no more of them than
    the calendar, however many lines the user has.
    """
    pause = pause_minutes * 60_000_000
    actions = valid_actions(read_table(spark, data_dir, "action_log"),
                            ["event_time", "user_id", "page_id", "pay_categories"]).where("user_id is not null")
    slot = F.floor(F.unix_micros("event_time") / F.lit(pause)).alias("slot")
    pages = actions.groupBy("user_id", slot, "page_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("actions"), F.max(F.col("pay_categories").isNotNull()).alias("paid"))
    slots = pages.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    rested = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > pause
    starts = (slots.withColumn("opens", F.when(F.coalesce(rested, F.lit(True)), F.col("first")))
              .select("user_id", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("visit_start")))
    visit = ["user_id", "visit_start"]
    return (pages.join(starts, ["user_id", "slot"]).groupBy(*visit, "page_id")
            .agg(F.max("last").alias("last"), F.sum("actions").alias("actions"), F.max("paid").alias("paid"))
            .groupBy(*visit)
            .agg(F.max("last").alias("visit_end"), F.sum("actions").alias("actions"),
                 F.count(F.lit(1)).alias("pages"), F.max("paid").alias("paid"))
            .select(*visit, "visit_end", "actions", "pages", "paid"))


def activity_totals(lines: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Running totals per user over a stream of landed action lines, each line once."""
    valid = parse_action_line(lines).where("valid").select(
        "file_name", "byte_pos", "event_time", "user_id", F.col("click_category").isNotNull().alias("click"),
        F.col("order_categories").isNotNull().alias("order"), F.col("pay_categories").isNotNull().alias("pay"))
    return (dedupe_stream(valid, ["file_name", "byte_pos"], "event_time", dedupe_delay)
            .groupBy("user_id")
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("actions"), F.count_if("click").alias("clicks"),
                 F.count_if("order").alias("orders"), F.count_if("pay").alias("pays")))


def user_activity_totals(spark: SparkSession, data_dir: str, state: str | None = None,
                         dedupe_delay: str | None = None) -> DataFrame:
    """One row per user with first and last visit and action counts, kept up to date as files land.

    A later call with the same ``state`` folder adds what landed since.  Line
    keys are remembered so that a copy in a later call counts nothing; a
    ``dedupe_delay`` bounds that memory, and lines later than it are dropped.
    """
    out = state or run_folder(spark, "user_activity_totals")
    totals = activity_totals(stream_table(spark, data_dir, "action_log"), dedupe_delay)
    run_available(totals.writeStream.outputMode("update").foreachBatch(keyed_store_writer(f"{out}/totals")),
                  f"{out}/_checkpoint")
    return read_keyed(spark, f"{out}/totals", ["user_id"], []).select(
        "user_id", "first_seen", "last_seen", "actions", "clicks", "orders", "pays")
