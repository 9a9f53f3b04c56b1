"""Grouped counts and averages that keep partial (map-side) aggregation.

Every aggregate here is a built-in expression, so Spark combines rows per
partition before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK, ORDER, PAY = 0, 1, 2


def category_contributions(actions: DataFrame, *keep: str) -> DataFrame:
    """One ``(category, kind)`` row per counted action part, after the columns ``keep``.

    A click contributes its clicked category, and every id in the ordered or
    paid category lists contributes one order or one payment.
    """
    def tagged(arr: Column, kind: int) -> Column:
        return F.transform(F.coalesce(arr, F.array().cast("array<bigint>")),
                           lambda c: F.struct(c.alias("category"), F.lit(kind).alias("kind")))

    click = F.when(F.col("click_category").isNotNull(),
                   F.array(F.struct(F.col("click_category").alias("category"),
                                    F.lit(CLICK).alias("kind"))))
    parts = F.concat(F.coalesce(click, F.array().cast("array<struct<category:bigint,kind:int>>")),
                     tagged(F.col("order_categories"), ORDER),
                     tagged(F.col("pay_categories"), PAY))
    return actions.select(*keep, F.inline(parts))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one grouped pass."""
    return count_kinds(category_contributions(actions))


def count_kinds(parts: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category from :func:`category_contributions`."""
    return (parts.groupBy("category")
            .agg(F.count_if(F.col("kind") == CLICK).alias("clicks"),
                 F.count_if(F.col("kind") == ORDER).alias("orders"),
                 F.count_if(F.col("kind") == PAY).alias("pays")))


def category_clicks(actions: DataFrame) -> DataFrame:
    """Number of click actions per clicked category."""
    return (actions.where(F.col("click_category").isNotNull())
            .groupBy(F.col("click_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def truncated_average(column: str) -> Column:
    """Mean as ``sum div count`` over non-null values: truncates toward zero, null on none.

    Both parts are mergeable, so the average is computed with partial
    aggregation like any built-in aggregate.
    """
    c = f"`{column}`"
    return F.expr(f"sum({c}) div nullif(count({c}), 0)")


def range_label(value: Column, lo: float = 16.2, hi: float = 37.2) -> Column:
    """``normal`` when ``lo < value < hi`` (both bounds strict), else ``abnormal``."""
    inside = (value > F.lit(lo)) & (value < F.lit(hi))
    return F.when(inside, F.lit("normal")).otherwise(F.lit("abnormal"))


def range_counts(df: DataFrame, value: str, lo: float = 16.2, hi: float = 37.2) -> DataFrame:
    """Job-wide counts of readings inside and outside the open interval ``(lo, hi)``."""
    label = range_label(F.col(value), lo, hi)
    return df.agg(F.count_if(label == "normal").alias("normal"),
                  F.count_if(label == "abnormal").alias("abnormal"))


def map_with_setup(df: DataFrame, setup, fn, schema: str, teardown=None) -> DataFrame:
    """Map batches of rows with per-task setup and teardown.

    ``setup()`` runs once per task before the first batch (for example to open
    a connection or load a model); ``fn(resource, batch)`` maps each pandas
    batch; ``teardown(resource)`` runs after the last batch, even on failure.
    """
    from eventide.session import ship_package

    ship_package(df.sparkSession)

    def run(batches):
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)
