"""Connected components of a large set of links, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import store


def _smallest(links: DataFrame) -> DataFrame:
    """For each ``a`` the smallest of itself and its ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _relink(links: DataFrame) -> DataFrame:
    """One round: first link larger neighbours, then smaller ones, to the smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    down = (both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    lowest = _smallest(down)
    return (down.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(a, root)`` for every node but the roots, where ``root`` is the component's smallest node.

    ``links`` has non-null columns ``a > b``.  Each round points nodes at ever smaller
    neighbours until every component is a star around its smallest node; the
    number of rounds grows with the logarithm of the longest path.  A node with very many
    links costs no more than one with few, since only minima are taken.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                               F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())

    links = store(links.select("a", "b").distinct(), "links")
    before = state(links)
    while before[0]:
        links = store(_relink(links), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select("a", F.col("b").alias("root"))
