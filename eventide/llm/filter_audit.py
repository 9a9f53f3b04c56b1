"""How a chain of document filters interacts, for every order in which it could run.

Which filters a document fails is one mask of bits, and the mask alone decides what happens
at each step of each order.  So every mask has an integer with one wide field per order and
step.  Adding up the integers of a part's documents counts all steps of all orders at once,
and no field can overflow into the next.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import store
from eventide.session import ship_package

FIELD_BYTES = 8  # holds any count of rows

# What can happen to a document at a step; several may hold at once.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")

RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


@cache
def steps(filters: str) -> list[tuple[str, int]]:
    """Every order of the filters with every step from 1, in the order of the fields."""
    return [("".join(order), step) for order in permutations(filters) for step in range(1, len(filters) + 1)]


@cache
def packed_outcomes(filters: str) -> dict[str, list[int]]:
    """For each outcome and mask of failed filters: 1 in the field of each step where it holds."""
    bit = {name: 1 << at for at, name in enumerate(filters)}
    packed = {outcome: [0] * (1 << len(filters)) for outcome in OUTCOMES}
    for at, (order, step) in enumerate(steps(filters)):
        field = 1 << 8 * FIELD_BYTES * at
        this, earlier = bit[order[step - 1]], sum(bit[name] for name in order[:step - 1])
        for mask in range(1 << len(filters)):
            holds = {"kept": not mask & (earlier | this), "removed": mask & this and not mask & earlier,
                     "redundant": mask & this and mask & earlier, "unique_fails": mask == this}
            for outcome in OUTCOMES:
                packed[outcome][mask] += field if holds[outcome] else 0
    return packed


def unpack(total: int, fields: int) -> np.ndarray:
    """The counts that a sum of packed integers holds, one per field."""
    return np.frombuffer(total.to_bytes(FIELD_BYTES * fields, "little"), "<i8")


def step_counts(filters: str, masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from ``mask, n, good, toxic``: documents by mask,
    and how many of them are good and toxic."""
    packed, order_steps = packed_outcomes(filters), steps(filters)

    def counts(outcome: str, column: str) -> np.ndarray:
        return unpack(sum(int(n) * packed[outcome][mask] for mask, n in zip(masks["mask"], masks[column])),
                      len(order_steps))

    rows = pd.DataFrame(order_steps, columns=["filter_order", "step"])
    for outcome in OUTCOMES:
        rows[outcome] = counts(outcome, "n")
    rows["good_lost"], rows["toxic_lost"] = counts("removed", "good"), counts("removed", "toxic")
    judge = [order[step - 1] for order, step in order_steps]
    rows["shapley"] = rows["removed"].groupby(judge).transform("sum")
    return rows


def audit_filters(rows: DataFrame, part: str, failures: dict[str, Column], good: Column,
                  toxic: Column) -> DataFrame:
    """Per part, order of the filters and step: what the filter at that step does.

    ``failures`` maps each filter's letter to its failure condition; a null condition, like a
    null ``good`` or ``toxic``, counts as false.  ``kept`` counts the documents left after the step,
    ``removed`` those that go there, ``redundant`` those that fail it but are gone already,
    ``unique_fails`` those that no other filter would catch, ``good_lost`` and ``toxic_lost`` the
    removed ones with that mark, ``shapley`` the filter's removals over all orders.  A null
    part counts as the empty string; without rows there are no parts.
    """
    ship_package(rows.sparkSession)
    filters = "".join(failures)
    mask = sum((F.when(failed, 1 << at).otherwise(0) for at, failed in enumerate(failures.values())), F.lit(0))
    counts = rows.select(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask"),
                         good.alias("good"), toxic.alias("toxic")) \
        .groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"),
                                     F.count_if("toxic").alias("toxic"))

    def count_steps(masks: pd.DataFrame) -> pd.DataFrame:
        # A part has one row per mask at most, whatever its number of documents.
        found = step_counts(filters, masks)
        found.insert(0, "part", masks["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(count_steps, RESULT)


def mark_later_copies(docs: DataFrame, doc_id: str, digest: str) -> DataFrame:
    """``docs`` with ``is_copy``: whether a row of smaller id has the same digest; a null id comes last.

    The first id of each digest is joined back by digest and id, so the rows of
    a very frequent text spread over the tasks.
    """
    firsts = docs.groupBy(digest).agg(F.min(doc_id).alias("_first")).select(
        F.col(digest).alias("_digest"), "_first", F.lit(False).alias("_later"))
    first_row = F.col(digest).eqNullSafe(F.col("_digest")) & F.col(doc_id).eqNullSafe(F.col("_first"))
    return docs.join(firsts, first_row, "left").withColumn("is_copy", F.coalesce("_later", F.lit(True))) \
        .drop("_digest", "_first", "_later")


def text_measures(docs: DataFrame, doc_id: str, text: str, part: str) -> DataFrame:
    """``doc_id, part, digest, n_words, n_distinct, n_chars, n_capitals, has_symbols`` of whole texts.

    Stored, as the texts are read once only.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    return store(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(part).alias("part"), F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(whole).alias("n_chars"), F.regexp_count(whole, F.lit("[A-Z]")).alias("n_capitals"),
        whole.rlike(r"[#$%&*|]").alias("has_symbols")), "text_measures")
