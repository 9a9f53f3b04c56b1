"""Near-duplicate detection with SimHash fingerprints.

Each bit of a fingerprint is the majority vote of a document's hashed word
shingles, so similar texts differ in few bits.  Two fingerprints that differ in at
most ``d`` bits agree on at least 3 of ``d + 3`` blocks of bits (the pigeonhole
principle), so they meet in a join on some three blocks; the distance is then
verified.  Equal fingerprints take part once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from eventide.llm.components import components
from eventide.llm.texts import per_text, store

SHARED_BLOCKS = 3


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit majority vote of the hashed shingles, signed; no words give 0.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of
    fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxh64_digest(run, 42) for run in runs]), np.uint8).reshape(-1, 8)
    votes = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(spark: SparkSession, text: Column, shingle: int) -> Column:
    def setup():
        return lambda texts: {"bits": [fingerprint(text, shingle) for text in texts]}
    return per_text(spark, setup, "bits bigint")(text)["bits"]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _choices(max_bits: int) -> list[tuple[int, list[int]]]:
    """For each choice of shared blocks: their mask, and the single bits outside of it."""
    parts = max_bits + SHARED_BLOCKS
    cuts = [64 * k // parts for k in range(parts + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [(_signed(mask), [_signed(1 << bit) for bit in range(64) if not mask >> bit & 1])
            for mask in masks]


def linked_fingerprints(prints: DataFrame, max_bits: int = 2, small_bucket: int = 50) -> DataFrame:
    """Links ``(a, b)``, ``a > b``, that connect all distinct fingerprints within ``max_bits`` (1 or 2).

    Buckets of up to ``small_bucket`` fingerprints compare their pairs.  Larger ones
    would have too many, so there every fingerprint is entered under itself and each
    fingerprint one bit away: two that differ in two bits share such an entry.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    choices = _choices(max_bits)
    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(mask)) for mask, _ in choices])
    entries = store(prints.select("bits", F.posexplode(keys).alias("choice", "key")), "bit_blocks")
    sizes = entries.groupBy("choice", "key").count().where("count > 1")
    shared = entries.join(sizes, ["choice", "key"])
    few, many = (shared.where(F.col("count") <= small_bucket), shared.where(F.col("count") > small_bucket))

    other = few.select("choice", "key", F.col("bits").alias("b"))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("b")))
    close = (few.join(other, ["choice", "key"]).where((F.col("bits") > F.col("b")) & (distance <= max_bits))
             .select(F.col("bits").alias("a"), "b"))

    flips = F.element_at(F.lit([free for _, free in choices]), F.col("choice") + 1)
    around = many.select("bits", F.explode(F.concat(
        F.array("bits"), F.transform(flips, lambda bit: F.col("bits").bitwiseXOR(bit)))).alias("entry"))
    if max_bits == 2:
        centres = around.groupBy("entry").agg(F.min("bits").alias("b"))
    else:
        centres = many.select(F.col("bits").alias("entry"), F.col("bits").alias("b")).distinct()
    near = around.join(centres, "entry").where("bits > b").select(F.col("bits").alias("a"), "b")
    return close.unionByName(near).distinct()


def near_copies(docs: DataFrame, doc_id: str, text: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to.  Texts without words
    (null, empty, blank) share the fingerprint 0.  Rows with a null id take part; where all
    of a component are null, so is its id.  Other columns are not read.
    """
    spark = docs.sparkSession
    rows = store(docs.select(F.col(doc_id).alias("doc_id"),
                             fingerprint_column(spark, F.col(text), shingle).alias("bits")), "fingerprints")
    prints = store(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = components(linked_fingerprints(prints, max_bits))
    rooted = prints.join(roots.withColumnRenamed("a", "bits"), "bits", "left") \
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.join(smallest, "root").select("bits", "component_id")
    return rows.join(labelled, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
