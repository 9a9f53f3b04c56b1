"""Grouping spelling variants: words one letter apart, where one form is far more common.

Two words that differ by one inserted, deleted or replaced letter agree on the first half of the
shorter one or on its last half, so they meet in a bucket of words with that half.  Within a
bucket the vocabulary is an index of bit sets: for each position and letter, the words that have
it there, 64 words to a machine word.  A query word runs along its letters once and keeps two
kinds of sets: the words that agree so far, and those that agree but for one error.  An extra or a
missing letter shows as agreement with the next or the previous position.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import store
from eventide.session import ship_package

# Words of a bucket compared in one task; a larger bucket is compared block by block.
BLOCK = 8_192
# Bucket entries handed to Python at once.
CELL = 100_000
# Pairs of a query word and 64 index words that take their steps together.
PAIRS_AT_ONCE = 1 << 17

# Size of an index, in sets, up to which the sets of all positions are kept while queries run.
SETS_KEPT = 1 << 23

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def word_counts(docs: DataFrame, text: str, letters: str, least_length: int, least_count: int,
                change=lambda word: word) -> DataFrame:
    """``word, n``: how often each run of ``letters`` stands in the texts, A-Z in lower case.

    ``change`` may alter each word before it is counted, also by other columns of its row.  Words of
    fewer code points than ``least_length`` or fewer occurrences than ``least_count`` are left out.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text), capitals, capitals.lower()), F.lit(f"[{letters}]+"), F.lit(0))
    words = docs.select("*", F.explode(runs).alias("_word")).where(F.length("_word") >= least_length)
    return (words.select(change(F.col("_word")).alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _bits(slots: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Bit sets by key: each slot's bit is set in the set of its key."""
    sets = np.zeros(size, np.uint64)
    np.bitwise_or.at(sets, keys, ONE << (slots & 63).astype(np.uint64))
    return sets


def near_words(length: int, half: int, by_end: bool, queries: np.ndarray, query_bucket: np.ndarray,
               index: np.ndarray, index_length: np.ndarray, index_bucket: np.ndarray,
               letters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query word of ``length`` letters: the number of near words and the first one's place, or -1.

    ``queries`` and ``index`` hold letter numbers, one row per word; ``index`` is sorted by bucket.
    Each near pair counts in one bucket only: the one for half of its shorter word, and
    in a bucket of ends only where the beginnings differ.
    """
    count, best = np.zeros(len(queries), np.int64), np.full(len(queries), len(index))
    low, high = np.searchsorted(index_bucket, query_bucket), np.searchsorted(index_bucket, query_bucket, "right")
    slots = np.arange(len(index))
    slices = len(index) // 64 + 1
    lengths = [_bits(slots[index_length == size], slots[index_length == size] // 64, slices)
               for size in (length - 1, length, length + 1)]

    def having(position: int) -> np.ndarray:
        """Sets of the words by slice and by letter at this position."""
        if not 0 <= position < index.shape[1]:
            return np.zeros(slices * letters, np.uint64)
        known = index[:, position] >= 0
        return _bits(slots[known], slots[known] // 64 * letters + index[known, position], slices * letters)

    if length * slices * letters <= SETS_KEPT:
        having = cache(having)

    # Each query meets the slices that its bucket spans.
    first, spans = low // 64, np.where(high > low, (high - 1) // 64 - low // 64 + 1, 0)
    ends = np.cumsum(spans)
    cuts = [0, *(np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)) + 1), len(queries)]
    for start, end in zip(cuts, cuts[1:]):
        query = np.repeat(np.arange(start, end), spans[start:end])
        piece = np.arange(len(query)) + np.repeat((first - ends + spans)[start:end], spans[start:end])
        piece += (ends - spans)[start] if len(query) else 0
        below, above = np.maximum(low[query] - 64 * piece, 0), np.maximum(64 * (piece + 1) - high[query], 0)
        # Words that agree so far; then those with a letter replaced, one letter more, one letter less.
        same = (ALL << below.astype(np.uint64)) & (ALL >> above.astype(np.uint64))
        longer, replaced, shorter, begins_alike = same, np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
        for at in range(length):
            cell = piece * letters + queries[query, at]
            agree = having(at)[cell]
            shorter = (shorter & having(at - 1)[cell]) | same
            replaced = (replaced & agree) | (same & ~agree)
            same = same & agree
            longer = (longer & having(at + 1)[cell]) | same
            if at + 1 == half and by_end:
                begins_alike = same
        if half == 0 and by_end:
            break  # words this short all meet in the bucket of beginnings
        near = (longer & lengths[2][piece]) | (shorter & lengths[0][piece])
        if length // 2 == half:
            near |= replaced & lengths[1][piece]
        near &= ~begins_alike
        found = np.flatnonzero(near)
        near, query, piece = near[found], query[found], piece[found]
        np.add.at(count, query, np.bitwise_count(near).astype(np.int64))
        np.minimum.at(best, query, 64 * piece + np.bitwise_count((near & -near) - ONE))
    return count, np.where(count > 0, best, -1)


def compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, near, near_n`` for the query words of some buckets that have near words there."""
    # By bucket, the most frequent word first: the first near word found is then the one wanted.
    cell = cell.sort_values("word", kind="stable")
    cell = cell.iloc[np.lexsort((-cell["n"], cell["bucket"]))]
    words, counts = cell["word"].to_numpy(object), cell["n"].to_numpy()
    bucket, is_query, is_index = (cell[name].to_numpy() for name in ("bucket", "is_query", "is_index"))
    half, by_end = cell["half"].to_numpy(), cell["by_end"].to_numpy()
    size = np.fromiter(map(len, words), np.int64, len(words))
    known, number = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)
    start = np.cumsum(size) - size

    def spelled(rows: np.ndarray) -> np.ndarray:
        """Letter numbers of these words, one row per word, filled up with -1."""
        width = np.arange(size[rows].max(initial=0))
        inside = width < size[rows, None]
        return np.where(inside, number[np.where(inside, start[rows, None] + width, 0)], -1)

    found = []
    for h, end, length in sorted(set(zip(half.tolist(), by_end.tolist(), size.tolist()))):
        here = (half == h) & (by_end == end)
        rows = np.flatnonzero(here & is_query & (size == length))
        others = np.flatnonzero(here & is_index & (abs(size - length) <= 1))
        if len(rows) and len(others):
            n_near, best = near_words(length, h, end, spelled(rows), bucket[rows], spelled(others), size[others],
                                      bucket[others], len(known))
            hit = n_near > 0
            near = others[best[hit]]
            found.append(pd.DataFrame({"word": words[rows[hit]], "n_near": n_near[hit], "near": words[near],
                                       "near_n": counts[near]}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})


def nearest_forms(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, near, near_n``: near words of each distinct word of ``words`` (``word, n``) that has any.

    ``near`` is the most frequent near word, of equal ones the first by code point.
    """
    ship_package(words.sparkSession)
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")))
    keys = F.flatten(F.transform(halves, lambda h: F.array(
        F.struct(h.alias("half"), F.lit(False).alias("by_end"), F.left(F.col("word"), h).alias("key")),
        F.struct(h.alias("half"), F.lit(True).alias("by_end"), F.right(F.col("word"), h).alias("key")))))
    entries = words.select("word", "n", F.explode(keys).alias("k")).select(
        "word", "n", "k.half", "k.by_end", F.xxhash64("k").alias("bucket"))
    sizes = entries.groupBy("bucket").count().where("count > 1")

    # A large bucket is dealt into blocks, and each block of queries meets each block of the index.
    blocks, own = F.ceil(F.col("count") / block), F.pmod(F.xxhash64("word"), F.ceil(F.col("count") / block))
    both = F.array(F.struct("bucket", F.lit(True).alias("is_query"), F.lit(True).alias("is_index")))
    others = F.sequence(F.lit(0).cast("bigint"), blocks - 1)
    split = F.concat(
        F.transform(others, lambda b: F.struct(F.xxhash64("bucket", own, b).alias("bucket"),
                                               F.lit(True).alias("is_query"), F.lit(False).alias("is_index"))),
        F.transform(others, lambda b: F.struct(F.xxhash64("bucket", b, own).alias("bucket"),
                                               F.lit(False).alias("is_query"), F.lit(True).alias("is_index"))))
    cells = max(1, 3 * words.count() // CELL)
    placed = entries.join(sizes, "bucket").select(
        "word", "n", "half", "by_end", F.explode(F.when(blocks == 1, both).otherwise(split)).alias("c")) \
        .select("word", "n", "half", "by_end", "c.*", F.pmod("c.bucket", F.lit(cells)).alias("cell"))
    found = placed.groupBy("cell").applyInPandas(compare_cell, "word string, n_near bigint, near string, near_n bigint")
    first = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")) \
        .select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.rarity")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms`` (``word, form``): the last form that is reached from it.

    A form is more frequent than its word, so there are no circles.  Each round
    doubles the way that is followed at once.
    """
    reached = store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while reached.where("moved").limit(1).count():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = store(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
    return reached.select("word", "root")


def group_variants(words: DataFrame, times: int = 10, block: int = BLOCK) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``; no word twice, none null).

    A word's ``form`` is its most frequent near word, if that occurs at least ``times``
    as often; ``root`` is where following the forms ends, the word itself if it has none.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    words = store(words.select("word", "n"), "vocabulary")
    chosen = F.col("near_n") >= times * F.col("n")
    found = store(words.join(nearest_forms(words, block), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("near")).alias("form"),
        F.when(chosen, F.col("near_n")).alias("form_n")), "spelling_forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def drop_letter(word: Column, draw: Column, one_in: int) -> Column:
    """``word`` without one code point, picked by ``draw``, where ``one_in`` divides ``draw``: made-up misspellings."""
    at = F.pmod(draw, F.length(word)).cast("int")
    cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(draw % one_in == 0, cut).otherwise(word)
