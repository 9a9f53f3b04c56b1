"""Removing passages that repeat within and across documents.

A passage is any run that holds a minimum of words, wherever it begins and ends, so one that
is pasted into the middle of a sentence is found to the word.  One row for each such run would
be one for each word of the corpus.  Each run therefore picks a shorter run inside it, the one
with the smallest hash: equal runs pick equal ones, and neighbours mostly share theirs.  Runs
whose pick stands nowhere else cannot repeat.  Where a pick has the same surroundings
everywhere, all runs around it repeat together and make one row; only the others, mostly at the
edges of passages, are hashed one by one.  Digests are grouped over all documents; the earliest
occurrence stays and the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import per_text, store

WORDS = 20
TEXTS_AT_ONCE = 200

# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its lower case, whether it is white space, whether it is a word of its own."""
    lower, space, single = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, bool), np.zeros(0x110000, bool)
    for code in range(0x1F000):
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
        space[code] = chr(code).isspace()
    for first, last in UNSPACED:
        single[first:last + 1] = [chr(code).isalpha() for code in range(first, last + 1)]
    return lower, space, single


def _mixed(values: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    values = values * np.uint64(factor)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    return values


def run_hashes(hashes: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """One hash for each ``size`` values in a row, joined from runs of 1, 2, 4... values."""
    count = len(hashes) - size + 1
    result, done, width = np.zeros(count, np.uint64), 0, 1
    while True:
        if size & width:
            result = _mixed(result, factor) + hashes[done:done + count]
            done += width
        if done == size:
            return _mixed(result, factor)
        hashes = _mixed(_mixed(hashes[:-width], factor) + hashes[width:], factor)
        width *= 2


class Runs:
    """All runs of ``size`` words in some texts, in order, and the groups that share a pick.

    Words are parted by white space; a letter of a script without spaces begins a word.
    ``starts``, ``ends`` (in characters), ``owner`` (which text), ``high`` and ``low`` (digest)
    have one entry for each run, ``group`` the number of its group; ``first`` and ``last`` are the
    runs at the ends of each group and ``pick`` the hash of what they picked.
    """

    def __init__(self, texts: list[str | None], size: int):
        lower, space, single = _characters()
        texts = [text or "" for text in texts]
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        blank = space[codes]
        begins = single[codes] | ~blank & np.append(True, blank[:-1])
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(~blank & np.append(blank[1:] | begins[1:], True)) + 1
        borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
        owner = np.searchsorted(borders, starts, side="right") - 1
        at = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:]) if len(owner) >= size else starts[:0]
        self.owner = owner[at]
        self.starts = starts[at] - borders[self.owner]
        self.ends = ends[at + size - 1] - borders[self.owner]
        if not len(at):
            self.high = self.low = self.pick = np.empty(0, np.uint64)
            self.group = self.first = self.last = at
            return
        # A word's hash is the sum of its characters', each mixed with its place in the word.
        inner = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
        letters = _mixed((inner.astype(np.uint64) << np.uint64(21)) + lower[codes[starts[0]:]])
        letters[blank[starts[0]:]] = 0
        words = _mixed(np.add.reduceat(letters, starts - starts[0]))
        self.high, self.low = run_hashes(words, size)[at], run_hashes(words, size, 0xD6E8FEB86659FD93)[at]
        short = (size + 1) // 2
        shorter = run_hashes(words, short)
        picked = at + sliding_window_view(shorter, size - short + 1).argmin(axis=1)[at]
        changes = np.diff(picked, prepend=-1) != 0
        self.group, self.first = np.cumsum(changes) - 1, np.flatnonzero(changes)
        self.last = np.append(self.first[1:], len(at)) - 1
        self.pick = shorter[picked[self.first]]


def _rows(ids: pa.Array, owner: np.ndarray, starts: np.ndarray, ends: np.ndarray, high: np.ndarray,
          low: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owner)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)),
         pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], ["doc_id", "start", "end", "high", "low"])


def _digests(docs: DataFrame, least_words: int, grouped: bool) -> DataFrame:
    """``doc_id, start, end, high, low`` of the runs in ``doc_id, text``.

    ``grouped``: one row for the runs that share a pick, ``high`` for the pick and ``low`` for
    all of the runs.  Otherwise one for each run of the groups that begin at one of ``places``.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, TEXTS_AT_ONCE) for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                runs, ids = Runs(part.column("text").to_pylist(), least_words), part.column("doc_id")
                if not len(runs.owner):
                    continue
                owner, starts = runs.owner[runs.first], runs.starts[runs.first]
                if grouped:
                    yield _rows(ids, owner, starts, runs.ends[runs.last], runs.pick,
                                np.add.reduceat(runs.high, runs.first))
                    continue
                places = part.column("places")
                wanted = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
                chosen = np.isin((owner << 32) + starts, (wanted << 32) + places.flatten().to_numpy())[runs.group]
                yield _rows(ids, runs.owner[chosen], runs.starts[chosen], runs.ends[chosen],
                            runs.high[chosen], runs.low[chosen])

    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "start int, end int, high bigint, low bigint")


def removed_spans(edges: list) -> list[dict]:
    """What to cut, given the starts and ends of a text's repeated runs: first of those whose
    earliest occurrence is elsewhere, then of those whose earliest is here.

    The former go, but for parts that also lie in one of the latter, so every repeated run
    stays whole in one place.
    """
    at = np.unique(np.concatenate(edges)).astype(int)

    def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        opened, closed = (np.bincount(np.searchsorted(at, x), minlength=len(at)) for x in (starts, ends))
        return np.cumsum(opened - closed) > 0

    gone = covered(*edges[:2]) & ~covered(*edges[2:])
    turns = at[np.flatnonzero(np.diff(gone, prepend=False))].tolist()
    return [{"start": start, "end": end} for start, end in zip(turns[::2], turns[1::2])]


def remove_repeats(docs: DataFrame, doc_id: str, text: str, least_words: int = WORDS) -> DataFrame:
    """The documents that lose a passage: ``doc_id, text, removed, first_doc_ids``.

    ``text`` is what remains, ``removed`` holds the ``start`` and ``end`` of each cut in the
    original, in characters, and ``first_doc_ids`` the documents where the passages stay.  The
    earliest occurrence is the one in the smallest id, then the smallest offset.  All other
    documents are as they should be.  Null texts hold no passage; rows with a null id are left
    alone; rows that share an id count as one document.
    """
    spark = docs.sparkSession

    merge = per_text(spark, lambda: lambda lists: {"cuts": list(map(removed_spans, lists))},
                     "cuts array<struct<start: int, end: int>>")
    source = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Made twice, as storing one row for every few words takes more disk than all later steps.
    groups = _digests(source, least_words, grouped=True)
    shared = store(groups.groupBy("high").agg(F.count("*").alias("n"), (F.min("low") == F.max("low")).alias("alike"))
                   .where("n > 1").drop("n"), "shared_picks")
    found = store(groups.join(shared, "high").select(*groups.columns, "alike"), "shared_runs")
    places = found.where("not alike").groupBy("doc_id").agg(F.collect_set("start").alias("places"))
    single = store(_digests(source.join(places, "doc_id"), least_words, grouped=False), "single_runs")
    units = found.where("alike").drop("alike").unionByName(single)
    # Stored, so that the join below reads plain rows on both sides and Spark can split a
    # passage that very many documents share.
    repeated = store(units.groupBy("high", "low")
                     .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                     .where("n > 1").drop("n"), "repeated_passages")
    here = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.start") == F.col("start"))
    spans = store(units.join(repeated, ["high", "low"])
                  .select("doc_id", "start", "end", here.alias("here"), F.col("first.doc_id").alias("first_id")),
                  "repeated_spans")
    edges = spans.groupBy("doc_id").agg(
        F.array(*[F.collect_list(F.when(F.col("here") == first, F.col(edge)))
                  for first in (False, True) for edge in ("start", "end")]).alias("edges"),
        F.collect_set(F.when(~F.col("here"), F.col("first_id"))).alias("first_doc_ids")) \
        .where(F.size("first_doc_ids") > 0)
    cuts = store(edges.select("doc_id", "first_doc_ids", merge("edges")["cuts"].alias("removed"))
                 .where(F.size("removed") > 0), "cuts")
    # What stays lies between the end of one cut and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length("text")))
    rest = F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(
        F.col("text"), start + 1, end - start)), "")
    return source.join(cuts, "doc_id").select("doc_id", rest.alias("text"), "removed", "first_doc_ids")
