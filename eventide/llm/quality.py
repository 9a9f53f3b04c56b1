"""Quality scores from compression.

Text compresses best with a dictionary of text like it.  One zstandard
dictionary is built from texts labelled good and one from texts labelled bad;
the difference between the two compressed sizes, per byte, tells which group a
text resembles.  A logistic fit on labelled texts turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import labelled_sample, per_text

BLOCK = 512                # bytes compressed together, so that each block leans on the dictionary
DICTIONARY_BYTES = 64_000
LEVEL = 3


def blocks(text: str | None) -> list[bytes]:
    """The whole text in blocks; an empty text is one empty block."""
    data = (text or "").encode()
    return [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)] or [b""]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample blocks; their own bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")


class SizeDifference:
    """Compares compressed sizes under the dictionaries of good and of bad text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compress = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False,
                write_checksum=False, write_dict_id=False).compress)

    def measure(self, text: str | None) -> tuple[float, float, float]:
        """Size with the bad dictionary less that with the good one, normalised in three ways: per
        byte of the whole text, per byte in the block that looks worst, and per compressed byte."""
        parts = blocks(text)
        good, bad = (np.fromiter(map(len, map(compress, parts)), float) for compress in self.compress)
        size = np.maximum(np.fromiter(map(len, parts), float), 1)
        # A short last block weighs as a whole one, or its few bytes could decide.
        worst = ((bad - good) / np.maximum(size, min(BLOCK, size.sum()))).min()
        return (bad.sum() - good.sum()) / size.sum(), worst, (bad.sum() - good.sum()) / (bad.sum() + good.sum())


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        margin = self.weights[0] + (measures - self.centre) / self.scale @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def calibrate(good: bytes, bad: bytes, measures: np.ndarray, labels: np.ndarray,
              ridge: float = 1e-2) -> QualityModel:
    """Logistic regression on the measures, by Newton's method.

    Without labels of both kinds every text gets the same score: the share of label 1 among
    the labels, from 0.001 to 0.999, or 0.5 where there are none.
    """
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
        return QualityModel(good, bad, np.zeros(3), np.ones(3), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(measures)), (measures - centre) / scale])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (labels - p) - ridge * weights)
    return QualityModel(good, bad, centre, scale, weights)


def _measures(spark: SparkSession, good: bytes, bad: bytes):
    def setup():
        difference = SizeDifference(good, bad)
        return lambda texts: dict(zip(("whole", "worst", "relative"),
                                      zip(*map(difference.measure, texts), strict=True)))
    return per_text(spark, setup, "whole double, worst double, relative double")


def fit_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                      sample_rows: int = 8000, sample_blocks: int = 8000,
                      blocks_per_text: int = 8) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents.

    The dictionaries see at most ``sample_blocks`` blocks for each label, up to ``blocks_per_text`` from
    anywhere in a text; calibration sees whole texts.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, doc_id, text, label, sample_rows)
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(BLOCK))
    drawn = F.slice(F.array_sort(F.transform(starts, lambda at: F.struct(
        F.xxhash64(at, "text").alias("draw"), F.substring(F.col("text"), at, F.lit(BLOCK)).alias("block")))),
        1, blocks_per_text)
    pieces = sample.select("label", F.inline(drawn)).where("block != ''")
    good, bad = (build_dictionary([row["block"].encode() for row in pieces.where(F.col("label") == kind)
                                   .orderBy("draw", "block").limit(sample_blocks).collect()])
                 for kind in (1, 0))
    rows = sample.select(_measures(spark, good, bad)("text").alias("m"), "label") \
        .select("m.*", "label").toPandas()
    return calibrate(good, bad, rows[["whole", "worst", "relative"]].to_numpy(), rows["label"].to_numpy())


def quality_column(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def setup():
        difference = SizeDifference(shared.value.good, shared.value.bad)
        return lambda texts: {"score": shared.value.probability(
            np.array([difference.measure(text) for text in texts]).reshape(-1, 3))}

    return per_text(spark, setup, "score double")(text)["score"]
