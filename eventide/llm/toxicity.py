"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the model learns a short vector per term; the dot
product of two terms' vectors is the weight of their meeting in one text, so an
insult can count for more beside the mention of a group than alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.texts import labelled_sample, per_text, store

WORD = re.compile(r"[^\W\d_]+")

# Inflected forms share their first letters, so words also count by these beginnings.
BEGINNINGS = (4, 5, 7)

# Words a task remembers the parameters of before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 500_000


def words(text: str | None) -> set[str]:
    """The distinct lower-case letter runs."""
    return set(WORD.findall((text or "").lower()))


def hashed_terms(word: str) -> list[int]:
    """Hashes of a word and its beginnings, as signed 64-bit integers."""
    terms = [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]
    return [(xxh64_intdigest(term) ^ (1 << 63)) - (1 << 63) for term in terms]


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights and interaction vectors of the terms that were told apart by the labels."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, present: list[int]) -> float:
        """Probability of label 1 for a text that holds these terms (by position)."""
        vectors = self.vectors[present]
        pairs = 0.5 * (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum()
        margin = self.bias + self.weights[present].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class Scorer:
    """Scores texts, looking up words seen before."""

    def __init__(self, model: FactorizationMachine):
        self.model = model
        self.known: dict[str, tuple[int, ...]] = {}

    def _positions(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        at = tuple(self.model.terms[t] for t in hashed_terms(word) if t in self.model.terms)
        self.known[word] = at
        return at

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without known terms gets the model's base rate."""
        known, present = self.known, set()
        for word in words(text):
            at = known.get(word)
            if at is None:
                at = self._positions(word)
            if at:
                present.update(at)
        return self.model.probability(sorted(present))


def fit(vocabulary: list[int], texts: list[list[int]], labels: list[int], factors: int = 4,
        epochs: int = 40, rate: float = 0.1, decay: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Train on the terms that each text holds, by Adagrad on the logistic loss."""
    labels = np.asarray(labels, float)
    terms = {term: at for at, term in enumerate(vocabulary)}
    present = np.zeros((len(texts), len(terms)), np.float32)
    for row, text in enumerate(texts):
        present[row, [terms[term] for term in text]] = 1

    random = np.random.default_rng(seed)
    base = np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3)
    bias = np.array([np.log(base / (1 - base))])
    weights, vectors = np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), factors))
    sums = [np.full_like(p, 1e-6) for p in (bias, weights, vectors)]
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            x = present[rows]
            joint = x @ vectors
            margin = bias + x @ weights + 0.5 * (joint ** 2 - x @ vectors ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            steps = (np.array([error.sum()]), x.T @ error + decay * weights,
                     x.T @ (error[:, None] * joint) - (x.T @ error)[:, None] * vectors + decay * vectors)
            for parameter, step, total in zip((bias, weights, vectors), steps, sums):
                total += step ** 2
                parameter -= rate * step / np.sqrt(total)
    return FactorizationMachine(terms, float(bias[0]), weights, vectors)


def telling_terms(sample: DataFrame, most_terms: int, least_texts: int) -> DataFrame:
    """The terms whose presence depends most on the label, by the chi-square statistic.

    The many other terms of a long text would only add up to noise.
    """
    total = sample.agg(F.count("*").alias("texts"), F.avg("label").alias("share"))
    counts = (sample.select(F.explode("terms").alias("term"), "label")
              .groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("positive"))
              .where(F.col("n") >= least_texts))
    expected = F.col("n") * F.col("share")
    strength = (F.col("positive") - expected) ** 2 / (
        expected * (1 - F.col("share")) * (1 - F.col("n") / (F.col("texts") + 1)))
    return (counts.crossJoin(F.broadcast(total)).where("share > 0 and share < 1")
            .orderBy(F.desc(strength), "term").limit(most_terms).select("term"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                       sample_rows: int = 8000, most_terms: int = 2048,
                       least_texts: int = 3) -> FactorizationMachine:
    """Train on at most ``sample_rows`` labelled documents and ``most_terms`` terms."""
    spark = docs.sparkSession
    hashed = per_text(spark, lambda: lambda texts: {"terms": [
        sorted({term for word in words(text) for term in hashed_terms(word)}) for text in texts]},
        "terms array<bigint>")
    sample = store(labelled_sample(docs, labels, doc_id, text, label, sample_rows)
                   .select(hashed("text")["terms"].alias("terms"), "label"), "term_sample")
    vocabulary = [row["term"] for row in telling_terms(sample, most_terms, least_texts).collect()]
    known = F.lit(vocabulary) if vocabulary else F.array().cast("array<bigint>")
    rows = sample.select(F.array_intersect("terms", known).alias("terms"), "label").collect()
    return fit(vocabulary, [row["terms"] for row in rows], [row["label"] for row in rows])


def toxicity_column(spark: SparkSession, model: FactorizationMachine, text: Column) -> Column:
    """Score from 0 to 1 of whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def setup():
        scorer = Scorer(shared.value)
        return lambda texts: {"score": list(map(scorer.score, texts))}

    return per_text(spark, setup, "score double")(text)["score"]
