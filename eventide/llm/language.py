"""Language identification with string kernels.

Two texts are alike when they contain the same character n-grams: the blended
spectrum kernel counts the n-grams of lengths 1 to 3 that are present in both,
divided by the geometric mean of their own counts.  A few landmark windows stand
for the kernel's feature space (Nystroem's method), and kernel ridge regression
fits one scorer per language against the rest.  Scoring a batch of windows is
two matrix products.  A text is scored in windows of fixed length over its whole
extent, so long texts are as easy to tell apart as short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import per_text

UNDETERMINED = "und"
RESULT = "lang_pred string, score double"

WINDOW = 512        # characters scored together
LONGEST_GRAM = 3
GRAM_BITS = 13      # n-grams are hashed to 2**13 presence flags
ROWS_AT_ONCE = 256  # windows in one matrix product
SHARPNESS = 6.0     # turns regression outputs (1 for the language, -1 for others) into shares


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def windows(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case windows with all but letters blanked, and the letters in each; without letters none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(letters[codes], codes, 32).astype(np.uint32)
    padded = np.pad(codes, (0, -len(codes) % WINDOW), constant_values=32).reshape(-1, WINDOW)
    counts = (padded != 32).sum(axis=1)
    return padded[counts > 0], counts[counts > 0]


def presence(codes: np.ndarray) -> np.ndarray:
    """One row of n-gram flags per window, scaled to unit length."""
    flags = np.zeros((len(codes), 1 << GRAM_BITS), np.float32)
    flat, rows = flags.reshape(-1), (np.arange(len(codes)) << GRAM_BITS)[:, None]
    gram = np.zeros_like(codes)
    for n in range(LONGEST_GRAM):
        gram = gram[:, :codes.shape[1] - n] * np.uint32(0x01000193) + codes[:, n:] + np.uint32(1)
        flat[rows + ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS))] = 1
        gram = gram[:, :-1]
    return flags / np.sqrt(flags.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark windows' n-gram flags and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        return (presence(codes) @ self.landmarks.T) @ self.weights + self.offsets

    def predict(self, texts: list[str | None], letters: np.ndarray) -> tuple[list[str], list[float]]:
        """Each text's language and its share of the evidence, from 0 to 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        found = [windows(text, letters) for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(counts) for _, counts in found])
        totals = np.zeros((len(texts), len(self.languages)))
        if len(owner):
            codes = np.concatenate([codes for codes, _ in found])
            counts = np.concatenate([counts for _, counts in found])
            for at in range(0, len(codes), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                np.add.at(totals, owner[part], self.outputs(codes[part]) * counts[part, None])
            totals /= np.maximum(np.bincount(owner, counts, len(texts)), 1)[:, None]
        shares = np.exp(SHARPNESS * (totals - totals.max(axis=1, keepdims=True)))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        known = np.isin(np.arange(len(texts)), owner)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, shares.max(axis=1), 0.0).tolist())


def fit(texts: list[str], languages: list[str], landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on the windows of labelled texts.

    Landmarks are dealt to the languages in turn, at least four for each, so rare ones have theirs.  Without any
    letters to learn from, the model has no languages.
    """
    letters = _letter_table()
    found = [windows(text, letters)[0] for text in texts]
    names = sorted({name for name, rows in zip(languages, found) if len(rows)})
    if not names:
        nothing = np.empty((0, 0), np.float32)
        return LanguageModel([], nothing, nothing, nothing)
    codes = np.concatenate(found)
    number = {name: k for k, name in enumerate(names)}
    labels = np.repeat([number.get(name, 0) for name in languages], [len(rows) for rows in found])
    turn = np.empty(len(labels), int)
    for k in range(len(names)):
        turn[labels == k] = np.arange((labels == k).sum())
    marks = presence(codes[np.lexsort((labels, turn))[:max(landmarks, 4 * len(names))]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    solid = values > 1e-6 * values.max()
    to_features = vectors[:, solid] / np.sqrt(values[solid])
    share = 1 / np.bincount(labels)[labels] / len(names)  # each language weighs the same
    # Sums over all windows, one batch at a time: only they grow with the landmarks.
    size = to_features.shape[1]
    products, mean = np.zeros((size, size)), np.zeros(size)
    by_language = np.zeros((len(names), size))
    for at in range(0, len(codes), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        features = (presence(codes[part]) @ marks.T) @ to_features
        weighted = features * share[part, None]
        products += weighted.T @ features
        mean += weighted.sum(axis=0)
        np.add.at(by_language, labels[part], weighted)
    # Targets are 1 for a window's language and -1 for the others.
    goal = np.full(len(names), 2 / len(names) - 1)
    against = 2 * by_language.T - mean[:, None] - np.outer(mean, goal)
    solved = np.linalg.solve(products - np.outer(mean, mean) + ridge * np.eye(size), against)
    return LanguageModel(names, marks, (to_features @ solved).astype(np.float32), goal - mean @ solved)


def fit_language_model(docs: DataFrame, text: str, lang: str, per_language: int = 1600,
                       sample_windows: int = 60_000) -> LanguageModel:
    """Fit on a bounded sample of the rows that have a text and a language.

    Windows are drawn from anywhere in the texts by a hash: about ``per_language`` from each
    language, or fewer where there are so many languages that they would exceed ``sample_windows``.
    Every language is learned.  Where no row has both letters and a language, the model has no
    languages and every text is ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")) \
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    size = F.ceil(F.length("text") / WINDOW)
    counts = labelled.groupBy("lang").agg(F.sum(size).alias("windows")).collect()
    if not counts:
        return fit([], [])
    most = min(per_language, max(sample_windows // len(counts), 1))
    shares = docs.sparkSession.createDataFrame(
        [(row["lang"], most / row["windows"]) for row in counts], "lang string, share double")
    places = F.filter(F.sequence(F.lit(0).cast("bigint"), size - 1), lambda at: F.pmod(
        F.xxhash64("text", at), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    # One row per language, as many as the model itself holds.
    sample = (labelled.join(F.broadcast(shares), "lang").select("lang", "text", F.explode(places).alias("at"))
              .select("lang", F.substring(F.col("text"), (F.col("at") * WINDOW + 1).cast("int"), F.lit(WINDOW))
                      .alias("text"))
              .orderBy(F.xxhash64("text"), "lang").limit(2 * most * len(counts)).collect())
    return fit([row["text"] for row in sample], [row["lang"] for row in sample])


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang_pred, score)`` of whole texts.

    A null text, or one without letters, is ``und`` with score 0, and so is every
    text where the model has no languages.
    """
    shared = spark.sparkContext.broadcast(model)

    def setup():
        letters = _letter_table()

        def predict(texts):
            found = [shared.value.predict(texts[at:at + 500], letters) for at in range(0, len(texts), 500)]
            return {"lang_pred": [x for names, _ in found for x in names],
                    "score": [x for _, scores in found for x in scores]}
        return predict

    return per_text(spark, setup, RESULT)(text)
