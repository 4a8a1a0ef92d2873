"""Toxic text by character n-grams weighted with naive Bayes log-count ratios.

Every distinct four- and five-byte sequence of a lower-cased text is one feature. Its
value is the log ratio of how often toxic and other training texts contain it; a logistic
regression is then fitted over those values. A few abusive words decide the score of a
long text, because features count once per text and common ones are worth nearly nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bytetext
from quotelake.llm.labelled import remainder, scored, sigmoid, training_sample

GRAM_BYTES = (4, 5)
BUCKET_BITS = 22
TRAINING_ROWS = 10_000
HELD_OUT = (5, 0)
_SMOOTHING = 1.0
#: Features found in fewer training texts, or about as often in both classes, are dropped.
_LEAST_TEXTS = 3
_LEAST_RATIO = 1.0
_FIT_STEPS = 150
_RATE = 0.3
_RIDGE = 1e-4


def gram_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of every n-gram of a text, repeats included."""
    padded = np.concatenate(([32], bytetext.LOWER[text], [32])).astype(np.uint64)
    padded[bytetext.WHITESPACE[padded.astype(np.uint8)]] = 32
    found = []
    for n in GRAM_BYTES:
        if len(padded) >= n:
            packed = padded[:len(padded) - n + 1].copy()
            for k in range(1, n):
                packed = (packed << np.uint64(8)) | padded[k:len(padded) - n + 1 + k]
            found.append(((packed + np.uint64(n)) * bytetext.MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    """Weights per bucket (log-count ratio times fitted coefficient) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: np.ndarray) -> float:
        buckets = gram_buckets(text)
        telling = np.unique(buckets[self.weights[buckets] != 0])
        return float(sigmoid(self.intercept + self.weights[telling].sum(dtype=np.float64)))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit on texts with 0/1 labels; with one class only, the score is that class's share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, intercept = np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(weights, intercept)
    # The n-grams are hashed twice rather than kept: those of all texts take ten times the memory of the texts.
    held = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels.astype(int), strict=True):
        held[label, np.unique(gram_buckets(text))] += 1
    totals = held.sum(axis=1, dtype=np.int64) + _SMOOTHING
    ratio = np.zeros(1 << BUCKET_BITS, np.float32)
    frequent = np.flatnonzero(held[0] + held[1] >= _LEAST_TEXTS)
    ratio[frequent] = np.log((held[1, frequent] + _SMOOTHING) / totals[1]) - np.log((held[0, frequent] + _SMOOTHING) / totals[0])
    ratio[np.abs(ratio) < _LEAST_RATIO] = 0
    del held, frequent

    rows = [row[ratio[row] != 0] for row in (np.unique(gram_buckets(t)) for t in texts)]
    columns, places = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    values = ratio[columns][places]
    coefficients, seen = np.zeros(len(columns)), np.full(len(columns), 1e-8)
    seen_intercept = 1e-8
    for _ in range(_FIT_STEPS):
        margins = intercept + np.bincount(owner, values * coefficients[places], len(rows))
        error = (sigmoid(margins) - labels) / len(rows)
        slope = np.bincount(places, error[owner] * values, len(columns)) + _RIDGE * coefficients
        seen += slope**2
        coefficients -= _RATE * slope / np.sqrt(seen) * 0.1
        seen_intercept += error.sum() ** 2
        intercept -= _RATE * error.sum() / np.sqrt(seen_intercept)
    weights[columns] = ratio[columns] * coefficients
    return ToxicityModel(weights, float(intercept))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents`` (doc_id, text).

    The model learns from a sample of about ``TRAINING_ROWS`` rows of ``labels`` (doc_id,
    toxic) outside the held-out fifth; other columns are never read. ``score`` is the
    chance that the text is toxic, ``predicted`` is 1 from a half on. Null and empty texts
    get a score like any other; a row with a null doc_id counts as not held out. Without
    any usable label every score is a half.
    """
    divisor, value = HELD_OUT
    model = fit(*training_sample(documents, labels, "toxic", remainder("doc_id", divisor) != value, TRAINING_ROWS))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 16 MB whatever the data
    held_out = F.coalesce(remainder("doc_id", divisor) == value, F.lit(False))
    return scored(documents, lambda text: shared.value.score(text)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of all stored documents."""
    return toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
