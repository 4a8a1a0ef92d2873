"""Text quality by a logistic regression over hashed word n-grams.

Words and runs of punctuation are tokens, with their case kept, so that shouting, symbol
noise and table debris are features of their own. Single tokens and pairs are hashed into
one weight table. Training follows the regularised leader, one text at a time, which
leaves the weights of uninformative features at exactly zero; scoring is a sparse dot
product of a text's token shares with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bytetext
from quotelake.llm.labelled import remainder, scored, sigmoid, training_sample

BUCKET_BITS = 20
TRAINING_ROWS = 10_000
HELD_OUT = (3, 1)
PASSES = 3
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.1
#: Shares of a text's tokens are small numbers; this brings them to the order of one.
_SCALE = 10.0

# Kinds of byte: 0 white space, 1 letters, digits and non-ASCII, 2 punctuation.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[bytetext.WHITESPACE] = 0
_KINDS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
#: A token followed by itself is one feature, whatever the token.
_REPEATED = bytetext.MULTIPLIER


def token_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of every token and of every pair of neighbours, repeats included."""
    tokens = bytetext.span_hashes(text, *bytetext.runs(_KINDS[text]))
    pairs = bytetext.sequence_hashes(tokens, 2) if len(tokens) > 1 else tokens[:0]
    pairs[tokens[1:] == tokens[:-1]] = _REPEATED
    return (np.concatenate((tokens, pairs)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights per bucket and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: np.ndarray) -> float:
        buckets = token_buckets(text)
        margin = _SCALE * self.weights[buckets].mean(dtype=np.float64) if len(buckets) else 0.0
        return float(sigmoid(self.intercept + margin))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Follow-the-regularised-leader updates over the texts, ``PASSES`` times, in a fixed random order."""
    size = 1 << BUCKET_BITS
    sums, squares = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the intercept
    rows = []
    for text in texts:
        buckets, counts = np.unique(token_buckets(text), return_counts=True)
        rows.append((np.append(buckets, size), np.append(counts * (_SCALE / max(1, counts.sum())), 1.0)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= _L1, 0, (np.sign(z) * _L1 - z) / ((_BETA + np.sqrt(squares[at])) / _ALPHA + _L2))

    order = np.random.default_rng(6)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            slope = (sigmoid(now @ values) - labels[i]) * values
            grown = np.sqrt(squares[at] + slope**2)
            sums[at] += slope - (grown - np.sqrt(squares[at])) / _ALPHA * now
            squares[at] += slope**2
    fitted = weights(slice(None))
    return QualityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents`` (doc_id, text).

    The model learns from a sample of about ``TRAINING_ROWS`` rows of ``labels`` (doc_id,
    quality) outside the held-out third; other columns are never read. ``score`` is the
    chance of good quality, ``predicted`` is 1 from a half on. A null or empty text has no
    tokens and gets the base rate; a row with a null doc_id counts as not held out.
    Without any usable label every score is a half.
    """
    divisor, value = HELD_OUT
    model = fit(*training_sample(documents, labels, "quality", remainder("doc_id", divisor) != value, TRAINING_ROWS))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 4 MB whatever the data
    held_out = F.coalesce(remainder("doc_id", divisor) == value, F.lit(False))
    return scored(documents, lambda text: shared.value.score(text)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all stored documents."""
    return quality_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
