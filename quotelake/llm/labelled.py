"""Labelled training texts: a bounded, reproducible sample brought to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import bytetext

#: Longer texts take no part in training; every text is scored whole.
LONGEST_TRAINING_TEXT = 200_000
_HASH_RANGE = 1 << 30


def remainder(doc_id: Column | str, divisor: int) -> Column:
    """crc32 of the decimal doc_id modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % divisor


def training_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """About ``rows`` labelled texts and their 0/1 labels, chosen by a hash of doc_id.

    ``usable`` is a condition on doc_id that keeps held-out rows away. Only the chosen
    documents are joined and collected, so the driver's share does not grow with the data.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable).select("doc_id", F.col(label).alias("_label"))
    chance = min(1.0, rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(_HASH_RANGE)) < int(chance * _HASH_RANGE)
    table = (documents.where(chosen & (F.length("text") <= LONGEST_TRAINING_TEXT)).select("doc_id", F.col("text").cast("string").alias("text"))
             .join(known.where(chosen), "doc_id").select("doc_id", "_label", "text").toArrow()
             .sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks())
    texts = [t for chunk in table.column("text").chunks for t in bytetext.texts(chunk)]
    return texts, table.column("_label").to_numpy().astype(np.float64)


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def scored(documents: DataFrame, score: Callable[[np.ndarray], float]) -> DataFrame:
    """(doc_id, score, predicted) for every row; ``score`` takes a text's UTF-8 bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([score(t) for t in bytetext.texts(batch.column("text"))], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
