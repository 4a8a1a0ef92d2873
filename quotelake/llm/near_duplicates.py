"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.75, counted on the full sets. Candidates come from bands of MinHash minima;
the low bits of the minima, packed into four integers, estimate each candidate pair's
similarity by counting equal bits, corrected for bits that agree by chance, and pairs far
below the threshold are discarded before any text is compared.

Large groups never expand into all their pairs. Documents with equal sets count once;
each band bucket compares its members with its first document only; and what is left to
compare afterwards are members of different groups inside one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bytetext
from quotelake.llm.components import connected_components
from quotelake.llm.scratch import broadcast_if_small, materialize

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Estimates of a pair at the threshold stay above this by five standard errors.
LEAST_ESTIMATE = 0.5
#: The same for the longer signatures that tell half-similar texts apart.
FINE_HASHES = 1024
LEAST_FINE_ESTIMATE = 0.67
PLANES = ("p0", "p1", "p2", "p3")
_SLICE = 2048

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, np.uint32)
_FINE_FACTORS = _rng.integers(0, 2**32, FINE_HASHES, np.uint32) | np.uint32(1)
_FINE_SHIFTS = _rng.integers(0, 2**32, FINE_HASHES, np.uint32)
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)

SIGNATURES = "doc_id long, n_shingles long, set_hash long, bands array<long>, p0 long, p1 long, p2 long, p3 long"


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a text: none for a text without words."""
    return np.unique(bytetext.sequence_hashes(bytetext.word_hashes(text), SHINGLE_WORDS))


def _minima(shingles: np.ndarray, factors: np.ndarray = _FACTORS, shifts: np.ndarray = _SHIFTS) -> np.ndarray:
    keys = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lows = [(keys[i:i + _SLICE] * factors + shifts).min(axis=0) for i in range(0, len(keys), _SLICE)]
    return np.minimum.reduce(lows)


def _low_bits(low: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, packed; all of its bits have a part in them.

    The lowest bits of an odd multiple are those of the shingle itself, so unmixed they
    would agree or differ alike under every hash, and mislead for sets of few shingles.
    """
    mixed = (low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed = (mixed ^ (mixed >> np.uint32(12))) * np.uint32(0x297A2D39)
    return np.packbits(np.stack((mixed >> np.uint32(31), mixed >> np.uint32(30) & np.uint32(1))).astype(np.uint8), axis=1)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes, sets = np.zeros(n, np.int64), np.zeros(n, np.int64)
        bands, planes = np.zeros((n, BANDS), np.int64), np.zeros((n, 4), np.int64)
        for i, text in enumerate(bytetext.texts(batch.column("text"))):
            shingles = shingle_set(text)
            if sized := len(shingles):
                low = _minima(shingles)
                sizes[i] = sized
                sets[i] = np.bitwise_xor.reduce(bytetext.mix(shingles + np.uint64(sized))).astype(np.int64)
                keys = (low.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                bands[i] = bytetext.mix(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                planes[i] = _low_bits(low).reshape(-1).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32()), pa.array(bands.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(sets), lists,
                                          *(pa.array(planes[:, k].copy()) for k in range(4))],
                                         ["doc_id", "n_shingles", "set_hash", "bands", *PLANES])


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two signatures (struct columns ``a``, ``b``) from equal 2-bit minima."""
    unequal = [F.bit_count(F.col(f"{a}.p{k}").bitwiseXOR(F.col(f"{b}.p{k}"))
                           .bitwiseOR(F.col(f"{a}.p{k + 2}").bitwiseXOR(F.col(f"{b}.p{k + 2}")))) for k in (0, 1)]
    equal = 1 - (unequal[0] + unequal[1]) / F.lit(float(HASHES))
    return (equal - 0.25) / 0.75


@lru_cache(maxsize=32)
def _recent_set(text: bytes) -> np.ndarray:
    return shingle_set(np.frombuffer(text, np.uint8))


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(bytetext.texts(batch.column("text_a")), bytetext.texts(batch.column("text_b")), strict=True):
            a, b = _recent_set(left.tobytes()), _recent_set(right.tobytes())
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    ids = broadcast_if_small(materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids"))
    texts = materialize(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(_similar, "a long, b long")


def _fine_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in bytetext.texts(batch.column("text")):
            low = _minima(shingle_set(text), _FINE_FACTORS, _FINE_SHIFTS)
            rows.append(_low_bits(low).reshape(-1).view(np.int64).tolist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "fine"])


def _finely_estimated(a: Column, b: Column) -> Column:
    half = FINE_HASHES // 64
    unequal = F.aggregate(F.sequence(F.lit(0), F.lit(half - 1)), F.lit(0), lambda total, i: total + F.bit_count(
        F.get(a, i).bitwiseXOR(F.get(b, i)).bitwiseOR(F.get(a, i + half).bitwiseXOR(F.get(b, i + half)))))
    return (1 - unequal / F.lit(float(FINE_HASHES)) - 0.25) / 0.75


def _pairs_between_groups(members: DataFrame, groups: DataFrame, signed: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a bucket, lie in different groups and may reach the threshold.

    In each bucket the members outside its most frequent group meet all the others; a
    bucket whose members form one group is done. Families of half-similar texts meet in
    many buckets, so their signatures are refined first, and a pair counts only in the
    lowest bucket that both share.
    """
    placed = materialize(members.join(groups, members["doc_id"] == groups["node"], "left")
                         .select("bucket", "doc_id", "bits", F.coalesce("component", "doc_id").alias("group")), "placed")
    mixed = (placed.groupBy("bucket").agg(F.mode("group").alias("main"), F.min("group").alias("lo"), F.max("group").alias("hi"))
             .where("lo <> hi").select("bucket", "main"))
    rest = placed.join(mixed, "bucket")
    ids = broadcast_if_small(materialize(rest.select("doc_id").distinct(), "ids"))
    fine = rows.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_fine_signatures, "doc_id long, fine array<long>")
    profiles = materialize(fine.join(signed.select("doc_id", "bands").dropDuplicates(["doc_id"]), "doc_id"), "profiles")
    rest = materialize(rest.join(profiles, "doc_id"), "mixed")
    x, y = rest.where(F.col("group") != F.col("main")).alias("x"), rest.alias("y")
    close = (F.when(F.col("x.group") == F.col("y.group"), False).when(estimated_similarity("x.bits", "y.bits") < LEAST_ESTIMATE, False)
             .when(_finely_estimated(F.col("x.fine"), F.col("y.fine")) < LEAST_FINE_ESTIMATE, False)
             .otherwise(F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")))
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & close)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks that
    document. Words are split at ASCII white space and compare without regard to the case
    of A-Z; fewer than five words make one shingle. A null or blank text has no shingles,
    is linked with nothing and is kept. A row without doc_id is kept too, with a null
    component. Rows that repeat a doc_id share its component. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(rows.mapInArrow(_signatures, SIGNATURES), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    copies = (filled.select("doc_id", "set_hash", "n_shingles").join(sets, ["set_hash", "n_shingles"])
              .where("doc_id <> first_id").select("doc_id", F.col("first_id").alias("peer")))
    firsts = filled.join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keyed = firsts.select("doc_id", F.struct(*PLANES).alias("bits"), F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min(F.struct("doc_id", "bits")).alias("first"), F.count("*").alias("n")).where("n > 1")
    members = materialize(keyed.join(shared.drop("n"), "bucket"), "buckets")
    to_first = (members.where(F.col("doc_id") != F.col("first.doc_id"))
                .where(estimated_similarity("bits", "first.bits") >= LEAST_ESTIMATE)
                .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = materialize(confirmed(materialize(to_first, "pairs"), rows), "links")

    # What the first comparison left in different groups is compared across them.
    apart = _pairs_between_groups(members, connected_components(links), firsts, rows)
    links = links.union(confirmed(materialize(apart, "pairs"), rows))

    groups = connected_components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(groups, signed["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
