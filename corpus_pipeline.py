"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept and the folder
of input tables; it returns documents of the same columns, and the last one the packing.
Documents are told apart by doc_id: rows without one are left out at the first stage, and of
rows that share one a single row stays after near-duplicate removal.
``run`` writes each stage's result to the cluster's shared folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import benchmark_matches
from quotelake.llm.lines import without_repeated_lines
from quotelake.llm.near_duplicates import near_duplicates
from quotelake.llm.packing import pack_documents
from quotelake.llm.scratch import materialize
from quotelake.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a doc_id that are not predicted to be toxic."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs.where("doc_id is not null"), scores.where("predicted = 1"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that held nothing else is gone."""
    left = without_repeated_lines(docs).where(r"size(removed_lines) = 0 or text rlike '\\S'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and one row of every document."""
    kept = _without(docs, near_duplicates(docs).where("not kept"))
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return _without(kept, repeated).unionByName(one_each.select("row.*"))


def reject_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", reject_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packing."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
