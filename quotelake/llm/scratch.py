"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.store import shared_folder

#: Rows of a few narrow columns that every task may hold at once, some 30 MB.
BROADCAST_ROWS = 300_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A stored narrow ``table``, marked for broadcast when it is counted to be small.

    A join with it then leaves long texts where they are; a larger one joins by a shuffle.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the cluster's checkpoint folder that nothing else uses."""
    return f"{shared_folder(spark).rstrip('/')}/quotelake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a Parquet table and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and
    gives the next plan true sizes to choose its joins by. The tables stay in the
    checkpoint folder, whose retention the cluster manages.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
