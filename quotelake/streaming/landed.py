"""Refreshing histories and dashboards from the raw store that a landing stream fills.

The landing stream commits its files to a log; a second stream reads that log, so only
whole landed batches are taken, each once. Within a batch the first valid arrival of a
key wins, by the records' time and place in their topic, and stored keys stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import REASON, decode_json
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.operators import clean, history
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, apply_batch, run_together
from quotelake.sources.bronze import FEED_REASON, FEED_SCHEMAS
from quotelake.sources.store import QuoteStore
from quotelake.streaming.history import BATCH, JOB, query_id

LANDED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("object_key", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("timestamp", T.TimestampType()), T.StructField("feed", T.StringType()),
    T.StructField("ingest_date", T.DateType())])
QUARANTINE = "landed_quarantine"


def landed_stream(spark: SparkSession, path: str) -> DataFrame:
    """The records of a landed raw store; all that are committed arrive in one micro-batch."""
    return spark.readStream.schema(LANDED).option("maxFileAge", "36500d").parquet(path)


@dataclass
class LandedBatchWriter:
    """``foreachBatch`` body: apply newly landed records of both feeds, at the same time.

    Records that do not decode, or fail a check, go to the quarantine with their payload and
    the first reason. Its partitions, like every other write, belong to one query and batch.
    """

    store: QuoteStore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        job = query_id(batch)
        run_together(*(lambda feed=feed: self._apply(batch, feed, batch_id, job) for feed in (STOCK_FEED, CRYPTO_FEED)))

    def _apply(self, batch: DataFrame, feed: str, batch_id: int, job: str) -> None:
        records = batch.where(F.col("feed") == feed).select(F.struct("timestamp", "partition", "offset").alias("arrival"), "object_key", "payload")
        decoded = decode_json(records, "payload", FEED_SCHEMAS[feed]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            reason = F.coalesce(REASON, FEED_REASON[feed]())
            rejects = decoded.where(reason.isNotNull()).select("arrival.*", "object_key", "payload", reason.alias("reason"))
            tags = {"feed": F.lit(feed), JOB: F.lit(job), BATCH: F.lit(batch_id)}
            self.store.overwrite_partitions(QUARANTINE, rejects.withColumns(tags), list(tags))
            messages = decoded.where(F.col(REASON).isNull())
            if feed == STOCK_FEED:
                table, rows = STOCK_HISTORY, history.silver_stocks(clean.stage_stocks(messages, carry=("arrival",)), arrival="arrival")
            else:
                table, rows = CRYPTO_HISTORY, history.silver_crypto(clean.stage_crypto(messages, carry=("arrival",)), arrival="arrival")
            apply_batch(self.store, table, rows, batch_id, job=job)
        finally:
            decoded.unpersist()
