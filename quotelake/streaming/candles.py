"""Daily candles as a stateful Structured Streaming aggregate.

The history loader writes, per micro-batch, the rows it newly inserted (the change
log, written once per batch). A second streaming query reads that log as a file
stream and aggregates it by symbol and one-day window of market time, in update
mode with no watermark: every micro-batch emits the candles whose day received new
rows, with their running low, high, open, close and mean, and these are upserted
into the stored candle table. The state holds one row per candle. Because the change
log holds each history row exactly once, a late quote updates its day's candle as if
it had been on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.exact import exact_mean
from quotelake.operators.gold import candle_order
from quotelake.plans.maintain import STOCK_HISTORY, upsert_snapshot
from quotelake.sources.store import QuoteStore

WINDOW_CANDLES = "window_candles"


def change_log_stream(spark: SparkSession, store: QuoteStore) -> DataFrame:
    """New stock history rows, as a file stream over the change log folders."""
    return spark.readStream.schema(STOCK_HISTORY.stored_schema).parquet(store.path(f"{STOCK_HISTORY.name}_changes"))


def daily_candle_aggregate(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: one candle per symbol and one-day window of market time."""
    rows = changes.where(F.col("market_timestamp").isNotNull()).withColumn("_key", candle_order())
    day = F.window("market_timestamp", "1 day")
    return rows.groupBy("symbol", day.alias("_day")).agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min_by("current_price", "_key").alias("candle_open"),
        F.max_by("current_price", "_key").alias("candle_close"),
        exact_mean("current_price").alias("trend_line"),
    ).select("symbol", F.to_date(F.col("_day.start")).alias("candle_time"), "candle_low", "candle_high",
             "candle_open", "candle_close", "trend_line")


def keep_daily_candles(store: QuoteStore, changes: DataFrame, checkpoint: str, available_now: bool = True):
    """Run the candle aggregate, upserting the updated candles after every micro-batch."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        upsert_snapshot(store, WINDOW_CANDLES, batch, ("symbol", "candle_time"), schemas.STOCK_CANDLES)

    writer = (daily_candle_aggregate(changes).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def window_candles(store: QuoteStore) -> DataFrame:
    return store.read_snapshot(WINDOW_CANDLES, schemas.STOCK_CANDLES)
