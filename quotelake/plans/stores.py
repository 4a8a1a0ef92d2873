"""Stored dashboard tables across refreshes, and incremental daily summaries.

The two-refresh jobs split a feed's messages at arrival number ``split_seq`` (by
default the middle of the seq range): refresh 1 computes a dashboard dataset from the
earlier messages and stores it, refresh 2 computes it from all messages and upserts it
by key. The result is the stored table, which keeps rows that the newer snapshot no
longer has, as the dashboard sees them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import utc_date
from quotelake.operators import clean, gold, history, replay, summary
from quotelake.plans.maintain import upsert_snapshot
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore, fresh_store


def middle_seq(messages: DataFrame) -> Column:
    """Scalar subquery: the middle of the arrival-number range."""
    return messages.select(((F.min("seq") + F.max("seq")) / 2).cast("long")).scalar()


def _stock_history(messages: DataFrame) -> DataFrame:
    return history.silver_stocks(clean.stage_stocks(messages))


def _crypto_history(messages: DataFrame) -> DataFrame:
    return history.silver_crypto(clean.stage_crypto(messages))


def two_refreshes(store: QuoteStore, messages: DataFrame, split_seq: Column, name: str,
                  build: Callable[[DataFrame], DataFrame], compute: Callable[[DataFrame], DataFrame],
                  keys: tuple[str, ...], schema) -> DataFrame:
    """Store ``compute`` over messages before ``split_seq``, upsert it over all; read back."""
    upsert_snapshot(store, name, compute(build(messages.where(F.col("seq") < split_seq))), keys, schema)
    upsert_snapshot(store, name, compute(build(messages)), keys, schema)
    return store.read_snapshot(name, schema)


def _stock_job(name, compute, keys, schema):
    def job(spark: SparkSession, root: str, split_seq: Column | None = None,
            store_root: str | None = None) -> DataFrame:
        store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, name)
        messages = tables.stock_ticks(spark, root)
        split = split_seq if split_seq is not None else middle_seq(messages)
        return two_refreshes(store, messages, split, name, _stock_history, compute, keys, schema)
    return job


def _crypto_job(name, compute, keys, schema):
    def job(spark: SparkSession, root: str, split_seq: Column | None = None,
            store_root: str | None = None) -> DataFrame:
        store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, name)
        messages = tables.coin_ticks(spark, root)
        split = split_seq if split_seq is not None else middle_seq(messages)
        return two_refreshes(store, messages, split, name, _crypto_history, compute, keys, schema)
    return job


store_stock_kpi = _stock_job("gold_stocks_kpi", gold.stock_kpi, ("symbol",), schemas.STOCK_KPI)
store_stock_kpi.__doc__ = "Stored stock KPI table after two keyed-upsert refreshes."
store_stock_treemap = _stock_job("gold_stocks_treemap", gold.stock_treemap, ("symbol",), schemas.STOCK_TREEMAP)
store_stock_treemap.__doc__ = "Stored stock treemap after two refreshes; stale symbols keep their rows."
store_stock_candles = _stock_job("gold_stocks_candles", gold.stock_candles, ("symbol", "candle_time"),
                                 schemas.STOCK_CANDLES)
store_stock_candles.__doc__ = "Stored candle table after two refreshes; candles out of the window are kept."
store_crypto_kpi = _crypto_job("gold_crypto_kpi", gold.crypto_kpi, ("crypto",), schemas.CRYPTO_KPI)
store_crypto_kpi.__doc__ = "Stored coin KPI table after two keyed-upsert refreshes."
store_crypto_treemap = _crypto_job("gold_crypto_treemap", gold.crypto_treemap, ("crypto",), schemas.CRYPTO_TREEMAP)
store_crypto_treemap.__doc__ = "Stored coin treemap after two refreshes; stale coins keep their rows."


def store_stock_candles_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored candle table after one refresh per poll day over the whole poll window.

    The outcome of all those refreshes is upserted at once: candles that an earlier call
    stored are replaced or kept, never deleted.
    """
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "store_stock_candles_daily")
    candles = replay.daily_refreshed_candles(_stock_history(tables.stock_ticks(spark, root)))
    upsert_snapshot(store, "gold_stocks_candles", candles, ("symbol", "candle_time"), schemas.STOCK_CANDLES)
    return store.read_snapshot("gold_stocks_candles", schemas.STOCK_CANDLES)


def _stored_summary(spark: SparkSession, root: str, split_seq: Column | None, store: QuoteStore) -> DataFrame:
    """The stored per-day stock summary after a first load and one refresh of touched days.

    The summary is first stored from the messages before ``split_seq``; the later
    messages then touch some (symbol, market day) pairs, which alone are recomputed
    from the whole history and replaced.
    """
    messages = tables.stock_ticks(spark, root)
    split = split_seq if split_seq is not None else middle_seq(messages)
    name, schema = "stock_daily_summary", schemas.STOCK_DAILY_SUMMARY
    store.replace(name, summary.stock_daily_summary(_stock_history(messages.where(F.col("seq") < split))))
    arrivals = clean.stage_stocks(messages.where(F.col("seq") >= split)).where(F.col("symbol").isNotNull())
    touched = arrivals.select("symbol", utc_date("market_timestamp").alias("trade_date")).distinct()
    refreshed = summary.refresh_summary(store.read_snapshot(name, schema), _stock_history(messages), touched,
                                        "symbol", "market_timestamp", summary.stock_daily_summary)
    store.replace(name, refreshed)
    return store.read_snapshot(name, schema)


def merge_daily_summaries(spark: SparkSession, root: str, split_seq: Column | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Volatility per symbol from a stored daily summary refreshed only on touched days."""
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "merge_daily_summaries")
    return summary.volatility_from_summary(_stored_summary(spark, root, split_seq, store), "symbol")


def stock_summary_treemap(spark: SparkSession, root: str, split_seq: Column | None = None,
                          store_root: str | None = None) -> DataFrame:
    """The stock treemap from the stored daily summary alone, refreshed only on touched days."""
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "stock_summary_treemap")
    return gold.present(summary.treemap_from_summary(_stored_summary(spark, root, split_seq, store), "symbol"), "symbol")
