"""Batch jobs from the decoded message tables to staging, quarantine and history.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import clean, history
from quotelake.operators.history import STOCK_MARKET_KEY
from quotelake.sources import tables
from quotelake.sources.store import stored


def stage_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Stock messages with a usable price and poll time, renamed, times in UTC, not deduplicated."""
    return clean.stage_stocks(tables.stock_ticks(spark, root))


def stage_crypto(spark: SparkSession, root: str) -> DataFrame:
    """Coin messages with a usable price and update time, times in UTC, not deduplicated."""
    return clean.stage_crypto(tables.coin_ticks(spark, root))


def stock_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored table of stock messages that may not enter the history, each with the first failed check."""
    return stored(spark, "stock_rejects", clean.stock_rejects(tables.stock_ticks(spark, root)), store_root)


def crypto_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored table of coin messages that may not enter the history, each with the first failed check."""
    return stored(spark, "crypto_rejects", clean.crypto_rejects(tables.coin_ticks(spark, root)), store_root)


def silver_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock history: one row per (symbol, fetched_at), first valid arrival wins."""
    return history.silver_stocks(clean.stage_stocks(tables.stock_ticks(spark, root)))


def silver_crypto(spark: SparkSession, root: str) -> DataFrame:
    """Typed coin history: one row per (crypto, last_updated_at), first valid arrival wins."""
    return history.silver_crypto(clean.stage_crypto(tables.coin_ticks(spark, root)))


def silver_stocks_market_key(spark: SparkSession, root: str) -> DataFrame:
    """Stock history keyed by (symbol, market_timestamp): repeated polls of one quote count once."""
    return history.silver_stocks(clean.stage_stocks(tables.stock_ticks(spark, root)), key=STOCK_MARKET_KEY)


def silver_stocks_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Stock history where the last message per key replaces earlier ones, then validity applies."""
    return history.silver_stocks_last_wins(tables.stock_ticks(spark, root))


def silver_crypto_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Coin history where the last message per key replaces earlier ones, then validity applies."""
    return history.silver_crypto_last_wins(tables.coin_ticks(spark, root))
