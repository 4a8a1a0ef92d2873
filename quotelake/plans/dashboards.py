"""Batch jobs from the decoded message tables to the dashboard datasets.

Each job builds the feed's history as a DataFrame and applies one dashboard function
to it, so Catalyst plans staging, deduplication and the dashboard aggregate together
and prunes every column the dataset does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import gold, summary
from quotelake.plans import history as jobs
from quotelake.sources.store import shared_folder


def stock_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Price and change from each symbol's most recent poll."""
    return gold.stock_kpi(jobs.silver_stocks(spark, root))


def _treemap_in_one_pass(spark: SparkSession, history: DataFrame, instrument: str, time: str,
                        price: str) -> DataFrame:
    """The treemap with the history aggregated once.

    The feed-wide latest day must be known before the latest-day means can be kept, so
    a direct plan would deduplicate and scan the history twice. Here the history is
    reduced once to per-(instrument, day) moments, and that small table (instruments
    x days) is checkpointed to the shared checkpoint folder; the latest day and the
    all-history volatility are then taken from it.
    """
    shared_folder(spark)
    moments = summary.day_moments(history, instrument, time, price).checkpoint(eager=True)
    return gold.present(summary.treemap_from_summary(moments, instrument), instrument)


def stock_treemap(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day mean price with all-history volatility per symbol, ordered by symbol."""
    return _treemap_in_one_pass(spark, jobs.silver_stocks(spark, root), "symbol", "market_timestamp", "current_price")


def stock_treemap_market_key(spark: SparkSession, root: str) -> DataFrame:
    """The stock treemap over the history keyed by symbol and market time."""
    return _treemap_in_one_pass(spark, jobs.silver_stocks_market_key(spark, root), "symbol", "market_timestamp",
                               "current_price")


def stock_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles for each symbol's 12 latest days with data, ordered by symbol and day."""
    return gold.present(gold.stock_candles(jobs.silver_stocks(spark, root)), "symbol", "candle_time")


def stock_candle_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles for every symbol and every day with data."""
    return gold.candle_history(jobs.silver_stocks(spark, root))


def stock_volatility(spark: SparkSession, root: str) -> DataFrame:
    """All-history price statistics for every symbol."""
    return gold.stock_volatility(jobs.silver_stocks(spark, root))


def stock_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """One mergeable summary row per symbol and UTC market day."""
    return summary.stock_daily_summary(jobs.silver_stocks(spark, root))


def crypto_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Latest price, cap, 24h volume and volume-to-cap ratio per coin."""
    return gold.crypto_kpi(jobs.silver_crypto(spark, root))


def crypto_treemap(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day mean price with all-history volatility per coin."""
    return _treemap_in_one_pass(spark, jobs.silver_crypto(spark, root), "crypto", "last_updated_at", "usd_price")


def crypto_volatility(spark: SparkSession, root: str) -> DataFrame:
    """All-history price statistics for every coin."""
    return gold.crypto_volatility(jobs.silver_crypto(spark, root))


def crypto_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """One mergeable summary row per coin and UTC day."""
    return summary.crypto_daily_summary(jobs.silver_crypto(spark, root))
