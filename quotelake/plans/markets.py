"""Reports on the prices of both feeds: false spikes, and gain and risk per instrument.

Instruments are compared exactly as written. Prices are those of the histories, unrounded.
Windows run over one instrument's quotes of a single day, or over its days, so an instrument
that holds a large share of a feed is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import epoch_to_utc, utc_date
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.operators import clean
from quotelake.operators.gold import candle_order
from quotelake.operators.history import CRYPTO_KEY, STOCK_KEY, pick_by_arrival
from quotelake.sources import tables

#: A price jumps when it moves by more than this share.
JUMP = 0.2


def _stock_quotes(spark: SparkSession, root: str) -> DataFrame:
    staged = clean.stage_stocks(tables.stock_ticks(spark, root)).where(F.col("symbol").isNotNull())
    return pick_by_arrival(staged, STOCK_KEY, ("current_price", "market_timestamp"), "seq")


def _crypto_quotes(spark: SparkSession, root: str) -> DataFrame:
    staged = clean.stage_crypto(tables.coin_ticks(spark, root)).where(F.col("crypto").isNotNull())
    return pick_by_arrival(staged, CRYPTO_KEY, ("usd",), "seq")


def _jumps(price: Column, base: Column) -> Column:
    """Whether ``price`` is more than ``JUMP`` away from ``base``; never between infinities."""
    apart = F.abs(price - base)
    return ~F.isnan(apart) & (apart > F.abs(base) * JUMP)


def price_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose price jumps away from the quote before and is back at the quote after.

    Such errors of a vendor pass validation and distort candles and volatility. Neighbours
    are looked up within the day. Only the first and last quotes of each day still lack one,
    and they find it among each other.
    """
    quotes = _stock_quotes(spark, root).select(
        F.lit(STOCK_FEED).alias("feed"), F.col("symbol").alias("instrument"), F.col("fetched_at").alias("quote_time"), F.col("current_price").alias("price")
    ).unionByName(_crypto_quotes(spark, root).select(
        F.lit(CRYPTO_FEED).alias("feed"), F.col("crypto").alias("instrument"), F.col("last_updated_at").alias("quote_time"), F.col("usd").alias("price")))
    before, after, price = F.col("price_before"), F.col("price_after"), F.col("price")
    day = Window.partitionBy("feed", "instrument", utc_date("quote_time")).orderBy("quote_time")
    placed = quotes.withColumns({"price_before": F.lag("price").over(day), "price_after": F.lead("price").over(day)})
    edges = Window.partitionBy("feed", "instrument").orderBy("quote_time")
    inside = before.isNotNull() & after.isNotNull()
    ends = placed.where(~inside).withColumns({"price_before": F.coalesce(before, F.lag("price").over(edges)),
                                              "price_after": F.coalesce(after, F.lead("price").over(edges))})
    return placed.where(inside).unionByName(ends).where(
        before.isNotNull() & after.isNotNull() & _jumps(price, before) & _jumps(price, after) & ~_jumps(after, before))


def _closes(quotes: DataFrame, feed: str, instrument: str, price: str, time: str, order: Column) -> DataFrame:
    sound = quotes.where((F.col(price) > 0) & (F.col(price) < float("inf")) & F.col(time).isNotNull())
    return sound.groupBy(F.lit(feed).alias("feed"), F.col(instrument).alias("instrument"), utc_date(time).alias("day")).agg(
        F.max_by(price, order).alias("close"))


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Gain, swing and deepest fall of every stock and coin, from its daily closing prices.

    A close is the latest positive, finite price of a UTC day. All figures are ratios of
    closes, so instruments of any price level compare.
    """
    stocks = _stock_quotes(spark, root).where(F.col("market_timestamp") != epoch_to_utc(F.lit(0)))
    closes = _closes(stocks, STOCK_FEED, "symbol", "current_price", "market_timestamp", candle_order()).unionByName(
        _closes(_crypto_quotes(spark, root), CRYPTO_FEED, "crypto", "usd", "last_updated_at", F.col("last_updated_at")))
    days = Window.partitionBy("feed", "instrument").orderBy("day")
    close = F.col("close")
    moves = closes.withColumns({"change": close / F.lag("close").over(days) - 1, "fall": 1 - close / F.max("close").over(days)})
    return moves.groupBy("feed", "instrument").agg(
        F.count("*").alias("days"), (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.stddev_pop("change").alias("volatility"), F.min("change").alias("worst_return"), F.max("fall").alias("max_drawdown"))
