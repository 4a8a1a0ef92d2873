"""Dashboard datasets computed from a quote history.

Every function here is a pure ``DataFrame -> DataFrame`` over history rows, generic in
its instrument, time and price columns so that both feeds share it. All per-instrument
work is a keyed aggregate with a partial (map-side) step, so a hot instrument is reduced
inside each task before anything is shuffled; no window runs over raw rows of one
instrument. The only window (the recent-days cut) runs over daily candles, whose count
per instrument is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import as_double, divide_or_null, round_half_even, utc_date
from quotelake.functions.exact import exact_mean
from quotelake.functions.time import utc_micros

RECENT_DAYS = 12


def latest_by_time(history: DataFrame, instrument: str, time: str, values: list[str]) -> DataFrame:
    """One row per instrument with ``values`` copied (NULLs too) from its latest ``time``.

    ``time`` is unique per instrument in a history table, so ``max_by`` is exact.
    """
    return history.groupBy(instrument).agg(*[F.max_by(v, time).alias(v) for v in values])


def stock_kpi(history: DataFrame) -> DataFrame:
    """Price and vendor change of each symbol's most recent poll (by ``fetched_at``)."""
    return latest_by_time(history, "symbol", "fetched_at",
                          ["current_price", "change_amount", "change_percent"])


def crypto_kpi(history: DataFrame) -> DataFrame:
    """Latest price, cap, 24h volume at 2 dp and the rounded volume over cap, per coin."""
    latest = latest_by_time(history, "crypto", "last_updated_at", ["usd_price", "market_cap", "usd_24h_vol"])
    volume = round_half_even("usd_24h_vol", 2)
    return latest.select(
        "crypto",
        F.col("usd_price").alias("current_price"),
        "market_cap",
        volume.alias("trading_volume_24h"),
        divide_or_null(volume, F.col("market_cap")).alias("market_cap_ratio"),
    )


def latest_day(history: DataFrame, time: str) -> Column:
    """Scalar subquery: UTC date of the greatest ``time`` over the whole feed."""
    return history.select(F.to_date(F.max(time))).scalar()


def treemap(history: DataFrame, instrument: str, time: str, price: str) -> DataFrame:
    """Latest-day mean price with all-history volatility, one row per instrument.

    Prices are cast leniently to double and rows without a numeric price are left out.
    The latest day is feed-wide. Instruments without a row on that day are absent.
    Volatility is the population standard deviation of price levels over all rows
    (``stddev_pop`` keeps central moments, so near-constant prices stay exact); the
    relative figure divides it by the all-history mean and is NULL when that mean is 0.
    One aggregate computes both the latest-day and all-history figures, so the history
    is scanned once more only for the one-value latest-day subquery.
    """
    priced = history.withColumn(price, as_double(price)).where(F.col(price).isNotNull())
    flagged = priced.withColumn("_on_day", F.coalesce(utc_date(time) == latest_day(priced, time), F.lit(False)))
    on_day, p = F.col("_on_day"), F.col(price)
    stats = flagged.groupBy(instrument).agg(
        F.count(F.when(on_day, 1)).alias("_on_day"),
        exact_mean(F.when(on_day, p)).alias("avg_price"),
        F.stddev_pop(p).alias("volatility"),
        exact_mean(p).alias("_mean"),
    )
    return stats.where(F.col("_on_day") > 0).select(
        instrument,
        "avg_price",
        "volatility",
        divide_or_null(F.col("volatility"), F.col("_mean")).alias("relative_volatility"),
    )


def stock_treemap(history: DataFrame) -> DataFrame:
    return treemap(history, "symbol", "market_timestamp", "current_price")


def crypto_treemap(history: DataFrame) -> DataFrame:
    return treemap(history, "crypto", "last_updated_at", "usd_price")


def volatility(history: DataFrame, instrument: str, price: str) -> DataFrame:
    """All-history price statistics per instrument: n, mean, population stddev, relative."""
    p = F.col(price)
    stats = history.groupBy(instrument).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(p).alias("mean_price"),
        F.stddev_pop(p).alias("volatility"),
    )
    return stats.withColumn("relative_volatility", divide_or_null(F.col("volatility"), F.col("mean_price")))


def stock_volatility(history: DataFrame) -> DataFrame:
    return volatility(history, "symbol", "current_price")


def crypto_volatility(history: DataFrame) -> DataFrame:
    return volatility(history, "crypto", "usd_price")


_DAY_MICROS = 86_400_000_000
# 10^20 leaves room below it for any poll time in microseconds once shifted by 10^19,
# which makes negative poll times positive; both fit DECIMAL(38,0) with the day's micros.
_SHIFT = "CAST('100000000000000000000' AS DECIMAL(38,0))"
_OFFSET = "CAST('10000000000000000000' AS DECIMAL(38,0))"


def candle_order() -> Column:
    """Order of quotes inside a candle: market time, then poll time to break ties.

    Encoded exactly as one DECIMAL(38,0): the microsecond of the UTC day of the market
    time, times 10^20, plus the poll time in microseconds shifted by 10^19. All quotes of
    a candle share its day, so the encoding orders them as (market time, poll time) for
    any values. A decimal ordering keeps ``min_by``/``max_by`` in a hash aggregate with
    a map-side partial step, where a struct ordering would force a sort of every row.
    NULL market time gives NULL (such rows form no candle).
    """
    day_micros = F.pmod(utc_micros("market_timestamp"), F.lit(_DAY_MICROS)).cast("decimal(38,0)")
    polled = utc_micros("fetched_at").cast("decimal(38,0)")
    return day_micros * F.expr(_SHIFT) + (polled + F.expr(_OFFSET))


def candle_history(history: DataFrame) -> DataFrame:
    """Daily candles for every symbol and UTC market day that has rows.

    Range from the vendor's low and high fields, open and close from the observed
    prices at the earliest and latest (market_timestamp, fetched_at), mean price as
    the trend line. Rows without a market time form no candle.
    """
    rows = history.where(F.col("market_timestamp").isNotNull())
    order = candle_order()
    return rows.groupBy("symbol", utc_date("market_timestamp").alias("candle_time")).agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min_by("current_price", order).alias("candle_open"),
        F.max_by("current_price", order).alias("candle_close"),
        exact_mean("current_price").alias("trend_line"),
    )


def recent_candles(candles: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Each symbol's ``days`` latest candle days that have data (not calendar days).

    The filter on ``row_number`` becomes a per-task group limit before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("candle_time").desc())
    return candles.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= days).drop("_rank")


def stock_candles(history: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    return recent_candles(candle_history(history), days)


def present(df: DataFrame, *order: str) -> DataFrame:
    """Presentation order for a dashboard extract (treemap by symbol, candles by day)."""
    return df.orderBy(*order)
