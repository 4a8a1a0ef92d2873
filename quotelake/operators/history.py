"""Typed quote history: one row per instrument and time, the first valid arrival winning.

Deduplication is a keyed aggregate, not a window: ``min_by(value, arrival)`` per column
has fixed-width buffers, so Spark plans it as a hash aggregate with a map-side partial
step. Copies of a hot key collapse before the shuffle, and the keys (instrument plus a
poll second) spread a heavy instrument over all reducers. Arrival numbers identify a
message, so every column's ``min_by`` picks the same message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import epoch_to_utc, round_half_even, usable_epoch, usable_price
from quotelake.operators.clean import STOCK_RENAMES

STOCK_KEY = ("symbol", "fetched_at")
STOCK_MARKET_KEY = ("symbol", "market_timestamp")
CRYPTO_KEY = ("crypto", "last_updated_at")
STOCK_VALUES = ("current_price", "day_high", "day_low", "day_open", "prev_close",
                "change_amount", "change_percent", "market_timestamp", "fetched_at")
CRYPTO_VALUES = ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change", "last_updated_at")


def pick_by_arrival(df: DataFrame, keys: Sequence[str], values: Sequence[str], arrival: str,
                    last: bool = False) -> DataFrame:
    """One row per ``keys`` holding ``values`` of the earliest (or latest) ``arrival``."""
    pick = F.max_by if last else F.min_by
    return df.groupBy(*keys).agg(*[pick(v, arrival).alias(v) for v in values if v not in keys])


def stock_history_columns(df: DataFrame) -> DataFrame:
    """Project staged stock rows to history columns, rounding the vendor fields."""
    return df.select(
        "symbol",
        "current_price",
        round_half_even("day_high", 2).alias("day_high"),
        round_half_even("day_low", 2).alias("day_low"),
        round_half_even("day_open", 2).alias("day_open"),
        round_half_even("prev_close", 2).alias("prev_close"),
        "change_amount",
        round_half_even("change_percent", 4).alias("change_percent"),
        "market_timestamp",
        "fetched_at",
    )


def crypto_history_columns(df: DataFrame) -> DataFrame:
    """Project staged coin rows to history columns, renamed and rounded."""
    return df.select(
        "crypto",
        round_half_even("usd", 5).alias("usd_price"),
        round_half_even("usd_market_cap", 5).alias("market_cap"),
        "usd_24h_vol",
        round_half_even("usd_24h_change", 2).alias("change_24hr"),
        "last_updated_at",
    )


def silver_stocks(staged: DataFrame, arrival: str = "seq", key: Sequence[str] = STOCK_KEY) -> DataFrame:
    """Stock history from staged rows: symbol required, first arrival per ``key``.

    ``key`` defaults to (symbol, fetched_at); pass (symbol, market_timestamp) to count
    repeated polls of one unchanged quote once (rows without a market time then drop).
    """
    rows = staged.where(F.col("symbol").isNotNull())
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    firsts = pick_by_arrival(rows, key, STOCK_VALUES, arrival)
    return stock_history_columns(firsts)


def silver_crypto(staged: DataFrame, arrival: str = "seq") -> DataFrame:
    """Coin history from staged rows: crypto required, first arrival per (crypto, last_updated_at)."""
    rows = staged.where(F.col("crypto").isNotNull())
    return crypto_history_columns(pick_by_arrival(rows, CRYPTO_KEY, CRYPTO_VALUES, arrival))


def silver_stocks_last_wins(messages: DataFrame, arrival: str = "seq") -> DataFrame:
    """Stock history as an overwriting store sees it: the last message per key, then validity.

    An invalid last message hides earlier valid ones for its key.
    """
    rows = messages.where(F.col("symbol").isNotNull() & F.col("fetched_at").isNotNull())
    wire = ("c", "d", "dp", "h", "l", "o", "pc", "t")
    last = pick_by_arrival(rows, ("symbol", "fetched_at"), wire, arrival, last=True)
    valid = last.where(usable_price("c") & usable_epoch("fetched_at"))
    staged = valid.select(
        "symbol",
        *[F.col(w).alias(n) for w, n in STOCK_RENAMES.items()],
        epoch_to_utc("t").alias("market_timestamp"),
        epoch_to_utc("fetched_at").alias("fetched_at"),
    )
    return stock_history_columns(staged)


def silver_crypto_last_wins(messages: DataFrame, arrival: str = "seq") -> DataFrame:
    """Coin history as an overwriting store sees it: the last message per key, then validity."""
    rows = messages.where(F.col("crypto").isNotNull() & F.col("last_updated_at").isNotNull())
    wire = ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change")
    last = pick_by_arrival(rows, ("crypto", "last_updated_at"), wire, arrival, last=True)
    valid = last.where(usable_price("usd") & usable_epoch("last_updated_at"))
    staged = valid.withColumn("last_updated_at", epoch_to_utc("last_updated_at"))
    return crypto_history_columns(staged)
