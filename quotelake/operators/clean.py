"""Staging and quarantine: which raw quote messages may enter the history, and why not.

Staging keeps every message with a usable price and time, unrounded and undeduplicated,
renames the short stock wire fields and turns epoch seconds into UTC wall-clock times.
Rejected messages are kept with the first check they failed, so bad quotes are reported
instead of silently lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import epoch_to_utc
from quotelake.functions.time import in_time_range

# Stock wire field -> staging/history column, in history column order.
STOCK_RENAMES = {
    "c": "current_price",
    "h": "day_high",
    "l": "day_low",
    "o": "day_open",
    "pc": "prev_close",
    "d": "change_amount",
    "dp": "change_percent",
}


def _price_checks(reason: Column | None, price: str) -> Column:
    c = F.col(price)
    start = F.when if reason is None else reason.when
    return (
        start(c.isNull(), F.lit(f"{price} missing"))
        .when(F.isnan(c), F.lit(f"{price} is NaN"))
        .when(c == 0, F.lit(f"{price} is zero"))
    )


def _time_checks(reason: Column, time: str) -> Column:
    t = F.col(time)
    return reason.when(t.isNull(), F.lit(f"{time} missing")).when(t == 0, F.lit(f"{time} is zero")).when(
        ~in_time_range(t), F.lit(f"{time} out of range"))


def staging_reason(price: str, time: str) -> Column:
    """First failed staging check (price, then time), NULL when the message stages."""
    return _time_checks(_price_checks(None, price), time)


def history_reason(price: str, time: str, instrument: str) -> Column:
    """First failed history check: price, time, then instrument id; NULL when valid."""
    return staging_reason(price, time).when(F.col(instrument).isNull(), F.lit(f"{instrument} missing"))


def stock_reason() -> Column:
    return history_reason("c", "fetched_at", "symbol")


def crypto_reason() -> Column:
    return history_reason("usd", "last_updated_at", "crypto")


def stageable(price: str, time: str) -> Column:
    """Staging test as plain conjuncts, so that the null tests reach the Parquet scan."""
    p, t = F.col(price), F.col(time)
    return p.isNotNull() & t.isNotNull() & ~F.isnan(p) & (p != 0) & (t != 0) & in_time_range(t)


def stage_stocks(messages: DataFrame, carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Stock messages with a usable price ``c`` and poll time, renamed and time-converted.

    Negative prices pass; ``symbol`` and ``t`` are not checked here. Every kept message
    gives one row, repeats included. ``carry`` columns (the arrival order) lead.
    """
    kept = messages.where(stageable("c", "fetched_at"))
    return kept.select(
        *carry,
        "symbol",
        *[F.col(wire).alias(name) for wire, name in STOCK_RENAMES.items()],
        epoch_to_utc("t").alias("market_timestamp"),
        epoch_to_utc("fetched_at").alias("fetched_at"),
    )


def stage_crypto(messages: DataFrame, carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Coin messages with a usable ``usd`` price and update time, time-converted, unrounded."""
    kept = messages.where(stageable("usd", "last_updated_at"))
    return kept.select(
        *carry,
        "crypto",
        "usd",
        "usd_market_cap",
        "usd_24h_vol",
        "usd_24h_change",
        epoch_to_utc("last_updated_at").alias("last_updated_at"),
    )


def stock_rejects(messages: DataFrame, carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Stock messages barred from the history, one row per message, with a reason."""
    return messages.select(*carry, stock_reason().alias("reason")).where(F.col("reason").isNotNull())


def crypto_rejects(messages: DataFrame, carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Coin messages barred from the history, one row per message, with a reason."""
    return messages.select(*carry, crypto_reason().alias("reason")).where(F.col("reason").isNotNull())
