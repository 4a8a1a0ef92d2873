"""The stored candle table after one refresh per day, derived without replaying each day.

Refreshing the 12-latest-days candle snapshot once per day and upserting it leaves, for
every candle that was ever in a snapshot, its values from the last snapshot that held
it. A candle (symbol, day d) enters the snapshot on the first poll day of its rows and
leaves it for good on the poll day when a twelfth later day of that symbol has data;
until then its values are the aggregates of its rows polled so far. So the stored table
is one aggregate over the history: per candle, the rows polled before that leaving day.

The leaving day is, per candle, the twelfth-smallest first-poll day among the symbol's
later candle days. One pass over a symbol's candle days, latest first, carries just the
twelve smallest seen so far. It holds one entry per day, so it is bounded by the calendar,
never by the number of quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import utc_date
from quotelake.functions.exact import exact_mean
from quotelake.operators.gold import RECENT_DAYS, candle_order


def _leaving_days(first_poll: DataFrame, days: int) -> DataFrame:
    """``first_poll`` (symbol, candle_time, _enter) with ``_leave``, NULL for candles that never leave."""
    start = F.struct(F.array().cast("array<date>").alias("least"),
                     F.array().cast("array<struct<candle_time:date,_enter:date,_leave:date>>").alias("bounds"))

    def step(state, day):
        leave = F.get(state["least"], days - 1)
        least = F.slice(F.array_sort(F.array_append(state["least"], day["_enter"])), 1, days)
        bound = F.struct(day["candle_time"].alias("candle_time"), day["_enter"].alias("_enter"), leave.alias("_leave"))
        return F.struct(least.alias("least"), F.array_append(state["bounds"], bound).alias("bounds"))

    latest_first = F.sort_array(F.collect_list(F.struct("candle_time", "_enter")), asc=False)
    per_symbol = first_poll.groupBy("symbol").agg(latest_first.alias("_days"))
    return per_symbol.select("symbol", F.inline(F.aggregate("_days", start, step, lambda state: state["bounds"])))


def daily_refreshed_candles(history: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Stored candles after a daily refresh-and-upsert over the whole poll window."""
    rows = (
        history.where(F.col("market_timestamp").isNotNull())
        .withColumn("candle_time", utc_date("market_timestamp"))
        .withColumn("_polled", utc_date("fetched_at"))
    )
    first_poll = rows.groupBy("symbol", "candle_time").agg(F.min("_polled").alias("_enter"))
    bounds = _leaving_days(first_poll, days)
    shown = bounds.where(F.col("_leave").isNull() | (F.col("_enter") < F.col("_leave")))
    kept = rows.join(shown, ["symbol", "candle_time"]).where(
        F.col("_leave").isNull() | (F.col("_polled") < F.col("_leave"))
    )
    order = candle_order()
    return kept.groupBy("symbol", "candle_time").agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min_by("current_price", order).alias("candle_open"),
        F.max_by("current_price", order).alias("candle_close"),
        exact_mean("current_price").alias("trend_line"),
    )
