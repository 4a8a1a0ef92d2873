"""Mergeable daily summaries: one row per instrument and day.

A summary row holds the count, mean and sum of squared deviations (``m2``) of the day's
prices, plus the candle fields. Summaries combine exactly: the total ``m2`` is the sum
of the daily ``m2`` plus each day's ``n * (mean - overall_mean)^2``. This avoids the
``E[x^2] - E[x]^2`` form, which cancels badly on near-constant prices. Refreshing a
summary recomputes only the days that new rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import divide_or_null, utc_date
from quotelake.functions.exact import SUMS, exact_mean, exact_sums, mean_of_sums, merged_sums
from quotelake.operators.gold import candle_order


def _moments(price: str) -> list:
    p = F.col(price)
    n = F.count(F.lit(1))
    return [n.alias("n"), exact_mean(p).alias("mean_price"), (F.var_pop(p) * n).alias("m2")]


def _sums(price: str) -> list:
    return [total.alias(name) for name, total in exact_sums(F.col(price)).items()]


def stock_daily_summary(history: DataFrame) -> DataFrame:
    """Per symbol and UTC market day; rows without a market time share a NULL-day group."""
    order = candle_order()
    has_day = F.col("trade_date").isNotNull()
    rows = history.withColumn("trade_date", utc_date("market_timestamp"))
    return rows.groupBy("symbol", "trade_date").agg(
        *_moments("current_price"),
        F.min("day_low").alias("low"),
        F.max("day_high").alias("high"),
        F.min_by("current_price", order).alias("open_price"),
        F.max_by("current_price", order).alias("close_price"),
    ).withColumns({
        "open_price": F.when(has_day, F.col("open_price")),
        "close_price": F.when(has_day, F.col("close_price")),
    })


def day_moments(history: DataFrame, instrument: str, time: str, price: str) -> DataFrame:
    """Per (instrument, UTC day) count, mean and m2 of the price: the treemap's inputs."""
    rows = history.withColumn("trade_date", utc_date(time))
    return rows.groupBy(instrument, "trade_date").agg(*_moments(price))


def crypto_daily_summary(history: DataFrame) -> DataFrame:
    """Per coin and UTC day of ``last_updated_at``, with the day's latest update time."""
    return _crypto_days(history, [])


def _crypto_days(history: DataFrame, more: list) -> DataFrame:
    rows = history.withColumn("trade_date", utc_date("last_updated_at"))
    return rows.groupBy("crypto", "trade_date").agg(
        *_moments("usd_price"),
        F.max("last_updated_at").alias("last_update"),
        *more,
    )


def volatility_from_summary(summary: DataFrame, instrument: str) -> DataFrame:
    """All-history n, mean, population stddev and relative stddev from daily summaries.

    The per-instrument window spans one row per day, so its size is bounded by the
    calendar, not by the number of quotes.
    """
    w = Window.partitionBy(instrument)
    total = F.sum("n").over(w)
    overall = F.sum(F.col("n") * F.col("mean_price")).over(w) / total
    parts = summary.withColumn("_overall", overall).withColumn(
        "_m2", F.col("m2") + F.col("n") * (F.col("mean_price") - F.col("_overall")) ** 2
    )
    agg = parts.groupBy(instrument).agg(
        F.sum("n").alias("n"),
        F.first("_overall").alias("mean_price"),
        F.sum("_m2").alias("_m2"),
    )
    return agg.select(
        instrument,
        "n",
        "mean_price",
        F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / F.col("n")).alias("volatility"),
    ).withColumn("relative_volatility", divide_or_null(F.col("volatility"), F.col("mean_price")))


def treemap_from_summary(summary: DataFrame, instrument: str) -> DataFrame:
    """Treemap rows from daily summaries: the latest day's mean with all-history volatility."""
    day = summary.select(F.max("trade_date")).scalar()
    on_day = summary.where(F.col("trade_date") == day).select(instrument, F.col("mean_price").alias("avg_price"))
    vol = volatility_from_summary(summary, instrument)
    return on_day.join(vol, instrument).select(instrument, "avg_price", "volatility", "relative_volatility")


def candles_from_summary(summary: DataFrame) -> DataFrame:
    """Stock candle history from daily summaries (the NULL-day group forms no candle)."""
    return summary.where(F.col("trade_date").isNotNull()).select(
        "symbol",
        F.col("trade_date").alias("candle_time"),
        F.col("low").alias("candle_low"),
        F.col("high").alias("candle_high"),
        F.col("open_price").alias("candle_open"),
        F.col("close_price").alias("candle_close"),
        F.col("mean_price").alias("trend_line"),
    )


def refresh_summary(stored: DataFrame, history: DataFrame, touched: DataFrame, instrument: str,
                    time: str, summarize) -> DataFrame:
    """Replace the touched (instrument, day) rows of ``stored`` with fresh ones from ``history``.

    Only history rows of touched days are aggregated (a semi-join against the touched
    keys, which are few per batch); every other stored row is kept as it is. Day keys
    compare NULL-safely, so the NULL-day group of rows without a time refreshes too.
    """
    t = touched.select(F.col(instrument).alias("_i"), F.col("trade_date").alias("_d"))
    dated = history.withColumn("_td", utc_date(time))
    rows = dated.join(t, (dated[instrument] == t["_i"]) & dated["_td"].eqNullSafe(t["_d"]), "left_semi")
    fresh = summarize(rows.drop("_td"))
    kept = stored.join(t, (stored[instrument] == t["_i"]) & stored["trade_date"].eqNullSafe(t["_d"]), "left_anti")
    return kept.unionByName(fresh)


# Mergeable per-day state: the daily summary plus what merging needs. The open and
# close quotes are kept with their exact in-candle order keys, so that two states of
# one day combine by taking the price at the smaller and the larger key.
FIRST_KEY, FIRST_PRICE, LAST_KEY, LAST_PRICE = "first_key", "first_price", "last_key", "last_price"


def stock_day_state(history: DataFrame) -> DataFrame:
    """Mergeable per (symbol, UTC market day) state of some history rows."""
    order = candle_order()
    rows = history.withColumn("trade_date", utc_date("market_timestamp")).withColumn("_key", order)
    return rows.groupBy("symbol", "trade_date").agg(
        *_moments("current_price"),
        *_sums("current_price"),
        F.min("day_low").alias("low"),
        F.max("day_high").alias("high"),
        F.min("_key").alias(FIRST_KEY),
        F.min_by("current_price", "_key").alias(FIRST_PRICE),
        F.max("_key").alias(LAST_KEY),
        F.max_by("current_price", "_key").alias(LAST_PRICE),
    )


def crypto_day_state(history: DataFrame) -> DataFrame:
    """Mergeable per (crypto, UTC day) state of some history rows: the daily summary and its exact sums."""
    return _crypto_days(history, _sums("usd_price"))


def _merge_extras(stock: bool) -> list:
    if stock:
        return [
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min(FIRST_KEY).alias(FIRST_KEY),
            F.min_by(FIRST_PRICE, FIRST_KEY).alias(FIRST_PRICE),
            F.max(LAST_KEY).alias(LAST_KEY),
            F.max_by(LAST_PRICE, LAST_KEY).alias(LAST_PRICE),
        ]
    return [F.max("last_update").alias("last_update")]


def merge_day_states(states: DataFrame, instrument: str) -> DataFrame:
    """Combine several states of the same (instrument, day) into one.

    Counts and exact sums add, so the combined mean has the same bits as one taken over all
    rows at once. ``m2`` adds each part's squared distance to that mean times its count (the
    parallel-variance rule). Groups hold one row per merged part, so the window is tiny.
    """
    w = Window.partitionBy(instrument, "trade_date")
    unsummed = F.when(F.col("sum_coarse").isNull(), F.col("n") * F.col("mean_price"))  # states stored before they held sums
    states = states.withColumn("sum_large", F.coalesce("sum_large", unsummed))
    overall = mean_of_sums({name: F.sum(name).over(w) for name in SUMS}, F.sum("n").over(w))
    parts = states.withColumn("_overall", overall).withColumn(
        "_m2", F.col("m2") + F.col("n") * (F.col("mean_price") - F.col("_overall")) ** 2
    )
    extra = _merge_extras(FIRST_KEY in states.columns)
    return parts.groupBy(instrument, "trade_date").agg(
        F.sum("n").alias("n"),
        F.first("_overall").alias("mean_price"),
        F.sum("_m2").alias("m2"),
        *[total.alias(name) for name, total in merged_sums().items()],
        *extra,
    )


def stock_summary_view(state: DataFrame) -> DataFrame:
    """The daily summary columns of a stock day state (no open or close for the NULL day)."""
    has_day = F.col("trade_date").isNotNull()
    return state.select(
        "symbol", "trade_date", "n", "mean_price", "m2", "low", "high",
        F.when(has_day, F.col(FIRST_PRICE)).alias("open_price"),
        F.when(has_day, F.col(LAST_PRICE)).alias("close_price"),
    )


def ranked_candles(view: DataFrame, touched: DataFrame, days: int) -> DataFrame:
    """Candles of the touched (symbol, day) pairs that are among their symbol's ``days`` latest.

    Only the touched symbols' summary rows are ranked; a window over one symbol's days
    is bounded by the calendar.
    """
    dated = view.where(F.col("trade_date").isNotNull()).join(touched.select("symbol").distinct(), "symbol", "left_semi")
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    ranked = dated.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= days).drop("_rank")
    return candles_from_summary(ranked.join(touched, ["symbol", "trade_date"], "left_semi"))
