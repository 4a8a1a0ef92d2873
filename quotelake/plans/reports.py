"""Reports on the feeds themselves: how late quotes are stored, where polling broke off, how vendors answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import epoch_to_utc, usable_price, utc_date, utc_to_epoch
from quotelake.functions.paths import CRYPTO_FEED, MISSING_ID, STOCK_FEED
from quotelake.functions.time import in_time_range
from quotelake.plans import history as jobs
from quotelake.sources import bronze, responses, tables
from quotelake.sources.store import shared_folder

_QUOTE_KEY = rf"(?s)\A({STOCK_FEED}|{CRYPTO_FEED})(?=/).*/([0-9]+)\.json\z"
_SECOND = 1_000_000


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay from quote to first write in the raw store, per feed and UTC day of the quote.

    The quote's second is read from the object key; keys without an instrument are left
    out, since theirs may be the write time, as are seconds that no timestamp can hold.
    Percentiles are the least delays that enough keys do not exceed. They are found from
    counts, first per second of delay and then inside a second, so no task holds a day.
    """
    key = F.col("object_key")
    unknown = key.startswith(f"{STOCK_FEED}/{MISSING_ID[STOCK_FEED]}/") | key.startswith(f"{CRYPTO_FEED}/{MISSING_ID[CRYPTO_FEED]}/")
    quotes = (bronze.first_writes(tables.bronze_objects(spark, root).where(key.rlike(_QUOTE_KEY) & ~unknown))
              .select(F.regexp_extract(key, _QUOTE_KEY, 1).alias("feed"), F.regexp_extract(key, _QUOTE_KEY, 2).try_cast("long").alias("quoted"),
                      F.unix_micros("first_written").alias("written")).where(in_time_range("quoted")))
    day = utc_date(epoch_to_utc("quoted"))
    late = utc_date(epoch_to_utc(F.floor(F.col("written") / _SECOND))) > day
    delays = (quotes.select("feed", day.alias("day"), (F.col("written") - F.col("quoted") * _SECOND).alias("delay"), late.cast("long").alias("late"))
              .groupBy("feed", "day", "delay").agg(F.count("*").alias("n"), F.sum("late").alias("late"))
              .withColumn("second", F.floor(F.col("delay") / _SECOND)))
    seconds = delays.groupBy("feed", "day", "second").agg(F.sum("n").alias("n"))
    whole_day = Window.partitionBy("feed", "day")
    earlier = whole_day.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.select("feed", "day", "second", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole_day).alias("total"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("feed", "day", "second").orderBy("delay"))
    ranked = delays.join(before, ["feed", "day", "second"]).withColumn("reached", reached)
    least = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay"))) / _SECOND
    return ranked.groupBy("feed", "day").agg(
        F.sum("n").alias("objects"), least(50).alias("median_s"), least(95).alias("p95_s"),
        (F.max("delay") / _SECOND).alias("max_s"), F.sum("late").alias("late_objects"))


def _silence(seconds: Column, start: Column) -> Column:
    """Orders by length; of equal ones the earliest is the greatest."""
    return F.when(seconds.isNotNull(), F.struct(seconds.alias("seconds"), (-start).alias("minus_start")))


def _feed_gaps(history: DataFrame, feed: str, instrument: str, time: str) -> DataFrame:
    quotes = history.select(F.col(instrument).alias("instrument"), utc_date(time).alias("day"), utc_to_epoch(time).alias("at"))
    following = F.lead("at").over(Window.partitionBy("instrument", "day").orderBy("at"))
    days = (quotes.withColumn("gap", _silence(following - F.col("at"), F.col("at"))).groupBy("instrument", "day")
            .agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
            .checkpoint(eager=True))
    next_day = F.lead("first").over(Window.partitionBy("instrument").orderBy("day"))
    total = (days.withColumn("night", _silence(next_day - F.col("last"), F.col("last"))).groupBy("instrument")
             .agg(F.sum("n").alias("quotes"), F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("days"),
                  F.greatest(F.max("gap"), F.max("night")).alias("gap")))
    first, last = epoch_to_utc("first"), epoch_to_utc("last")
    return total.select(
        F.lit(feed).alias("feed"), "instrument", "quotes", first.alias("first_quote"), last.alias("last_quote"),
        F.col("gap.seconds").alias("longest_gap_s"), epoch_to_utc(-F.col("gap.minus_start")).alias("gap_start"),
        (F.date_diff(utc_date(last), utc_date(first)) + 1 - F.col("days")).cast("long").alias("missing_days"),
        (days.select(F.max("last")).scalar() - F.col("last")).alias("silent_s"))


def quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Longest silence, missing UTC days and time since the last quote, per stock and coin.

    Quotes are compared within their day first, and days with each other afterwards, so
    an instrument with very many quotes is spread over its days. The rows per instrument
    and day are checkpointed to the shared folder, as they are read twice.
    """
    shared_folder(spark)
    return _feed_gaps(jobs.silver_stocks(spark, root), STOCK_FEED, "symbol", "fetched_at").unionByName(
        _feed_gaps(jobs.silver_crypto(spark, root), CRYPTO_FEED, "crypto", "last_updated_at"))


def poll_health(spark: SparkSession, root: str) -> DataFrame:
    """How reliably the vendors answer, per feed and requested instrument, with its longest outage.

    A poll is usable when its reply gives a message with a usable price. An outage is a row
    of failed polls without a usable one between. Polls are counted within their day first;
    the number of usable polls on earlier days then joins outages that last over midnight.
    """
    of = ["feed", "instrument"]
    status, usable = F.col("status"), F.coalesce(usable_price("price"), F.lit(False))
    polls = responses.with_price(tables.api_responses(spark, root)).select(
        *of, "response_id", "fetched_at", F.floor(F.col("fetched_at") / 86_400).alias("day"), usable.cast("long").alias("usable"),
        F.when(usable, None).when(status == 429, "rate_limited").when(status >= 400, "http_errors").otherwise("unusable").alias("failure"))
    in_day = Window.partitionBy(*of, "day").orderBy("fetched_at", "response_id").rowsBetween(Window.unboundedPreceding, 0)
    failed = F.col("failure").isNotNull()
    kinds = ("rate_limited", "http_errors", "unusable")
    runs = polls.withColumn("before", F.sum("usable").over(in_day)).groupBy(*of, "day", "before").agg(
        *[F.count(F.when(F.col("failure") == kind, 1)).alias(kind) for kind in kinds], F.sum("usable").alias("usable"),
        F.max(F.when(~failed, F.col("fetched_at"))).alias("last_usable"),
        F.min(F.when(failed, F.col("fetched_at"))).alias("start"), F.max(F.when(failed, F.col("fetched_at"))).alias("end"))
    earlier_days = Window.partitionBy(*of).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy(*of, "day").agg(F.sum("usable").alias("on_day")).select(
        *of, "day", F.coalesce(F.sum("on_day").over(earlier_days), F.lit(0)).alias("earlier"))
    outages = runs.join(days, [*of, "day"]).groupBy(*of, (F.col("earlier") + F.col("before")).alias("after")).agg(
        *[F.sum(kind).alias(kind) for kind in kinds], F.sum("usable").alias("usable"),
        F.max("last_usable").alias("last_usable"), F.min("start").alias("start"), F.max("end").alias("end"))
    length = sum((F.col(kind) for kind in kinds), F.lit(0))
    longest = F.max(F.struct(length.alias("polls"), (-F.col("after")).alias("minus_after"), "start", "end"))
    total = outages.groupBy(*of).agg(*[F.sum(kind).alias(kind) for kind in kinds], F.sum("usable").alias("usable"),
                                     F.max("last_usable").alias("last_usable"), longest.alias("outage"))
    return total.select(*of, (length + F.col("usable")).alias("polls"), *kinds, "last_usable", F.col("outage.polls").alias("longest_outage"),
                        F.col("outage.start").alias("outage_start"), F.col("outage.end").alias("outage_end"))
