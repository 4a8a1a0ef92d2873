"""Completing the stored histories with quotes that only other captures still hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.paths import CRYPTO_FEED, CRYPTO_TOPIC, STOCK_FEED, STOCK_TOPIC
from quotelake.operators import clean, history
from quotelake.plans import history as jobs
from quotelake.plans import ingest
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, HistoryTable, load_history
from quotelake.sources import tables, topic
from quotelake.sources.store import QuoteStore, fresh_store

#: The captures in the order in which they are trusted; the first is the stored history itself.
CAPTURES = ("ticks", "store", "topic", "replies")
_ARRIVAL = ("timestamp", "partition", "offset")


def _stocks(messages: DataFrame, arrival: str) -> DataFrame:
    return history.silver_stocks(clean.stage_stocks(messages, carry=(arrival,)), arrival=arrival)


def _coins(messages: DataFrame, arrival: str) -> DataFrame:
    return history.silver_crypto(clean.stage_crypto(messages, carry=(arrival,)), arrival=arrival)


def _captured(spark: SparkSession, root: str, feed: str) -> dict[str, DataFrame]:
    """The feed's history as each capture gives it."""
    if feed == STOCK_FEED:
        name, build, ticks, store, replies = STOCK_TOPIC, _stocks, jobs.silver_stocks, ingest.silver_stocks_from_bronze, ingest.stock_responses
    else:
        name, build, ticks, store, replies = CRYPTO_TOPIC, _coins, jobs.silver_crypto, ingest.silver_crypto_from_bronze, ingest.crypto_responses
    records = topic.decoded_messages(tables.quote_topic(spark, root), name, keep=_ARRIVAL).withColumn("arrival", F.struct(*_ARRIVAL))
    found = (ticks(spark, root), store(spark, root), build(records, "arrival"), build(replies(spark, root), "response_id"))
    return dict(zip(CAPTURES, found, strict=True))


def first_captures(captures: dict[str, DataFrame], table: HistoryTable) -> DataFrame:
    """One row per key of ``table`` found in any capture, whole from the first that has it, with its ``source``."""
    keys = list(table.keys)
    values = [c for c in table.schema.fieldNames() if c not in keys]
    ranked = [rows.select(*keys, F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("source"), *values).alias("quote"))
              for rank, (name, rows) in enumerate(captures.items())]
    best = reduce(DataFrame.unionByName, ranked).groupBy(*keys).agg(F.min_by("quote", F.col("quote.rank")).alias("quote"))
    return best.select(*keys, "quote.source", *[f"quote.{v}" for v in values])


def recover_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Both histories completed from the raw store, the topic and the captured replies.

    Returns each quote with the first capture that has it and its price there. Quotes that
    the histories lack are inserted with all their columns; a stored quote is never changed,
    so a second run adds nothing.
    """
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "recover_history")
    parts = []
    for feed, table, price in ((STOCK_FEED, STOCK_HISTORY, "current_price"), (CRYPTO_FEED, CRYPTO_HISTORY, "usd_price")):
        name = f"{table.name}_captures"
        found = first_captures(_captured(spark, root, feed), table)
        store.replace(name, found)
        found = store.read_snapshot(name, found.schema)
        load_history(store, table, found.drop("source"))
        parts.append(found.select(F.lit(feed).alias("feed"), F.col(table.instrument).alias("instrument"),
                                  F.col(table.time).alias("quote_time"), "source", F.col(price).alias("price")))
    return reduce(DataFrame.unionByName, parts)
