"""Accounting for topic records: what became of each one on its way into the histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import decode_json, epoch_to_utc
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.plans import system
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, read_history
from quotelake.plans.rejects import reject_class
from quotelake.schemas import CRYPTO_MESSAGE, STOCK_MESSAGE
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore, fresh_store
from quotelake.streaming.landed import LANDED, QUARANTINE
from quotelake.streaming.topic import FEED_OF_TOPIC, TIME_FIELD, utc_day

_FEEDS = {STOCK_FEED: (STOCK_HISTORY, STOCK_MESSAGE), CRYPTO_FEED: (CRYPTO_HISTORY, CRYPTO_MESSAGE)}
_PLACE = ["partition", "offset"]
_REJECTS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField("reason", T.StringType()), T.StructField("feed", T.StringType())])


def _quarantined(store: QuoteStore, feed: str) -> DataFrame:
    """(partition, offset, outcome) of the feed's quarantined records."""
    undecodable = reject_class(F.col("reason"), feed).isin("missing", "malformed", "type")
    rejects = store.read_appended(QUARANTINE, _REJECTS).where(F.col("feed") == feed)
    return rejects.select(*_PLACE, F.when(undecodable, "undecodable").otherwise("invalid").alias("outcome")).distinct()


def _entered(store: QuoteStore, feed: str, rejects: DataFrame) -> DataFrame:
    """(partition, offset, outcome) of landed records that passed every check.

    Per instrument and time, the first of them is stored if the history holds that key, and
    the others repeat it; where the history lacks the key, all of them are lost.
    """
    table, message = _FEEDS[feed]
    time, key = TIME_FIELD[feed], list(table.keys)
    landed = store.spark.read.schema(LANDED).parquet(store.path(system.RAW_STORE)).where(F.col("feed") == feed)
    passed = decode_json(landed.select(*_PLACE, "timestamp", "payload"), "payload", T.StructType([message[table.instrument], message[time]]))
    passed = passed.join(rejects, _PLACE, "left_anti").select(
        F.struct("timestamp", *_PLACE).alias("arrival"), table.instrument, epoch_to_utc(time).alias(time))
    firsts = passed.groupBy(*key).agg(F.min("arrival").alias("first")).join(
        read_history(store, table).select(*key, F.lit(True).alias("held")), key, "left")
    outcome = F.when(F.col("held").isNull(), "lost").when(F.col("arrival") == F.col("first"), "stored").otherwise("repeated")
    return passed.join(firsts, key, "left").select("arrival.partition", "arrival.offset", outcome.alias("outcome")).distinct()


def record_outcomes(store: QuoteStore, records: DataFrame) -> DataFrame:
    """``records`` of both topics with column ``outcome``, judged by what ``store`` really holds.

    ``undecodable`` and ``invalid`` records lie in the quarantine; ``stored`` ones gave a row
    of a history and ``repeated`` ones came after such a record. All others are ``lost``,
    whether they never landed or landed without reaching a history.
    """
    parts = []
    for topic, feed in FEED_OF_TOPIC.items():
        rejects = _quarantined(store, feed)
        outcomes = rejects.unionByName(_entered(store, feed, rejects))
        parts.append(records.where(F.col("topic") == topic).join(outcomes, _PLACE, "left").withColumn("outcome", F.coalesce("outcome", F.lit("lost"))))
    return reduce(DataFrame.unionByName, parts)


def trace_messages(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """How many records of each topic and UTC day were stored, repeated, rejected or lost.

    Lands both topics and fills the histories first; with a given store, both go on where
    an earlier call stopped.
    """
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "trace_messages")
    system.land_topics(store, tables.stream_table(spark, root, tables.QUOTE_TOPIC))
    system.refresh_from_landed(store)
    traced = record_outcomes(store, tables.quote_topic(spark, root).select("topic", *_PLACE, "timestamp"))
    return traced.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "outcome").agg(F.count("*").alias("n"))
