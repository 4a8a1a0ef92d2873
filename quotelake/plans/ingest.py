"""Batch jobs over the capture, topic and raw-store tables.

They cover the path from vendor replies to topic records, decoding topic records with
a quarantine for bad ones, and reading the raw object store as it currently stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.paths import CRYPTO_FEED, CRYPTO_TOPIC, STOCK_FEED, STOCK_TOPIC, is_feed_object
from quotelake.operators import history
from quotelake.sources import bronze, responses, tables, topic
from quotelake.sources.store import stored
from quotelake.streaming.publish import topic_records


def stock_responses(spark: SparkSession, root: str) -> DataFrame:
    """Successful stock replies as stock messages tagged with symbol and poll time."""
    return responses.stock_messages(tables.api_responses(spark, root))


def crypto_responses(spark: SparkSession, root: str) -> DataFrame:
    """Successful coin replies unwrapped to the requested coin's entry, tagged with its id."""
    return responses.crypto_messages(tables.api_responses(spark, root))


def publish_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Topic records for every kept stock and coin message, unkeyed, JSON with nulls kept."""
    return topic_records(tables.api_responses(spark, root))


def decode_stock_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stock-topic records that decode, as typed messages keyed by partition and offset."""
    return topic.decoded_messages(tables.quote_topic(spark, root), STOCK_TOPIC)


def decode_crypto_messages(spark: SparkSession, root: str) -> DataFrame:
    """Coin-topic records that decode, as typed messages keyed by partition and offset."""
    return topic.decoded_messages(tables.quote_topic(spark, root), CRYPTO_TOPIC)


def quote_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored table of topic records of either feed that do not decode, with raw bytes and a reason."""
    records = tables.quote_topic(spark, root)
    rejects = topic.rejected_records(records, STOCK_TOPIC).unionByName(topic.rejected_records(records, CRYPTO_TOPIC))
    return stored(spark, "quote_rejects", rejects, store_root)


def bronze_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The raw store's current objects: the latest write of every key."""
    return bronze.latest_versions(tables.bronze_objects(spark, root))


def midpoint_of_first_writes(objects: DataFrame, feed: str) -> Column:
    """Scalar subquery: the instant halfway between a feed's first and last first-writes."""
    firsts = bronze.first_writes(objects.where(is_feed_object(F.col("object_key"), feed)))
    lo, hi = F.min("first_written"), F.max("first_written")
    mid = F.timestamp_seconds((F.unix_micros(lo) + (F.unix_micros(hi) - F.unix_micros(lo)) / 2) / 1e6)
    return firsts.select(mid).scalar()


def extract_new_bronze(spark: SparkSession, root: str, feed: str = STOCK_FEED,
                       cutoff: Column | None = None) -> DataFrame:
    """Quote objects of ``feed`` not taken by an earlier extraction.

    The earlier extraction took every key first written before ``cutoff`` (by default
    the midpoint of the feed's first-write times). Keys are whole paths, and a key
    taken once is never returned again, even when rewritten later.
    """
    objects = tables.bronze_objects(spark, root)
    cutoff = cutoff if cutoff is not None else midpoint_of_first_writes(objects, feed)
    taken = bronze.keys_first_written_before(objects, feed, cutoff)
    return bronze.new_objects(objects, feed, taken).select("object_key", "version", "body")


def _staged(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return bronze.staged_quotes(None, feed, bronze.latest_decoded(tables.bronze_objects(spark, root), feed))


def bronze_stock_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Current stock objects decoded and staged with their object key."""
    return _staged(spark, root, STOCK_FEED).drop("version")


def bronze_crypto_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Current coin objects decoded and staged with their object key."""
    return _staged(spark, root, CRYPTO_FEED).drop("version")


def bronze_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored table of current quote objects of either feed that cannot enter a history, with a reason."""
    current = bronze.latest_versions(tables.bronze_objects(spark, root))
    rejects = bronze.rejected_objects(current, STOCK_FEED).unionByName(bronze.rejected_objects(current, CRYPTO_FEED))
    return stored(spark, "bronze_rejects", rejects, store_root)


def silver_stocks_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stock history from the raw store: first arrival (by version) per (symbol, fetched_at)."""
    return history.silver_stocks(_staged(spark, root, STOCK_FEED), arrival="version")


def silver_crypto_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Coin history from the raw store: first arrival (by version) per (crypto, last_updated_at)."""
    return history.silver_crypto(_staged(spark, root, CRYPTO_FEED), arrival="version")
