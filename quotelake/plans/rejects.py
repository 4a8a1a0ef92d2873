"""Reports on the quality of the messages: what was rejected, and which fields they carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import epoch_to_utc, usable_epoch, utc_date
from quotelake.functions.json import INVALID_UTF8, NO_OBJECT, NULL_VALUE, is_json_object, is_number, with_document
from quotelake.functions.paths import CRYPTO_FEED, CRYPTO_TOPIC, STOCK_FEED, STOCK_TOPIC
from quotelake.operators import clean
from quotelake.sources import bronze, tables, topic
from quotelake.sources.store import stored
from quotelake.streaming.topic import FEED_OF_TOPIC, TIME_FIELD, utc_day

PRICE_FIELD = {STOCK_FEED: "c", CRYPTO_FEED: "usd"}


def reject_class(reason: Column, feed: str) -> Column:
    """The class of a reject's ``reason``: missing, malformed, type, price, time or instrument."""
    return (
        F.when(reason == NULL_VALUE, F.lit("missing"))
        .when(reason.isin(INVALID_UTF8, NO_OBJECT), F.lit("malformed"))
        .when(reason.contains(" is not a"), F.lit("type"))
        .when(reason.startswith(f"{PRICE_FIELD[feed]} "), F.lit("price"))
        .when(reason.startswith(f"{TIME_FIELD[feed]} "), F.lit("time"))
        .otherwise(F.lit("instrument"))
    )


def quarantine_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rejected messages per feed, source, class of reason and UTC day, as a stored dashboard table.

    Sources are the topic (records that do not decode), the decoded ticks (messages barred
    from the history) and the raw store (current objects that do not decode or are barred).
    The day is that of the record, of the quote or of the object's latest write; ticks
    without a usable time have none.
    """
    records = tables.quote_topic(spark, root)
    current = bronze.latest_versions(tables.bronze_objects(spark, root))
    ticks = {STOCK_FEED: clean.stock_rejects(tables.stock_ticks(spark, root), carry=("fetched_at",)),
             CRYPTO_FEED: clean.crypto_rejects(tables.coin_ticks(spark, root), carry=("last_updated_at",))}
    parts = []
    for name, feed in FEED_OF_TOPIC.items():
        time = TIME_FIELD[feed]
        for source, rejects, day in (
            ("topic", topic.rejected_records(records, name, carry=("timestamp",)), utc_day(F.col("timestamp"))),
            ("ticks", ticks[feed], F.when(usable_epoch(time), utc_date(epoch_to_utc(time)))),
            ("store", bronze.rejected_objects(current, feed, carry=("last_modified",)), utc_day(F.col("last_modified"))),
        ):
            parts.append(rejects.select(F.lit(feed).alias("feed"), F.lit(source).alias("source"), reject_class(F.col("reason"), feed).alias("reason"), day.alias("day")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("feed", "source", "reason", "day").agg(F.count("*").alias("n"))
    return stored(spark, "quarantine_report", counts, store_root)


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", F.lit("null")).when(kind == "STRING", F.lit("string")).when(kind == "BOOLEAN", F.lit("boolean"))
        .when(is_number(kind), F.lit("number")).when(kind.startswith("ARRAY"), F.lit("array")).otherwise(F.lit("object"))
    )


def _declared(topic_name: str) -> Column:
    """Whether a topic's declared schema has ``field`` with ``json_type``; null fits every field."""
    fields = topic.TOPIC_SCHEMAS[topic_name].fields
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in fields if f.name not in texts]
    kind, field = F.col("json_type"), F.col("field")
    return (F.col("topic") == topic_name) & ((field.isin(texts) & kind.isin("string", "null")) | (field.isin(numbers) & kind.isin("number", "null")))


def topic_field_report(spark: SparkSession, root: str) -> DataFrame:
    """The fields of each topic's messages by JSON type: how many records, first and last seen.

    Counts the members of every record that is one strict JSON object; members of nested
    objects are not looked at. ``expected`` tells whether the topic's declared schema reads
    the field in that type. A type that appears or ends shows a change of the vendor's format.
    """
    text = F.col("value").cast("string")
    records = with_document(tables.quote_topic(spark, root).select("topic", "timestamp", "value"), F.when(F.is_valid_utf8(text), text))
    members = records.where(is_json_object(F.col("_doc"))).select("topic", "timestamp", F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")).alias("field", "member"))
    counts = (members.select("topic", "field", _json_type(F.col("member")).alias("json_type"), "timestamp").groupBy("topic", "field", "json_type")
              .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    return counts.withColumn("expected", _declared(STOCK_TOPIC) | _declared(CRYPTO_TOPIC))
