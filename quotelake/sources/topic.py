"""Quote topics: publishing messages and decoding records, in batch or as a stream.

Records carry Spark's message-source columns (key, value, topic, partition, offset,
timestamp, timestampType). Decoding checks each value against the feed's declared
schema; records that do not decode are set aside with their raw bytes and a reason, so
bad input never stops ingestion. ``read_topic_stream`` and ``write_topic`` are thin
adapters over Spark's Kafka connector, which must be on the classpath to use them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import REASON, decode_json, encode_json
from quotelake.functions.paths import CRYPTO_TOPIC, STOCK_TOPIC

FEED_TOPICS = {"stocks": STOCK_TOPIC, "crypto": CRYPTO_TOPIC}
TOPIC_SCHEMAS = {STOCK_TOPIC: schemas.STOCK_MESSAGE, CRYPTO_TOPIC: schemas.CRYPTO_MESSAGE}
RECORD_ID = ("partition", "offset")


def to_records(messages: DataFrame, topic: str, fields: list[str] | None = None) -> DataFrame:
    """One unkeyed topic record per message: JSON value with every field, nulls kept."""
    fields = fields or [f.name for f in TOPIC_SCHEMAS[topic].fields]
    return messages.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_json(fields).alias("value"),
    )


def decode_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` with the decoded message fields and ``reject_reason``."""
    schema = TOPIC_SCHEMAS[topic]
    rows = records.where(F.col("topic") == topic)
    return decode_json(rows, "value", schema)


def decoded_messages(records: DataFrame, topic: str, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Records of ``topic`` that decode, as typed messages identified by ``keep``."""
    fields = [f.name for f in TOPIC_SCHEMAS[topic].fields]
    return decode_records(records, topic).where(F.col(REASON).isNull()).select(*keep, *fields)


def rejected_records(records: DataFrame, topic: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Records of ``topic`` that do not decode, with their raw bytes, a reason and ``carry`` columns."""
    return (
        decode_records(records, topic)
        .where(F.col(REASON).isNotNull())
        .select("topic", "partition", "offset", F.col("value").alias("raw"), F.col(REASON).alias("reason"), *carry)
    )


def read_topic_stream(spark: SparkSession, servers: str, topics: list[str],
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame of topic records, starting from the earliest offset.

    Progress is kept by the query's checkpoint, so a restarted query resumes after the
    last committed offsets without losing or repeating records.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(records: DataFrame, servers: str, options: Mapping[str, str] | None = None) -> None:
    """Publish records (``topic``, ``key``, ``value``) with Spark's Kafka sink."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
