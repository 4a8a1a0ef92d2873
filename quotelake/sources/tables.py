"""Readers for the raw input tables of both feeds.

Inputs are Parquet datasets named after their table under one root folder, e.g.
``{root}/stock_ticks.parquet``. Each read applies the declared schema, so Catalyst prunes
the columns a job does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelake import schemas

STOCK_TICKS = "stock_ticks"
COIN_TICKS = "coin_ticks"
QUOTE_TOPIC = "quote_topic"
BRONZE_OBJECTS = "bronze_objects"
API_RESPONSES = "api_responses"

#: Input read by one micro-batch, about.
BATCH_BYTES = 16 * 1024**3

_SCHEMAS = {
    STOCK_TICKS: T.StructType([T.StructField("seq", T.LongType())] + schemas.STOCK_MESSAGE.fields),
    COIN_TICKS: T.StructType([T.StructField("seq", T.LongType())] + schemas.CRYPTO_MESSAGE.fields),
    QUOTE_TOPIC: schemas.TOPIC_RECORD,
    BRONZE_OBJECTS: schemas.BRONZE_OBJECT,
    API_RESPONSES: schemas.API_RESPONSE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def table_schema(name: str) -> T.StructType:
    return _SCHEMAS[name]


def stock_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stock messages in arrival order (``seq``)."""
    return read_table(spark, root, STOCK_TICKS)


def coin_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded coin messages in arrival order (``seq``)."""
    return read_table(spark, root, COIN_TICKS)


def quote_topic(spark: SparkSession, root: str) -> DataFrame:
    """Both quote topics as Spark's message-source columns."""
    return read_table(spark, root, QUOTE_TOPIC)


def bronze_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every write to the raw object store, one row per write."""
    return read_table(spark, root, BRONZE_OBJECTS)


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Vendor HTTP replies as captured by the poller."""
    return read_table(spark, root, API_RESPONSES)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream: files added later arrive as new micro-batches.

    The table may be one file or a folder of files. Files of any age are taken, and a
    micro-batch holds a bounded amount, so that a back-fill is not one huge batch.
    """
    reader = spark.readStream.schema(_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # A pattern, unlike a plain path, may stand for a single file.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
