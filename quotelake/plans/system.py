"""The whole running system: from the quote topics through the raw store to the dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.paths import CRYPTO_TOPIC, STOCK_TOPIC
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore, fresh_store
from quotelake.streaming.history import run_to_end, start
from quotelake.streaming.landed import LandedBatchWriter, landed_stream
from quotelake.streaming.topic import land_records

RAW_STORE = "bronze"
#: Stored dashboard tables and the names that the dashboards know them by.
DASHBOARDS = {
    "gold_stocks_kpi": "stock_kpi",
    "gold_stocks_treemap": "stock_treemap",
    "gold_stocks_candles": "stock_candles",
    "gold_crypto_kpi": "crypto_kpi",
    "gold_crypto_treemap": "crypto_treemap",
}


def land_topics(store: QuoteStore, records: DataFrame) -> None:
    """Land what the stream ``records`` offers now, of both topics, in the store's raw records.

    The next call goes on after the last committed batch, also when this one was stopped.
    """
    land_records(records, store.path(RAW_STORE), store.path("_checkpoints/landing"), STOCK_TOPIC, CRYPTO_TOPIC).awaitTermination()


def refresh_from_landed(store: QuoteStore) -> None:
    """Bring both histories and all dashboard tables up to date with the landed records."""
    run_to_end(landed_stream(store.spark, store.path(RAW_STORE)), LandedBatchWriter(store), store.path("_checkpoints/dashboards"))


def dashboard_values(store: QuoteStore) -> DataFrame:
    """All five stored dashboard tables as one: a row for each value, nulls included."""
    parts = []
    for table in STOCK_HISTORY.gold + CRYPTO_HISTORY.gold:
        rows = store.read_snapshot(table.name, table.schema)
        day = F.col("candle_time") if "candle_time" in rows.columns else F.lit(None).cast("date")
        values = [c for c in rows.columns if c not in table.keys]
        keyed = rows.select(F.lit(DASHBOARDS[table.name]).alias("table"), F.col(table.keys[0]).alias("instrument"), day.alias("candle_time"), *values)
        parts.append(keyed.unpivot(["table", "instrument", "candle_time"], values, "field", "value"))
    return reduce(DataFrame.unionByName, parts)


def run_continuously(store: QuoteStore, records: DataFrame, every: str = "1 minute") -> list:
    """Start landing both topics and refreshing from what has landed; returns both running queries.

    They may be stopped and started at any time, together or alone. ``records`` must have
    been landed once before, so that the second query finds a raw store to read.
    """
    landing = land_records(records, store.path(RAW_STORE), store.path("_checkpoints/landing"), STOCK_TOPIC, CRYPTO_TOPIC, available_now=False)
    refreshing = start(landed_stream(store.spark, store.path(RAW_STORE)), LandedBatchWriter(store), store.path("_checkpoints/dashboards"), every)
    return [landing, refreshing]


def topic_to_dashboard(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Land both topics in one raw store, refresh everything from it and return all dashboard values.

    Called again with the same store, it lands and applies only what has arrived since.
    """
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, "topic_to_dashboard")
    land_topics(store, tables.stream_table(spark, root, tables.QUOTE_TOPIC))
    refresh_from_landed(store)
    return dashboard_values(store)
