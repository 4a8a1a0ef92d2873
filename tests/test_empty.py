"""Empty inputs keep their schemas, write nothing and raise nothing."""

from __future__ import annotations

from quotelake import schemas
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.operators import clean, gold, history
from quotelake.plans import maintain, refresh
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore


def test_empty_messages_give_empty_typed_results(spark):
    ticks = spark.createDataFrame([], tables.table_schema(tables.STOCK_TICKS))
    hist = history.silver_stocks(clean.stage_stocks(ticks))
    assert hist.schema == schemas.SILVER_STOCKS
    for df in (gold.stock_kpi(hist), gold.stock_treemap(hist), gold.stock_candles(hist)):
        assert df.count() == 0
    assert gold.stock_candles(hist).schema.fieldNames() == schemas.STOCK_CANDLES.fieldNames()


def test_empty_scheduled_run_changes_nothing(spark, scratch_dir):
    store = QuoteStore(spark, str(scratch_dir / "empty"))
    objects = spark.createDataFrame([], schemas.BRONZE_OBJECT)
    for feed in (STOCK_FEED, CRYPTO_FEED):
        counts = {r.table: r.row_count for r in refresh.refresh_feed(store, objects, feed).collect()}
        assert set(counts.values()) == {0}
    assert store.versions("gold_stocks_kpi") == []


def test_empty_batch_writes_nothing(spark, scratch_dir):
    store = QuoteStore(spark, str(scratch_dir / "batch"))
    empty = spark.createDataFrame([], schemas.SILVER_STOCKS)
    maintain.apply_batch(store, maintain.STOCK_HISTORY, empty, 0)
    assert store.versions("gold_stocks_kpi") == []
    assert maintain.read_history(store, maintain.STOCK_HISTORY).count() == 0
