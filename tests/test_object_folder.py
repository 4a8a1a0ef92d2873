"""The raw store read from a real folder of JSON objects, and the landed-store current view."""

from __future__ import annotations

import json

from quotelake.functions.paths import STOCK_FEED
from quotelake.plans import refresh
from quotelake.plans.maintain import STOCK_HISTORY, read_history
from quotelake.sources import bronze
from quotelake.sources.store import QuoteStore


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_folder_objects_feed_the_scheduled_run(spark, scratch_dir):
    raw = scratch_dir / "raw"
    # Made-up quotes: two symbols polled in the same second, a fragment without price,
    # a manifest and a partial upload that are not quote objects.
    _write(raw / "stocks/AAA/1779717605.json", json.dumps({"c": 10, "h": 10.125, "l": 9.375, "t": 1779717600,
                                                           "symbol": "AAA", "fetched_at": 1779717605}))
    _write(raw / "stocks/BBB/1779717605.json", json.dumps({"c": 50, "h": 51, "l": 49, "t": 1779717600,
                                                           "symbol": "BBB", "fetched_at": 1779717605}))
    _write(raw / "stocks/QUORN/1779717000.json", json.dumps({"symbol": "QUORN", "price": 41.5,
                                                            "fetched_at": 1777445144}))
    _write(raw / "stocks/manifest.txt", "not a quote")
    _write(raw / "stocks/AAA/1779717699.json.tmp", "{\"c\": 1")
    objects = bronze.read_object_folder(spark, str(raw))
    assert sorted(r.object_key for r in objects.collect()) == [
        "stocks/AAA/1779717605.json", "stocks/BBB/1779717605.json", "stocks/QUORN/1779717000.json"]
    store = QuoteStore(spark, str(scratch_dir / "store"))
    counts = {r.table: r.row_count for r in refresh.refresh_feed(store, objects, STOCK_FEED).collect()}
    assert counts["stock_staging"] == 2 and counts["silver_stocks"] == 2
    rows = {r.symbol: (r.day_high, r.day_low) for r in read_history(store, STOCK_HISTORY).collect()}
    assert rows == {"AAA": (10.12, 9.38), "BBB": (51.0, 49.0)}
    quarantine = spark.read.parquet(store.path("stock_quarantine"))
    assert [r.object_key for r in quarantine.collect()] == ["stocks/QUORN/1779717000.json"]


def test_folder_stream_matches_one_scheduled_run(spark, scratch_dir):
    import time

    from quotelake.plans.maintain import CRYPTO_HISTORY
    from quotelake.streaming.history import run_to_end
    from quotelake.streaming.objects import RawStoreBatchWriter
    from tests.compare import assert_same_rows, spark_rows

    raw = scratch_dir / "raw"
    # Made-up raw objects arriving in two waves; the second holds a late quote for the
    # first day and a coin object with no price.
    _write(raw / "stocks/AAA/1779717605.json", json.dumps({"c": 10, "h": 10.125, "l": 9.375, "t": 1779717600,
                                                           "symbol": "AAA", "fetched_at": 1779717605}))
    _write(raw / "crypto/alpha/1779739200.json", json.dumps({"usd": 100.0, "usd_market_cap": 1000.0,
                                                             "last_updated_at": 1779739200, "crypto": "alpha"}))
    store = QuoteStore(spark, str(scratch_dir / "stream-store"))
    run_to_end(bronze.stream_object_folder(spark, str(raw)), RawStoreBatchWriter(store), store.path("_checkpoints/raw"))
    time.sleep(0.05)
    _write(raw / "stocks/AAA/1779739205.json", json.dumps({"c": 14, "h": 14.5, "l": 9.375, "t": 1779739200,
                                                           "symbol": "AAA", "fetched_at": 1779739205}))
    _write(raw / "stocks/AAA/1779717000.json", json.dumps({"c": 9, "h": 9.5, "l": 8.0, "t": 1779717000,
                                                           "symbol": "AAA", "fetched_at": 1779717000}))
    _write(raw / "crypto/dead/1779739200.json", json.dumps({"usd": None, "crypto": "dead", "last_updated_at": 1}))
    run_to_end(bronze.stream_object_folder(spark, str(raw)), RawStoreBatchWriter(store), store.path("_checkpoints/raw"))

    batch_store = QuoteStore(spark, str(scratch_dir / "batch-store"))
    objects = bronze.read_object_folder(spark, str(raw))
    refresh.refresh_feed(batch_store, objects, STOCK_FEED)
    refresh.refresh_feed(batch_store, objects, "crypto")
    for table in (STOCK_HISTORY, CRYPTO_HISTORY):
        assert_same_rows(spark_rows(read_history(store, table)), spark_rows(read_history(batch_store, table)),
                         table.schema.fieldNames())
        for g in table.gold:
            assert_same_rows(spark_rows(store.read_snapshot(g.name, g.schema)),
                             spark_rows(batch_store.read_snapshot(g.name, g.schema)), g.schema.fieldNames())
    candles = {r.candle_time.isoformat(): (r.candle_open, r.candle_close)
               for r in store.read_snapshot("gold_stocks_candles", STOCK_HISTORY.gold[2].schema).collect()}
    assert candles == {"2026-05-25": (9.0, 14.0)}
