"""Stored tables across refreshes, against brute-force replays of the same refreshes."""

from __future__ import annotations


import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.plans import dashboards, history, ingest, refresh, stores
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def _candles(silver: pd.DataFrame) -> pd.DataFrame:
    rows = silver[silver.market_timestamp.notna()].copy()
    rows["candle_time"] = rows.market_timestamp.dt.date
    rows = rows.sort_values(["market_timestamp", "fetched_at"])
    g = rows.groupby(["symbol", "candle_time"])
    out = pd.DataFrame({
        "candle_low": g.day_low.min(), "candle_high": g.day_high.max(),
        "candle_open": g.current_price.first(), "candle_close": g.current_price.last(),
        "trend_line": g.current_price.mean(),
    }).reset_index()
    out["k"] = out.groupby("symbol").candle_time.rank(ascending=False, method="first")
    return out[out.k <= 12].drop(columns="k")


def test_daily_refreshes_match_a_replay(spark, root):
    silver = history.silver_stocks(spark, root).toPandas()
    silver["poll_day"] = silver.fetched_at.dt.date
    stored = {}
    for day in sorted(silver.poll_day.unique()):
        snap = _candles(silver[silver.poll_day <= day])
        for r in snap.itertuples(index=False):
            stored[(r.symbol, r.candle_time)] = tuple(r)
    got = spark_rows(stores.store_stock_candles_daily(spark, root))
    cols = ["symbol", "candle_time", "candle_low", "candle_high", "candle_open", "candle_close", "trend_line"]
    assert_same_rows(got, list(stored.values()), cols)
    last = spark_rows(dashboards.stock_candles(spark, root))
    keys = {(r[0], r[1]) for r in got}
    assert all((r[0], r[1]) in keys for r in last)


def test_two_refresh_treemap_keeps_stale_rows(spark, root, scratch_dir):
    ticks = spark.read.parquet(f"{root}/stock_ticks.parquet")
    split = int(ticks.selectExpr("percentile_approx(seq, 0.3)").first()[0])
    got = stores.store_stock_treemap(spark, root, split_seq=F.lit(split), store_root=str(scratch_dir / "t"))
    first = {r[0]: tuple(r) for r in dashboards.gold.stock_treemap(
        history.history.silver_stocks(history.clean.stage_stocks(ticks.where(F.col("seq") < split)))).collect()}
    second = {r[0]: tuple(r) for r in dashboards.stock_treemap(spark, root).collect()}
    expected = {**first, **second}
    cols = ["symbol", "avg_price", "volatility", "relative_volatility"]
    assert_same_rows(spark_rows(got), list(expected.values()), cols)


def test_two_refresh_kpi_equals_kpi_over_all_rows(spark, root, scratch_dir):
    got = stores.store_crypto_kpi(spark, root, store_root=str(scratch_dir / "k"))
    expected = spark_rows(dashboards.crypto_kpi(spark, root))
    assert_same_rows(spark_rows(got), expected, got.columns)


def test_merged_summary_equals_direct_volatility(spark, root, scratch_dir):
    for split in (0, 500, 10**12):
        got = stores.merge_daily_summaries(spark, root, split_seq=F.lit(split), store_root=str(scratch_dir / f"m{split}"))
        assert_same_rows(spark_rows(got), spark_rows(dashboards.stock_volatility(spark, root)), got.columns, rel=1e-9)


def test_scheduled_run_is_rerunnable(spark, root, scratch_dir):
    store = str(scratch_dir / "run")
    first = {r["table"]: r["row_count"] for r in refresh.refresh_all_gold(spark, root, store).collect()}
    again = {r["table"]: r["row_count"] for r in refresh.refresh_all_gold(spark, root, store).collect()}
    assert first == again
    assert first["stock_staging"] == ingest.bronze_stock_quotes(spark, root).count()
    assert first["silver_stocks"] == ingest.silver_stocks_from_bronze(spark, root).count()
    assert first["silver_crypto"] == ingest.silver_crypto_from_bronze(spark, root).count()
    assert len(first) == 9


def test_scheduled_run_history_equals_batch_history(spark, root, scratch_dir):
    from quotelake.plans.maintain import STOCK_HISTORY, read_history
    from quotelake.sources.store import QuoteStore

    store = QuoteStore(spark, str(scratch_dir / "h"))
    refresh.refresh_stock_gold(spark, root, store.root)
    got = spark_rows(read_history(store, STOCK_HISTORY))
    assert_same_rows(got, spark_rows(ingest.silver_stocks_from_bronze(spark, root)), list(STOCK_HISTORY.schema.fieldNames()))


def test_second_run_takes_only_new_keys(spark, data_dir, scratch_dir):
    import math

    from quotelake.functions.paths import STOCK_FEED
    from quotelake.plans.maintain import STOCK_HISTORY, read_history
    from quotelake.sources.store import QuoteStore
    from tests.brute import STOCK_FIELDS, decode_strict, read_rows

    root = data_dir / "sf0.01"
    writes = read_rows(root / "bronze_objects.parquet")
    cut = sorted(w["version"] for w in writes)[len(writes) // 2]
    objects = spark.read.parquet(str(root / "bronze_objects.parquet"))
    store = QuoteStore(spark, str(scratch_dir / "two-runs"))
    refresh.refresh_feed(store, objects.where(F.col("version") <= cut), STOCK_FEED)
    refresh.refresh_feed(store, objects, STOCK_FEED)

    def current(ws):
        latest = {}
        for w in ws:
            k = w["object_key"]
            if k.startswith("stocks/") and k.endswith(".json") and (k not in latest or w["version"] > latest[k]["version"]):
                latest[k] = w
        return latest

    first = current([w for w in writes if w["version"] <= cut])
    second = {k: w for k, w in current(writes).items() if k not in first}
    history_rows = {}
    for run in (first, second):
        batch = {}
        for w in sorted(run.values(), key=lambda w: w["version"]):
            m = decode_strict(w["body"], STOCK_FIELDS)
            if m is None:
                continue
            msg = dict(zip(STOCK_FIELDS, m))
            c, f, sym = msg["c"], msg["fetched_at"], msg["symbol"]
            if c is None or math.isnan(c) or c == 0 or f in (None, 0) or sym is None:
                continue
            batch.setdefault((sym, f), c)
        for key, c in batch.items():
            history_rows.setdefault(key, c)
    got = {(r.symbol, int((r.fetched_at - dt.datetime(1970, 1, 1)).total_seconds())): r.current_price
           for r in read_history(store, STOCK_HISTORY).collect()}
    assert got == history_rows


def test_full_recompute_agrees_with_incremental_tables(spark, root, scratch_dir):
    from quotelake.plans.maintain import STOCK_HISTORY, refresh_gold
    from quotelake.sources.store import QuoteStore

    store = QuoteStore(spark, str(scratch_dir / "rebuild"))
    refresh.refresh_stock_gold(spark, root, store.root)
    before = {g.name: spark_rows(store.read_snapshot(g.name, g.schema)) for g in STOCK_HISTORY.gold}
    refresh_gold(store, STOCK_HISTORY)
    for g in STOCK_HISTORY.gold:
        assert_same_rows(spark_rows(store.read_snapshot(g.name, g.schema)), before[g.name], g.schema.fieldNames())


def test_snapshot_pointer_survives_a_stopped_write(spark, scratch_dir):
    from quotelake.sources.store import QuoteStore

    store = QuoteStore(spark, str(scratch_dir / "snap"))
    assert store.replace("t", spark.range(3)) == 1
    # A stopped attempt leaves an uncommitted folder for version 2 behind.
    (scratch_dir / "snap" / "t" / "v00000002").mkdir()
    assert store.read_snapshot("t", spark.range(0).schema).count() == 3
    assert store.replace("t", spark.range(5)) == 3
    assert store.read_snapshot("t", spark.range(0).schema).count() == 5
    (scratch_dir / "snap" / "t" / "_LATEST").write_text("garbage")
    assert store.read_snapshot("t", spark.range(0).schema).count() == 5
