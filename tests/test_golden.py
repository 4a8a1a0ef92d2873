"""Small hand-worked cases with exact expected dashboard rows.

All rows are made up for the test. They exercise half-even rounding, a tie on market
time broken by poll time, a conflicting payload under an existing key, invalid prices,
a missing poll time, a symbol absent on the latest day, a coin whose price rounds to
zero and a zero market cap.
"""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators import clean, gold, history
from quotelake.sources import tables

STOCKS = [
    # seq, c, h, l, t, symbol, fetched_at
    (1, 10.0, 10.125, 9.375, 1779717600, "AAA", 1779717605),
    (2, 14.0, 14.5, 9.375, 1779739200, "AAA", 1779739205),
    (3, 12.0, 12.25, 11.5, 1779804000, "AAA", 1779804005),
    (4, 16.0, 16.5, 11.125, 1779825600, "AAA", 1779825605),
    (5, 17.0, 17.375, 11.125, 1779825600, "AAA", 1779857936),
    (6, 99.0, 99.0, 99.0, 1779825600, "AAA", 1779857936),
    (7, 50.0, 51.0, 49.0, 1779739200, "BBB", 1779739205),
    (8, 0.0, 0.0, 0.0, 0, "CCC", 1779825605),
    (9, 18.0, 18.0, 18.0, 1779825600, "AAA", None),
]
COINS = [
    # seq, usd, usd_market_cap, usd_24h_vol, last_updated_at, crypto
    (1, 100.0, 1000.0, 100.0, 1779739200, "alpha"),
    (2, 110.0, 1500.0, 200.0, 1779804000, "alpha"),
    (3, 120.0, 2000.0, 500.125, 1779825600, "alpha"),
    (4, 120.0, 2000.0, 500.125, 1779825600, "alpha"),
    (5, 0.000004, 0.0, 7.0, 1779825600, "dust"),
    (6, 0.0, 5.0, 5.0, 1779825600, "dead"),
]


@pytest.fixture()
def stock_history(spark):
    rows = [(s, c, None, None, h, l, None, None, t, sym, f) for s, c, h, l, t, sym, f in STOCKS]
    ticks = spark.createDataFrame(rows, tables.table_schema(tables.STOCK_TICKS))
    return history.silver_stocks(clean.stage_stocks(ticks))


@pytest.fixture()
def coin_history(spark):
    rows = [(s, u, cap, vol, None, lu, c) for s, u, cap, vol, lu, c in COINS]
    ticks = spark.createDataFrame(rows, tables.table_schema(tables.COIN_TICKS))
    return history.silver_crypto(clean.stage_crypto(ticks))


def test_stock_history_and_kpi(stock_history):
    assert stock_history.count() == 6
    kpi = {r.symbol: r.current_price for r in gold.stock_kpi(stock_history).collect()}
    assert kpi == {"AAA": 17.0, "BBB": 50.0}


def test_stock_candles(stock_history):
    got = {(r.symbol, r.candle_time): tuple(r)[2:] for r in gold.stock_candles(stock_history).collect()}
    assert got == {
        ("AAA", dt.date(2026, 5, 25)): (9.38, 14.5, 10.0, 14.0, 12.0),
        ("AAA", dt.date(2026, 5, 26)): (11.12, 17.38, 12.0, 17.0, 15.0),
        ("BBB", dt.date(2026, 5, 25)): (49.0, 51.0, 50.0, 50.0, 50.0),
    }


def test_stock_treemap(stock_history):
    rows = gold.stock_treemap(stock_history).collect()
    assert [r.symbol for r in rows] == ["AAA"]
    assert rows[0].avg_price == pytest.approx(15.0)
    assert rows[0].volatility == pytest.approx(2.561250, abs=1e-6)
    assert rows[0].relative_volatility == pytest.approx(0.185598, abs=1e-6)


def test_market_key_history_counts_a_repeated_quote_once(spark):
    rows = [(s, c, None, None, h, l, None, None, t, sym, f) for s, c, h, l, t, sym, f in STOCKS]
    ticks = spark.createDataFrame(rows, tables.table_schema(tables.STOCK_TICKS))
    keyed = history.silver_stocks(clean.stage_stocks(ticks), key=history.STOCK_MARKET_KEY)
    vol = {r.symbol: r.volatility for r in gold.stock_volatility(keyed).collect()}
    assert vol["AAA"] == pytest.approx(2.236068, abs=1e-6)


def test_coin_kpi_and_treemap(coin_history):
    kpi = {r.crypto: tuple(r)[1:] for r in gold.crypto_kpi(coin_history).collect()}
    assert kpi["alpha"][:3] == (120.0, 2000.0, 500.12)
    assert kpi["alpha"][3] == pytest.approx(0.25006)
    assert kpi["dust"] == (0.0, 0.0, 7.0, None)
    tree = {r.crypto: tuple(r)[1:] for r in gold.crypto_treemap(coin_history).collect()}
    assert tree["alpha"][0] == pytest.approx(115.0)
    assert tree["alpha"][1] == pytest.approx(8.164966, abs=1e-6)
    assert tree["alpha"][2] == pytest.approx(0.074227, abs=1e-6)
    assert tree["dust"] == (0.0, 0.0, None)
    assert "dead" not in tree


def test_stale_treemap_row_is_kept_by_upsert(spark, stock_history):
    from quotelake.operators.upsert import keyed_upsert

    early = stock_history.where("symbol = 'BBB' or fetched_at < timestamp_ntz'2026-05-26 00:00:00'")
    first = gold.stock_treemap(early)
    stored = keyed_upsert(first, gold.stock_treemap(stock_history), ["symbol"])
    got = {r.symbol: tuple(r)[1:] for r in stored.collect()}
    assert got["BBB"] == (50.0, 0.0, 0.0)
    assert set(got) == {"AAA", "BBB"}
