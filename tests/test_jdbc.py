"""The keyed-upsert statement sent to a dashboard database (no database is started)."""

from __future__ import annotations

from quotelake.sources.jdbc import merge_statement

COLUMNS = ["symbol", "candle_time", "candle_low", "candle_high"]


def test_standard_merge_updates_every_non_key_column_and_inserts_new_keys():
    sql = merge_statement("gold_candles", "gold_candles_staging", COLUMNS, ["symbol", "candle_time"], "merge")
    assert sql.startswith("MERGE INTO gold_candles t USING gold_candles_staging s")
    assert "ON t.symbol = s.symbol AND t.candle_time = s.candle_time" in sql
    assert "UPDATE SET candle_low = s.candle_low, candle_high = s.candle_high" in sql
    assert "INSERT (symbol, candle_time, candle_low, candle_high)" in sql
    assert "DELETE" not in sql


def test_mysql_upsert_uses_the_primary_key():
    sql = merge_statement("gold_candles", "gold_candles_staging", COLUMNS, ["symbol", "candle_time"], "mysql")
    assert sql.endswith("ON DUPLICATE KEY UPDATE candle_low = VALUES(candle_low), candle_high = VALUES(candle_high)")
