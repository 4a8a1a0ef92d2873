"""Declared schemas of every message, history and dashboard table.

Both feeds are fixed up front instead of being inferred per batch, so an empty
batch keeps its columns and a malformed record can never change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "double": T.DoubleType,
    "bigint": T.LongType,
    "int": T.IntegerType,
    "date": T.DateType,
    "timestamp_ntz": T.TimestampNTZType,
    "timestamp": T.TimestampType,
    "binary": T.BinaryType,
}

# Wire fields of one stock message, as the vendor reply plus the two poller tags.
STOCK_MESSAGE = _schema(
    "c double, d double, dp double, h double, l double, o double, pc double, "
    "t bigint, symbol string, fetched_at bigint"
)
# Wire fields of one coin message: the requested coin's entry plus its id.
CRYPTO_MESSAGE = _schema(
    "usd double, usd_market_cap double, usd_24h_vol double, usd_24h_change double, "
    "last_updated_at bigint, crypto string"
)
# Fields of one coin entry inside a vendor reply, before it is tagged with the id.
CRYPTO_ENTRY = _schema(
    "usd double, usd_market_cap double, usd_24h_vol double, usd_24h_change double, "
    "last_updated_at bigint"
)

STOCK_STAGED = _schema(
    "seq bigint, symbol string, current_price double, day_high double, day_low double, "
    "day_open double, prev_close double, change_amount double, change_percent double, "
    "market_timestamp timestamp_ntz, fetched_at timestamp_ntz"
)
CRYPTO_STAGED = _schema(
    "seq bigint, crypto string, usd double, usd_market_cap double, usd_24h_vol double, "
    "usd_24h_change double, last_updated_at timestamp_ntz"
)

SILVER_STOCKS = _schema(
    "symbol string, current_price double, day_high double, day_low double, day_open double, "
    "prev_close double, change_amount double, change_percent double, "
    "market_timestamp timestamp_ntz, fetched_at timestamp_ntz"
)
SILVER_CRYPTO = _schema(
    "crypto string, usd_price double, market_cap double, usd_24h_vol double, "
    "change_24hr double, last_updated_at timestamp_ntz"
)

STOCK_KPI = _schema("symbol string, current_price double, change_amount double, change_percent double")
CRYPTO_KPI = _schema(
    "crypto string, current_price double, market_cap double, trading_volume_24h double, "
    "market_cap_ratio double"
)
STOCK_TREEMAP = _schema("symbol string, avg_price double, volatility double, relative_volatility double")
CRYPTO_TREEMAP = _schema("crypto string, avg_price double, volatility double, relative_volatility double")
STOCK_CANDLES = _schema(
    "symbol string, candle_time date, candle_low double, candle_high double, "
    "candle_open double, candle_close double, trend_line double"
)
STOCK_VOLATILITY = _schema(
    "symbol string, n bigint, mean_price double, volatility double, relative_volatility double"
)
CRYPTO_VOLATILITY = _schema(
    "crypto string, n bigint, mean_price double, volatility double, relative_volatility double"
)
STOCK_DAILY_SUMMARY = _schema(
    "symbol string, trade_date date, n bigint, mean_price double, m2 double, low double, "
    "high double, open_price double, close_price double"
)
CRYPTO_DAILY_SUMMARY = _schema(
    "crypto string, trade_date date, n bigint, mean_price double, m2 double, "
    "last_update timestamp_ntz"
)
REJECTS = _schema("seq bigint, reason string")

# Spark's columns for a record read from, or written to, a message topic.
TOPIC_RECORD = _schema(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
BRONZE_OBJECT = _schema("object_key string, version bigint, last_modified timestamp, body string")
API_RESPONSE = _schema(
    "response_id bigint, feed string, instrument string, status int, body string, fetched_at bigint"
)
