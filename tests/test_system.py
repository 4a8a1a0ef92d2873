"""The whole system from topic to dashboards, stores shared by several jobs, and quality reports."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.functions.paths import CRYPTO_FEED
from quotelake.operators import clean, gold, history
from quotelake.plans import history as history_jobs
from quotelake.plans import ingest, refresh, rejects, system
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore
from quotelake.streaming.history import HistoryBatchWriter, stored_history
from quotelake.streaming.landed import QUARANTINE
from quotelake.streaming.objects import RawStoreBatchWriter


def values(df):
    return {(r["table"], r["instrument"], r["candle_time"], r["field"]): r["value"] for r in df.collect()}


def assert_close(actual, expected):
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        assert actual[key] == (None if value is None else pytest.approx(value, rel=1e-9)), key


def batch_values(spark, root):
    """The dashboards computed in one go from the decoded topic, without any store."""
    order = tables.quote_topic(spark, root).select("topic", "partition", "offset", F.row_number().over(
        Window.partitionBy("topic").orderBy("timestamp", "partition", "offset")).alias("seq"))
    arrival = lambda topic: order.where(F.col("topic") == topic).drop("topic")
    stocks = ingest.decode_stock_messages(spark, root).join(arrival("stocks-quotes"), ["partition", "offset"])
    coins = ingest.decode_crypto_messages(spark, root).join(arrival("crypto-quotes"), ["partition", "offset"])
    stocks, coins = history.silver_stocks(clean.stage_stocks(stocks)), history.silver_crypto(clean.stage_crypto(coins))
    datasets = {"stock_kpi": gold.stock_kpi(stocks), "stock_treemap": gold.stock_treemap(stocks), "stock_candles": gold.stock_candles(stocks),
                "crypto_kpi": gold.crypto_kpi(coins), "crypto_treemap": gold.crypto_treemap(coins)}
    found = {}
    for name, df in datasets.items():
        for row in map(lambda r: r.asDict(), df.collect()):
            instrument, day = row.pop("symbol", None) or row.pop("crypto", None), row.pop("candle_time", None)
            found |= {(name, instrument, day, field): value for field, value in row.items()}
    return found


def test_dashboards_from_the_topic_equal_batch_results(spark, data_dir):
    root = str(data_dir / "sf0.001")
    assert_close(values(system.topic_to_dashboard(spark, root)), batch_values(spark, root))


def test_stops_between_landing_and_refresh_change_nothing(spark, data_dir, scratch_dir):
    records = spark.read.parquet(str(data_dir / "sf0.001" / "quote_topic.parquet"))
    early = F.col("timestamp") < "2026-03-20"
    root, store = str(scratch_dir / "topic"), QuoteStore(spark, str(scratch_dir / "store"))
    records.where(early).repartition(3).write.parquet(f"{root}/quote_topic.parquet")
    system.land_topics(store, tables.stream_table(spark, root, tables.QUOTE_TOPIC, max_files_per_trigger=1))
    records.where(~early).write.mode("append").parquet(f"{root}/quote_topic.parquet")
    after_restart = values(system.topic_to_dashboard(spark, root, store.root))
    assert_close(after_restart, batch_values(spark, root))
    assert values(system.topic_to_dashboard(spark, root, store.root)) == after_restart
    landed = spark.read.parquet(store.path(system.RAW_STORE))
    assert landed.count() == records.count() == landed.select("feed", "partition", "offset").distinct().count()
    undecodable = spark.read.parquet(store.path(QUARANTINE)).where("reason not rlike 'missing|zero|NaN|range'")
    assert undecodable.count() == ingest.quote_rejects(spark, root).count()


def test_scheduled_runs_and_streams_share_a_store(spark, data_dir, scratch_dir):
    store = QuoteStore(spark, str(scratch_dir))
    refresh.refresh_crypto_gold(spark, str(data_dir / "sf0.001"), store.root).collect()
    before, staged = stored_history(store, CRYPTO_FEED).count(), spark.read.parquet(store.path("crypto_staging")).count()
    body = json.dumps({"usd": 2.5, "last_updated_at": 1780000000, "crypto": "made-up-coin"})
    new = spark.createDataFrame([("crypto/made-up-coin/1780000000.json", 1, None, body)], "object_key string, version long, last_modified timestamp, body string")
    for _ in range(2):  # a repeated batch changes nothing
        RawStoreBatchWriter(store)(new, 1)
        assert stored_history(store, CRYPTO_FEED).count() == before + 1
        assert spark.read.parquet(store.path("crypto_staging")).count() == staged + 1


def test_rejects_of_later_queries_are_added(spark, scratch_dir):
    store = QuoteStore(spark, str(scratch_dir))
    bad = spark.createDataFrame([(1, None, None, None, None, 5, "made-up-coin")],
                                "seq long, usd double, usd_market_cap double, usd_24h_vol double, usd_24h_change double, last_updated_at long, crypto string")
    context = spark.sparkContext
    for query in ("first", "second", "second"):
        context.setLocalProperty("sql.streaming.queryId", query)
        HistoryBatchWriter(store, CRYPTO_FEED)(bad, 0)
    context.setLocalProperty("sql.streaming.queryId", None)
    assert spark.read.parquet(store.path("crypto_stream_quarantine")).count() == 2


def test_quarantine_report_counts_every_reject(spark, data_dir):
    root = str(data_dir / "sf0.01")
    report = rejects.quarantine_report(spark, root).collect()
    totals, classes = Counter(), defaultdict(set)
    for row in report:
        totals[row["source"]] += row["n"]
        classes[row["source"]].add(row["reason"])
    assert totals == {
        "topic": ingest.quote_rejects(spark, root).count(), "store": ingest.bronze_rejects(spark, root).count(),
        "ticks": history_jobs.stock_rejects(spark, root).count() + history_jobs.crypto_rejects(spark, root).count()}
    assert classes["topic"] <= {"missing", "malformed", "type"} and classes["ticks"] <= {"price", "time", "instrument"}
    late = [r for r in report if r["source"] == "ticks" and r["reason"] == "time"]
    assert late and all(r["day"] is None for r in late)


def json_type(value):
    if value is None:
        return "null"
    return {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}[type(value)]


def test_field_report_equals_a_count_in_memory(spark, scratch_dir):
    # Made-up records, some damaged on purpose.
    bodies = ['{"c": 1.5, "symbol": "A", "t": null}', '{"c": "1.5", "Symbol": "A", "extra": {"c": [1]}}', '{"c": 1, "": true, "a.b": [], "$.c": 0}', '{"c": NaN}',
              '{"c": 1},0]', "[1]", "", '{"crypto": 5, "usd": -1e3}', "{}"]
    values_ = [b.encode() for b in bodies] + [b'{"c": "\xff"}', None]
    rows = [(None, v, topic, 0, i, i, 0) for topic in ("stocks-quotes", "crypto-quotes") for i, v in enumerate(values_)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long, timestampType int")
    records.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("at").alias("timestamp"), "timestampType").write.parquet(str(scratch_dir / "quote_topic.parquet"))
    declared = {"stocks-quotes": {"c": "number", "symbol": "string", "t": "number"}, "crypto-quotes": {"usd": "number", "crypto": "string"}}
    expected = defaultdict(list)
    for topic in declared:
        for at, body in enumerate(bodies):
            if at not in (3, 4, 5, 6):
                for field, value in json.loads(body).items():
                    expected[topic, field, json_type(value)].append(at)
    report = rejects.topic_field_report(spark, str(scratch_dir)).withColumns({c: F.unix_seconds(c) for c in ("first_seen", "last_seen")})
    assert {tuple(r) for r in report.collect()} == {
        (topic, field, kind, len(seen), min(seen), max(seen), field in declared[topic] and kind in ("null", declared[topic][field])) for (topic, field, kind), seen in expected.items()}
