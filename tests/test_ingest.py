"""Decoding of topic records, vendor replies and raw-store objects, against plain Python."""

from __future__ import annotations

import json

import pytest

from quotelake.functions.paths import CRYPTO_TOPIC, STOCK_TOPIC
from quotelake.plans import ingest
from tests.brute import CRYPTO_FIELDS, STOCK_FIELDS, decode_strict, lenient_number, parse_object, read_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return data_dir / request.param


def _by_record(rows):
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


@pytest.mark.parametrize("topic,fields,job", [
    (STOCK_TOPIC, STOCK_FIELDS, ingest.decode_stock_messages),
    (CRYPTO_TOPIC, CRYPTO_FIELDS, ingest.decode_crypto_messages),
])
def test_decode_matches_python(spark, root, topic, fields, job):
    records = [r for r in read_rows(root / "quote_topic.parquet") if r["topic"] == topic]
    expected = {}
    for r in records:
        d = decode_strict(r["value"], fields)
        if d is not None:
            expected[(r["partition"], r["offset"])] = d
    got = {(r["partition"], r["offset"]): tuple(r[f] for f in fields) for r in job(spark, str(root)).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == v, k


def test_decoded_plus_rejected_is_every_record(spark, root):
    records = read_rows(root / "quote_topic.parquet")
    rejects = ingest.quote_rejects(spark, str(root)).collect()
    decoded = (ingest.decode_stock_messages(spark, str(root)).count()
               + ingest.decode_crypto_messages(spark, str(root)).count())
    feed_records = [r for r in records if r["topic"] in (STOCK_TOPIC, CRYPTO_TOPIC)]
    assert decoded + len(rejects) == len(feed_records)
    by_id = _by_record(feed_records)
    for r in rejects:
        assert r["reason"]
        assert r["raw"] == by_id[(r["topic"], r["partition"], r["offset"])]["value"]


def test_stock_responses_match_python(spark, root):
    expected = {}
    for r in read_rows(root / "api_responses.parquet"):
        if r["feed"] != "stocks" or r["status"] >= 400:
            continue
        doc = parse_object(r["body"])
        if doc is None:
            continue
        nums = tuple(lenient_number(doc.get(f)) for f in ("c", "d", "dp", "h", "l", "o", "pc"))
        expected[r["response_id"]] = nums + (lenient_number(doc.get("t"), True), r["instrument"], r["fetched_at"])
    got = {r["response_id"]: tuple(r)[1:] for r in ingest.stock_responses(spark, str(root)).collect()}
    assert got == expected


def test_crypto_responses_match_python(spark, root):
    expected = {}
    for r in read_rows(root / "api_responses.parquet"):
        if r["feed"] != "crypto" or r["status"] >= 400:
            continue
        doc = parse_object(r["body"])
        entry = doc.get(r["instrument"]) if doc is not None else None
        if not isinstance(entry, dict):
            continue
        nums = tuple(lenient_number(entry.get(f)) for f in ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change"))
        expected[r["response_id"]] = nums + (lenient_number(entry.get("last_updated_at"), True), r["instrument"])
    got = {r["response_id"]: tuple(r)[1:] for r in ingest.crypto_responses(spark, str(root)).collect()}
    assert got == expected


def test_published_values_round_trip(spark, root):
    stocks = {r["response_id"]: r for r in ingest.stock_responses(spark, str(root)).collect()}
    records = ingest.publish_quotes(spark, str(root)).collect()
    assert all(r["key"] is None for r in records)
    stock_values = sorted(json.dumps(json.loads(r["value"]), sort_keys=True)
                          for r in records if r["topic"] == STOCK_TOPIC)
    expected = sorted(json.dumps({k: v for k, v in r.asDict().items() if k != "response_id"}, sort_keys=True)
                      for r in stocks.values())
    assert stock_values == expected


def test_latest_version_per_key(spark, root):
    latest = {}
    for r in read_rows(root / "bronze_objects.parquet"):
        k = r["object_key"]
        if k not in latest or r["version"] > latest[k]["version"]:
            latest[k] = r
    got = {r["object_key"]: (r["version"], r["body"]) for r in ingest.bronze_latest_version(spark, str(root)).collect()}
    assert got == {k: (v["version"], v["body"]) for k, v in latest.items()}


def test_bronze_objects_are_quotes_or_rejects(spark, root):
    quotes = {r["object_key"] for r in ingest.bronze_stock_quotes(spark, str(root)).where("symbol is not null").collect()}
    quotes |= {r["object_key"] for r in ingest.bronze_crypto_quotes(spark, str(root)).where("crypto is not null").collect()}
    rejects = {r["object_key"] for r in ingest.bronze_rejects(spark, str(root)).collect()}
    current = {r["object_key"] for r in ingest.bronze_latest_version(spark, str(root)).collect()
               if (r["object_key"].startswith("stocks/") or r["object_key"].startswith("crypto/"))
               and r["object_key"].endswith(".json")}
    assert not quotes & rejects
    assert quotes | rejects == current


@pytest.mark.parametrize("feed", ["stocks", "crypto"])
def test_raw_store_quotes_and_history_match_python(spark, root, feed):
    import datetime as dt
    import math

    from tests.brute import CRYPTO_FIELDS, STOCK_FIELDS

    fields, price, time, ident = ((STOCK_FIELDS, "c", "fetched_at", "symbol") if feed == "stocks"
                                  else (CRYPTO_FIELDS, "usd", "last_updated_at", "crypto"))
    latest = {}
    for w in read_rows(root / "bronze_objects.parquet"):
        k = w["object_key"]
        if k.startswith(f"{feed}/") and k.endswith(".json") and (k not in latest or w["version"] > latest[k]["version"]):
            latest[k] = w
    staged, first = {}, {}
    for w in sorted(latest.values(), key=lambda w: w["version"]):
        m = decode_strict(w["body"], fields)
        if m is None:
            continue
        msg = dict(zip(fields, m))
        p, t = msg[price], msg[time]
        if p is None or math.isnan(p) or p == 0 or t in (None, 0):
            continue
        staged[w["object_key"]] = (msg[ident], p)
        if msg[ident] is not None:
            first.setdefault((msg[ident], t), p)
    job = ingest.bronze_stock_quotes if feed == "stocks" else ingest.bronze_crypto_quotes
    got = {r["object_key"]: (r[ident], r["current_price" if feed == "stocks" else "usd"])
           for r in job(spark, str(root)).collect()}
    assert got == staged
    hist = ingest.silver_stocks_from_bronze if feed == "stocks" else ingest.silver_crypto_from_bronze
    epoch = dt.datetime(1970, 1, 1)
    got_h = {(r[ident], int((r[time] - epoch).total_seconds())): r["current_price" if feed == "stocks" else "usd_price"]
             for r in hist(spark, str(root)).collect()}
    if feed == "crypto":
        first = {k: (round(v * 1e5) / 1e5 or 0.0) for k, v in first.items()}
    assert got_h == first


def test_publish_then_decode_is_an_exact_round_trip(spark, root):
    from pyspark.sql import functions as F

    from quotelake.sources import topic

    records = ingest.publish_quotes(spark, str(root)).select(
        "topic", "key", "value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    for name, job in ((STOCK_TOPIC, ingest.stock_responses), (CRYPTO_TOPIC, ingest.crypto_responses)):
        decoded = topic.decoded_messages(records, name).drop("partition", "offset")
        original = job(spark, str(root)).drop("response_id").select(*decoded.columns)
        assert decoded.count() == original.count()
        assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
        assert topic.rejected_records(records, name).count() == 0
