"""Every topic record has one outcome, and a record that is missing from the store shows as lost."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quotelake.plans import ingest, system, traces
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, read_history
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore

TOPICS = {"stocks-quotes": (STOCK_HISTORY, ingest.decode_stock_messages, "c", "symbol", "fetched_at"),
          "crypto-quotes": (CRYPTO_HISTORY, ingest.decode_crypto_messages, "usd", "crypto", "last_updated_at")}


def expected(spark, root):
    """The outcome of every record by a plain walk over the topic in arrival order."""
    found = Counter()
    for topic, (_, decode, price, instrument, time) in TOPICS.items():
        messages = {(m["partition"], m["offset"]): (m[price], m[instrument], m[time]) for m in decode(spark, root).collect()}
        seen = set()
        records = tables.quote_topic(spark, root).where(F.col("topic") == topic)
        for day, partition, offset in records.selectExpr("unix_micros(timestamp) div 86400000000", "partition", "offset").orderBy("timestamp", "partition", "offset").collect():
            value, *key = messages.get((partition, offset), (None, None))
            if (partition, offset) not in messages:
                outcome = "undecodable"
            elif not value or not key[1] or key[0] is None:
                outcome = "invalid"
            else:
                outcome = "repeated" if tuple(key) in seen else "stored"
                seen.add(tuple(key))
            found[topic, day, outcome] += 1
    return found


def test_every_record_is_accounted_for(spark, data_dir, scratch_dir):
    root, store = str(data_dir / "sf0.001"), QuoteStore(spark, str(scratch_dir / "store"))
    traced = traces.trace_messages(spark, root, store.root).withColumn("day", F.unix_date("day"))
    got = {(r.topic, r.day, r.outcome): r.n for r in traced.collect()}
    assert got == expected(spark, root)
    for topic, (table, *_) in TOPICS.items():
        assert sum(n for (name, _, outcome), n in got.items() if (name, outcome) == (topic, "stored")) == read_history(store, table).count()

    # Records that arrive after the last landing are in no table yet.
    late = tables.quote_topic(spark, root).select("topic", "partition", (F.col("offset") + 10**9).alias("offset"), "timestamp")
    assert {r.outcome for r in traces.record_outcomes(store, late).select("outcome").distinct().collect()} == {"lost"}
    system.refresh_from_landed(store)
    assert {(r.topic, r.day, r.outcome): r.n for r in traces.trace_messages(spark, root, store.root).withColumn("day", F.unix_date("day")).collect()} == got
