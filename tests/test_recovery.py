"""Histories completed from other captures: nothing stored changes, and each quote has its first source."""

from __future__ import annotations

from quotelake.plans import history, ingest, recovery
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, read_history
from quotelake.sources.store import QuoteStore


def _prices(df, instrument, time, price):
    return {(r[0], r[1]): r[2] for r in df.select(instrument, time, price).collect()}


def test_missing_quotes_are_recovered_once(spark, data_dir, scratch_dir):
    root, store = str(data_dir / "sf0.001"), QuoteStore(spark, str(scratch_dir / "store"))
    rows = recovery.recover_history(spark, root, store.root).collect()
    got = {(r.feed, r.instrument, r.quote_time): (r.source, r.price) for r in rows}
    assert len(got) == len(rows) and {source for source, _ in got.values()} == set(recovery.CAPTURES)

    feeds = (("stocks", STOCK_HISTORY, ("symbol", "fetched_at", "current_price"), history.silver_stocks, ingest.silver_stocks_from_bronze),
             ("crypto", CRYPTO_HISTORY, ("crypto", "last_updated_at", "usd_price"), history.silver_crypto, ingest.silver_crypto_from_bronze))
    for feed, table, columns, ticks, bronze in feeds:
        stored, raw = _prices(ticks(spark, root), *columns), _prices(bronze(spark, root), *columns)
        mine = {key[1:]: value for key, value in got.items() if key[0] == feed}
        assert {k: p for k, (source, p) in mine.items() if source == "ticks"} == stored
        assert {k: p for k, (source, p) in mine.items() if source == "store"} == {k: p for k, p in raw.items() if k not in stored}
        assert _prices(read_history(store, table), *columns) == {k: p for k, (_, p) in mine.items()}
        assert read_history(store, table).count() == len(mine)

    again = recovery.recover_history(spark, root, store.root)
    assert again.count() == len(got) == sum(read_history(store, table).count() for _, table, *_ in feeds)
