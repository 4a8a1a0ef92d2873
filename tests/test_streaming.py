"""Streaming jobs: any split into micro-batches, restarts and replays give the batch result."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest

from quotelake.functions.paths import STOCK_FEED
from quotelake.plans import dashboards, history
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore
from quotelake.streaming import history as sh
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def _write_chunks(src: str, folder, bounds, name="chunk") -> None:
    """Write seq ranges of a table as separate files, in order, so each is one micro-batch."""
    table = pq.read_table(src)
    seq = table.column("seq").to_pylist()
    for i, (lo, hi) in enumerate(bounds):
        keep = [lo <= s < hi for s in seq]
        pq.write_table(table.filter(keep), str(folder / f"{name}-{i:03d}.parquet"))
        time.sleep(0.05)


def _run(spark, folder, store, **flags):
    stream = (spark.readStream.schema(tables.table_schema(tables.STOCK_TICKS))
              .option("maxFilesPerTrigger", 1).parquet(str(folder)))
    sh.run_to_end(stream, sh.HistoryBatchWriter(store, STOCK_FEED, **flags), store.path("_checkpoints/q"))


def test_history_is_the_same_for_any_batches_and_restarts(spark, root, scratch_dir):
    src = f"{root}/stock_ticks.parquet"
    seqs = sorted(pq.read_table(src).column("seq").to_pylist())
    cut1, cut2 = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    inbox = scratch_dir / "inbox"
    inbox.mkdir()
    store = QuoteStore(spark, str(scratch_dir / "store"))
    _write_chunks(src, inbox, [(0, cut1), (cut1, cut2)])
    _run(spark, inbox, store, gold=True, daily=True)
    # A restart after a stop picks up only the new file; a replayed chunk changes nothing.
    _write_chunks(src, inbox, [(cut2, 10**18), (0, cut1)], name="later")
    _run(spark, inbox, store, gold=True, daily=True)
    expected = spark_rows(history.silver_stocks(spark, root))
    got = spark_rows(sh.stored_history(store, STOCK_FEED))
    assert_same_rows(got, expected, list(history.silver_stocks(spark, root).columns))
    kpi = sh.stored_gold(store, "gold_stocks_kpi")
    assert_same_rows(spark_rows(kpi), spark_rows(dashboards.stock_kpi(spark, root)), kpi.columns)
    # The stored treemap also keeps stale rows of symbols absent on the newest latest day.
    snapshot = dashboards.stock_treemap(spark, root)
    treemap = sh.stored_gold(store, "gold_stocks_treemap").join(snapshot.select("symbol"), "symbol", "left_semi")
    assert_same_rows(spark_rows(treemap), spark_rows(snapshot), treemap.columns)
    candles = sh.daily_candles(store)
    assert_same_rows(spark_rows(candles), spark_rows(dashboards.stock_candle_history(spark, root)), candles.columns)
    recent = sh.recent_candles_from_summary(store)
    assert_same_rows(spark_rows(recent), spark_rows(dashboards.stock_candles(spark, root)), recent.columns)


def test_retried_batch_changes_nothing(spark, root, scratch_dir):
    store = QuoteStore(spark, str(scratch_dir / "retry"))
    writer = sh.HistoryBatchWriter(store, STOCK_FEED, gold=True)
    batch = tables.stock_ticks(spark, root)
    writer(batch, 0)
    first = spark_rows(sh.stored_history(store, STOCK_FEED))
    writer(batch, 0)
    assert_same_rows(spark_rows(sh.stored_history(store, STOCK_FEED)), first,
                     list(history.silver_stocks(spark, root).columns))


def test_interrupted_batch_is_resumed_exactly(spark, root, scratch_dir):
    from quotelake.operators import clean
    from quotelake.operators import history as ops
    from quotelake.plans import maintain

    store = QuoteStore(spark, str(scratch_dir / "resume"))
    table = maintain.STOCK_HISTORY
    candidates = ops.silver_stocks(clean.stage_stocks(tables.stock_ticks(spark, root)))
    # The first attempt stops after the change log and the history append.
    changes, fresh = maintain.write_changes(store, table, candidates, 7)
    maintain.append_changes(store, table, changes, fresh)
    maintain.apply_batch(store, table, candidates, 7)
    maintain.apply_batch(store, table, candidates, 7)
    for name, job in [("gold_stocks_kpi", dashboards.stock_kpi), ("gold_stocks_treemap", dashboards.stock_treemap),
                      ("gold_stocks_candles", dashboards.stock_candles)]:
        got = sh.stored_gold(store, name)
        assert_same_rows(spark_rows(got), spark_rows(job(spark, root)), got.columns)
    assert_same_rows(spark_rows(sh.stored_history(store, STOCK_FEED)), spark_rows(history.silver_stocks(spark, root)),
                     list(table.schema.fieldNames()))


def _r(x, d):
    if x is None:
        return None
    y = round(x * 10**d) / 10**d
    return 0.0 if y == 0 else y


def test_window_candles_follow_any_batches(spark, root, scratch_dir):
    from quotelake.streaming import candles as sc

    src = f"{root}/stock_ticks.parquet"
    seqs = sorted(pq.read_table(src).column("seq").to_pylist())
    cut = seqs[len(seqs) // 2]
    inbox = scratch_dir / "inbox"
    inbox.mkdir()
    store = QuoteStore(spark, str(scratch_dir / "store"))

    def run():
        stream = (spark.readStream.schema(tables.table_schema(tables.STOCK_TICKS))
                  .option("maxFilesPerTrigger", 1).parquet(str(inbox)))
        sh.run_to_end(stream, sh.HistoryBatchWriter(store, STOCK_FEED, changes=True), store.path("_checkpoints/h"))
        sc.keep_daily_candles(store, sc.change_log_stream(spark, store), store.path("_checkpoints/w")).awaitTermination()

    _write_chunks(src, inbox, [(0, cut)])
    run()
    _write_chunks(src, inbox, [(cut, 10**18), (0, cut)], name="later")
    run()
    got = sc.window_candles(store)
    assert_same_rows(spark_rows(got), spark_rows(dashboards.stock_candle_history(spark, root)), got.columns)
