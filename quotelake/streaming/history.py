"""Continuous loading of quote messages into the history and the dashboard tables.

Each micro-batch is handled by ``foreachBatch``: rejected messages go to the
quarantine (replaced per query and batch, so a retried batch does not add them twice), the
batch's first valid arrival per key is inserted into the history unless the key is
already stored, and then, depending on the job, the dashboard tables are refreshed.
No watermark is used: a late quote is never dropped for its age, and deduplication
is against the stored history rather than within a time window. Every step is
idempotent, so a stop or failure anywhere followed by a restart from the checkpoint
gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.operators import clean, gold, history, summary
from quotelake.plans.maintain import (
    CRYPTO_HISTORY,
    DAILY_CANDLES,
    STOCK_CANDLES_SCHEMA,
    STOCK_HISTORY,
    append_changes,
    apply_batch,
    load_history,
    read_day_state,
    read_history,
    write_changes,
)
from quotelake.sources.store import QuoteStore

JOB, BATCH = "job", "batch_id"


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that runs ``batch``.

    It lives in the query's checkpoint, and batch numbers count within it.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "stream"


@dataclass
class HistoryBatchWriter:
    """The ``foreachBatch`` body for one feed.

    ``gold`` keeps the feed's dashboard tables current after every batch, from the
    stored day and latest-row state. ``daily`` (stocks only) also upserts every
    touched day's candle into a stored candle table without the recent-days cut.
    ``changes`` only loads the history, but through the per-batch change log, which a
    downstream stream (the daily candle aggregate) reads.
    """

    store: QuoteStore
    feed: str
    gold: bool = False
    daily: bool = False
    changes: bool = False

    @property
    def table(self):
        return STOCK_HISTORY if self.feed == STOCK_FEED else CRYPTO_HISTORY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        job = query_id(batch)
        if self.feed == STOCK_FEED:
            rejects, candidates = clean.stock_rejects(batch), history.silver_stocks(clean.stage_stocks(batch))
        else:
            rejects, candidates = clean.crypto_rejects(batch), history.silver_crypto(clean.stage_crypto(batch))
        self.store.overwrite_partitions(f"{self.feed}_stream_quarantine",
                                        rejects.withColumns({JOB: F.lit(job), BATCH: F.lit(batch_id)}), [JOB, BATCH])
        if self.gold or self.daily:
            apply_batch(self.store, self.table, candidates, batch_id, daily_candles=self.daily, job=job)
        elif self.changes:
            log, just_written = write_changes(self.store, self.table, candidates, batch_id, job)
            append_changes(self.store, self.table, log, just_written)
        else:
            load_history(self.store, self.table, candidates)


def start(stream: DataFrame, writer, checkpoint: str, every: str = "1 minute"):
    """Start ``writer`` as a continuous query with a micro-batch every ``every``.

    Returns the running query; a restart with the same checkpoint resumes it.
    """
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def run_to_end(stream: DataFrame, writer, checkpoint: str) -> None:
    """Process everything available now through ``writer``, then stop.

    Progress is committed to ``checkpoint`` after every micro-batch; running again with
    the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_history(store: QuoteStore, feed: str) -> DataFrame:
    return read_history(store, STOCK_HISTORY if feed == STOCK_FEED else CRYPTO_HISTORY)


def stored_gold(store: QuoteStore, name: str) -> DataFrame:
    table = next(g for h in (STOCK_HISTORY, CRYPTO_HISTORY) for g in h.gold if g.name == name)
    return store.read_snapshot(name, table.schema)


def recent_candles_from_summary(store: QuoteStore) -> DataFrame:
    """The 12-latest-days candle snapshot derived from the stored day state."""
    view = summary.stock_summary_view(read_day_state(store, STOCK_HISTORY))
    return gold.recent_candles(summary.candles_from_summary(view))


def daily_candles(store: QuoteStore) -> DataFrame:
    return store.read_snapshot(DAILY_CANDLES, STOCK_CANDLES_SCHEMA)


__all__ = ["CRYPTO_FEED", "STOCK_FEED", "HistoryBatchWriter", "run_to_end"]
