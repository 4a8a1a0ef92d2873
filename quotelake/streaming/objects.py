"""The scheduled run as a stream over a raw-store folder.

New ``*.json`` objects arrive as micro-batches of a file stream; each batch goes, per
feed, through staging, quarantine, insert-if-absent into the history and the dashboard
tables, exactly as one scheduled run does. The checkpoint remembers the objects taken,
so a restart continues with the objects that appeared since. The query's id and its
batch numbers key every write, so the scheduled job and other queries may share the store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.plans.refresh import apply_objects
from quotelake.sources.store import QuoteStore
from quotelake.streaming.history import query_id


@dataclass
class RawStoreBatchWriter:
    """``foreachBatch`` body: apply a micro-batch of new raw objects for each feed."""

    store: QuoteStore
    feeds: tuple[str, ...] = (STOCK_FEED, CRYPTO_FEED)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for feed in self.feeds:
                apply_objects(self.store, batch, feed, batch_id, query_id(batch))
        finally:
            batch.unpersist()
