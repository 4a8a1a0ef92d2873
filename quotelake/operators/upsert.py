"""Write semantics of the history and dashboard tables, as DataFrame algebra.

``insert_if_absent`` adds only keys the table lacks (a stored row always wins);
``keyed_upsert`` replaces the other columns of matched keys, inserts new keys and never
deletes. Both return the rows to write; the table layer decides how to store them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keyed_upsert(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``fresh``, plus every ``fresh`` row.

    The anti-join's build side is ``fresh``'s keys; adaptive execution broadcasts it
    when its measured size is small and falls back to a sort-merge join otherwise.
    """
    keys = list(keys)
    kept = stored.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet.

    The stored table can be far larger than a batch, so it is never shuffled whole:
    first the stored keys that also occur in the batch are found with a semi-join
    whose build side is the batch, then the batch is anti-joined with that small set.
    """
    keys = list(keys)
    batch_keys = incoming.select(*keys)
    existing = stored.select(*keys).join(batch_keys, keys, "left_semi")
    return incoming.join(existing, keys, "left_anti")
