"""Joins with a table of unique keys in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys that a join may broadcast.
HOT_KEYS = 10_000


def join_unique(rows: DataFrame, lookup: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """``rows`` joined with ``lookup``, a stored table whose ``keys`` are unique.

    ``lookup`` tells in its column ``uses`` how many of the rows hold each key. Fewer than
    ``HOT_KEYS`` keys can each hold more than a ``HOT_KEYS``-th of all rows: these travel to
    the rows, and only rows with rarer keys are shuffled. Every shuffled key is thus small.
    """
    total = lookup.agg(F.sum(uses)).first()[0] or 0
    hot = F.col(uses).cast("decimal(20,0)") * HOT_KEYS > total
    common = F.broadcast(lookup.where(hot))
    rare = rows.join(common.select(*keys), keys, "left_anti").join(lookup.where(~hot), keys)
    return rows.join(common, keys).unionByName(rare)
