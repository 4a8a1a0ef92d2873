"""Object-key helpers for the raw quote store.

A stored quote lives under ``{feed}/{instrument}/{epoch}.json``. When the instrument is
missing the key says ``UNKNOWN`` for stocks and ``None`` for coins; when the time is
missing it falls back to the second the record was written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed prefixes, topic names and the placeholder written for a missing instrument id.
STOCK_FEED = "stocks"
CRYPTO_FEED = "crypto"
STOCK_TOPIC = "stocks-quotes"
CRYPTO_TOPIC = "crypto-quotes"
MISSING_ID = {STOCK_FEED: "UNKNOWN", CRYPTO_FEED: "None"}


def object_key(feed: str, instrument: Column, epoch: Column, fallback_epoch: Column) -> Column:
    """``feed/instrument/epoch.json`` with the feed's placeholders for missing parts."""
    return F.format_string(
        f"{feed}/%s/%d.json",
        F.coalesce(instrument, F.lit(MISSING_ID[feed])),
        F.coalesce(epoch, fallback_epoch),
    )


def is_feed_object(key: Column, feed: str) -> Column:
    """True for keys under ``feed/`` ending exactly in ``.json`` (case sensitive)."""
    return key.startswith(f"{feed}/") & key.endswith(".json")


def base_name(key: Column) -> Column:
    """The last path element of an object key."""
    return F.substring_index(key, "/", -1)
