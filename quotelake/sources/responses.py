"""Captured vendor replies turned into quote messages.

The poller stores every HTTP reply it receives (status, body, requested instrument and
poll time). These jobs keep the successful, readable replies and shape them into the
messages the topics carry: a stock reply is one flat quote, tagged here with the
requested symbol and poll time; a coin reply is an object keyed by coin id, from which
only the requested coin's entry is taken and tagged with that id. Bodies are parsed
once into VARIANT; a field that is absent, null or not a number becomes NULL, while a
failed, empty or unreadable reply is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED

STOCK_NUMBERS = ("c", "d", "dp", "h", "l", "o", "pc")
CRYPTO_NUMBERS = ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change")


def _ok_replies(responses: DataFrame, feed: str) -> DataFrame:
    return responses.where((F.col("feed") == feed) & (F.col("status") < 400) & F.col("body").isNotNull())


def with_price(responses: DataFrame) -> DataFrame:
    """All replies with column ``price``: that of the message a reply gives, NULL where it gives none."""
    doc, feed = F.col("_doc"), F.col("feed")
    entry = F.element_at(F.try_variant_get(doc, "$", "map<string,variant>"), F.col("instrument"))
    price = (F.when((feed == STOCK_FEED) & J.is_json_object(doc), J.json_number(J.json_value(doc, "$.c")))
             .when((feed == CRYPTO_FEED) & J.is_json_object(entry), J.json_number(J.json_value(entry, "$.usd"))))
    return J.with_document(responses, F.when(F.col("status") < 400, F.col("body"))).withColumn("price", price).drop("_doc")


def stock_messages(responses: DataFrame) -> DataFrame:
    """One stock message per successful reply whose body is a JSON object.

    The vendor's all-zero reply for an unknown ticker is kept; validation comes later.
    """
    parsed = J.with_document(_ok_replies(responses, STOCK_FEED), F.col("body")).where(J.is_json_object(F.col("_doc")))
    d = F.col("_doc")
    return parsed.select(
        "response_id",
        *[J.json_number(J.json_value(d, f"$.{f}")).alias(f) for f in STOCK_NUMBERS],
        J.json_number(J.json_value(d, "$.t"), integer=True).alias("t"),
        F.col("instrument").alias("symbol"),
        "fetched_at",
    )


def crypto_messages(responses: DataFrame) -> DataFrame:
    """One coin message per successful reply holding an object entry for the requested id.

    The entry is looked up by the requested id exactly as written; replies keyed by
    another coin, ``{}`` and entries that are not objects are dropped, and entries for
    other coins in the same reply are ignored.
    """
    entries = F.try_variant_get("_doc", "$", "map<string,variant>")
    entry = F.element_at(entries, F.col("instrument"))
    parsed = (
        J.with_document(_ok_replies(responses, CRYPTO_FEED), F.col("body"))
        .withColumn("_entry", F.when(entries.isNotNull(), entry))
        .where(J.is_json_object(F.col("_entry")))
    )
    e = F.col("_entry")
    return parsed.select(
        "response_id",
        *[J.json_number(J.json_value(e, f"$.{f}")).alias(f) for f in CRYPTO_NUMBERS],
        J.json_number(J.json_value(e, "$.last_updated_at"), integer=True).alias("last_updated_at"),
        F.col("instrument").alias("crypto"),
    )
