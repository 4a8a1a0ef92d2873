"""Column-level helpers shared by every job: rounding, validity, time, JSON and keys."""

from quotelake.functions.json import REASON, decode_json, encode_json
from quotelake.functions.numeric import as_double, divide_or_null, round_half_even, usable_epoch, usable_price
from quotelake.functions.paths import base_name, is_feed_object, object_key
from quotelake.functions.time import (
    epoch_to_utc,
    instant_to_epoch,
    iso_text,
    iso_to_utc,
    now_epoch,
    utc_date,
    utc_to_epoch,
)

__all__ = [
    "REASON",
    "as_double",
    "base_name",
    "decode_json",
    "divide_or_null",
    "encode_json",
    "epoch_to_utc",
    "instant_to_epoch",
    "is_feed_object",
    "iso_text",
    "iso_to_utc",
    "now_epoch",
    "object_key",
    "round_half_even",
    "usable_epoch",
    "usable_price",
    "utc_date",
    "utc_to_epoch",
]
