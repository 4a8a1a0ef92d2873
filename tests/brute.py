"""Plain-Python restatements of the decoding rules, used as brute-force references."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

STOCK_FIELDS = {"c": float, "d": float, "dp": float, "h": float, "l": float, "o": float, "pc": float,
                "t": int, "symbol": str, "fetched_at": int}
CRYPTO_FIELDS = {"usd": float, "usd_market_cap": float, "usd_24h_vol": float, "usd_24h_change": float,
                 "last_updated_at": int, "crypto": str}
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"non-finite constant {name}")


def parse_object(raw):
    """The decoded dict, or None when the bytes/text are not one strict JSON object."""
    if raw is None:
        return None
    if isinstance(raw, bytes):
        try:
            raw = raw.decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        doc = json.loads(raw, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def typed(value, kind):
    """(ok, value) for a JSON value against a declared kind."""
    if value is None:
        return True, None
    if kind is str:
        return isinstance(value, str), value if isinstance(value, str) else None
    if isinstance(value, bool):
        return False, None
    if kind is int:
        ok = isinstance(value, int) and LONG_MIN <= value <= LONG_MAX
        return ok, value if ok else None
    ok = isinstance(value, (int, float))
    return ok, float(value) if ok else None


def decode_strict(raw, fields):
    """Decoded field tuple, or None when the record must be rejected."""
    doc = parse_object(raw)
    if doc is None:
        return None
    out = []
    for name, kind in fields.items():
        ok, v = typed(doc.get(name), kind)
        if not ok:
            return None
        out.append(v)
    return tuple(out)


def lenient_number(value, integer=False):
    if isinstance(value, bool) or value is None:
        return None
    if integer:
        return value if isinstance(value, int) and LONG_MIN <= value <= LONG_MAX else None
    return float(value) if isinstance(value, (int, float)) else None


def read_rows(path):
    return pq.read_table(path).to_pylist()


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
