"""Property tests on made-up quote rows: a plain-Python model of the history and dashboards.

Rows are generated with nulls, NaN, zero and negative prices, repeated arrivals,
conflicting payloads under one key and ties on market time; results must not depend
on row order or on how the rows are partitioned.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators import clean, gold, history
from quotelake.sources import tables
from tests.compare import assert_same_rows, spark_rows

SCHEMA = tables.table_schema(tables.STOCK_TICKS)
DAY0 = 1_779_700_000
_EPOCH = dt.datetime(1970, 1, 1)

prices = st.one_of(st.none(), st.just(0.0), st.just(float("nan")), st.just(-1.0),
                   st.floats(min_value=0.01, max_value=500, allow_nan=False).map(lambda x: round(x, 3)))
tick = st.tuples(
    prices,                                              # c
    st.sampled_from([None, 1.0, 2.125]),                 # h
    st.sampled_from([None, 0.5, 0.125]),                 # l
    st.sampled_from([None, 0, DAY0, DAY0 + 3600, DAY0 + 90_000, DAY0 + 200_000]),  # t
    st.sampled_from([None, "AAA", "aaa", "AAA ", "BBB"]),  # symbol
    st.sampled_from([None, 0, DAY0 + 5, DAY0 + 7, DAY0 + 100_000]),  # fetched_at
)


def _rows(ticks):
    return [(i + 1, c, None, None, h, l, None, None, t, sym, f) for i, (c, h, l, t, sym, f) in enumerate(ticks)]


def _r(x, d):
    if x is None:
        return None
    y = round(x * 10**d) / 10**d  # Python rounds halves to even on the scaled double, like rint
    return 0.0 if y == 0 else y


def model_history(rows):
    first = {}
    for seq, c, d, dp, h, l, o, pc, t, sym, f in sorted(rows):
        ok = c is not None and not math.isnan(c) and c != 0 and f not in (None, 0) and sym is not None
        if ok and (sym, f) not in first:
            first[(sym, f)] = (sym, c, _r(h, 2), _r(l, 2), t, f)
    return list(first.values())


def model_candles(hist):
    days = defaultdict(list)
    for sym, c, h, l, t, f in hist:
        if t is not None:
            days[(sym, t // 86400)].append((t, f, c, h, l))
    out = []
    for (sym, day), qs in days.items():
        qs.sort()
        lows = [q[4] for q in qs if q[4] is not None]
        highs = [q[3] for q in qs if q[3] is not None]
        out.append((sym, day, min(lows) if lows else None, max(highs) if highs else None,
                    qs[0][2], qs[-1][2], sum(q[2] for q in qs) / len(qs)))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticks=st.lists(tick, min_size=0, max_size=40), parts=st.integers(1, 5), seed=st.randoms())
def test_history_and_candles_match_model(spark, ticks, parts, seed):
    rows = _rows(ticks)
    shuffled = rows[:]
    seed.shuffle(shuffled)
    df = spark.createDataFrame(shuffled + shuffled[: len(shuffled) // 3], SCHEMA).repartition(parts)
    hist = history.silver_stocks(clean.stage_stocks(df))
    expected = model_history(rows)
    got = [(r.symbol, r.current_price, r.day_high, r.day_low,
            None if r.market_timestamp is None else int((r.market_timestamp - _EPOCH).total_seconds()),
            int((r.fetched_at - _EPOCH).total_seconds())) for r in hist.collect()]
    assert_same_rows(got, expected, ["symbol", "c", "h", "l", "t", "f"])
    candles = gold.candle_history(hist)
    got_c = [(r[0], (r[1] - _EPOCH.date()).days, *r[2:]) for r in spark_rows(candles)]
    assert_same_rows(got_c, model_candles(expected), candles.columns)


_values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
_fields = st.dictionaries(st.sampled_from(["c", "d", "t", "symbol", "fetched_at", "price", "note"]), _values, max_size=6)


def _encode(doc, mangle, seed):
    text = json.dumps(doc)
    if mangle == "nan" and "c" in doc:
        text = text.replace(json.dumps(doc["c"]), "NaN", 1) if doc["c"] is not None else text
    elif mangle == "quoted" and isinstance(doc.get("c"), (int, float)) and not isinstance(doc.get("c"), bool):
        text = text.replace(json.dumps(doc["c"]), f'"{doc["c"]}"', 1)
    elif mangle == "truncate" and len(text) > 2:
        text = text[: seed.randrange(1, len(text) - 1)]
    raw = text.encode("utf-8")
    if mangle == "bad_bytes":
        raw = raw.replace(b"{", b"{\xff", 1)
    return raw


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(st.tuples(_fields, st.sampled_from(["none", "nan", "quoted", "truncate", "bad_bytes"])),
                     min_size=1, max_size=25), seed=st.randoms())
def test_strict_decoding_matches_python(spark, docs, seed):
    from quotelake import schemas
    from quotelake.functions import REASON, decode_json
    from tests.brute import decode_strict

    # Made-up topic values: generated documents, some deliberately corrupted.
    fields = {"c": float, "d": float, "dp": float, "h": float, "l": float, "o": float, "pc": float,
              "t": int, "symbol": str, "fetched_at": int}
    raws = [_encode(doc, mangle, seed) for doc, mangle in docs]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i long, value binary")
    got = {r["i"]: (None if r[REASON] is not None else tuple(r[f] for f in fields))
           for r in decode_json(df, "value", schemas.STOCK_MESSAGE).collect()}
    for i, raw in enumerate(raws):
        assert got[i] == decode_strict(raw, fields), raw


_ids = st.one_of(st.none(), st.sampled_from(["AAA", "aaa ", "", "b/c", "ÄÖ"]), st.integers(0, 9), st.booleans())
_times = st.one_of(st.none(), st.integers(-5, 2**40), st.floats(0, 1e10, allow_nan=False), st.text(max_size=4))


def _landing_key(raw, ts_seconds):
    try:
        doc = json.loads(raw.decode("utf-8"), parse_constant=lambda x: 1 / 0)
    except (ValueError, ZeroDivisionError, UnicodeDecodeError):
        doc = None
    doc = doc if isinstance(doc, dict) else {}
    ident = doc.get("symbol") if isinstance(doc.get("symbol"), str) else "UNKNOWN"
    epoch = doc.get("fetched_at")
    if not isinstance(epoch, int) or isinstance(epoch, bool) or not -(2**63) <= epoch < 2**63:
        epoch = ts_seconds
    return f"stocks/{ident}/{epoch}.json"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(replies=st.lists(st.tuples(
    st.sampled_from(["alpha", "Alpha", " alpha"]),
    st.dictionaries(st.sampled_from(["alpha", "Alpha", "beta"]),
                    st.one_of(st.dictionaries(st.sampled_from(["usd", "usd_24h_vol", "last_updated_at", "x"]), _values,
                                              max_size=4), _values), max_size=3),
    st.sampled_from([200, 200, 429, 500]), st.sampled_from(["none", "truncate", "nan"])), min_size=1, max_size=20),
    seed=st.randoms())
def test_coin_replies_match_python(spark, replies, seed):
    from quotelake.sources.responses import crypto_messages
    from tests.brute import lenient_number, parse_object

    # Made-up coin vendor replies, some keyed by other coins, failed or corrupted.
    rows = []
    for i, (inst, body, status, mangle) in enumerate(replies):
        text = _encode(body, "truncate" if mangle == "truncate" else "none", seed).decode("utf-8")
        if mangle == "nan":
            text = text.replace("0", "NaN", 1)
        rows.append((i, "crypto", inst, status, text, 1779825600))
    df = spark.createDataFrame(rows, tables.table_schema(tables.API_RESPONSES))
    got = {r["response_id"]: tuple(r)[1:] for r in crypto_messages(df).collect()}
    expected = {}
    for i, inst, status, text, _ in [(r[0], r[2], r[3], r[4], r[5]) for r in rows]:
        doc = parse_object(text) if status < 400 else None
        entry = doc.get(inst) if doc is not None else None
        if isinstance(entry, dict):
            nums = tuple(lenient_number(entry.get(f)) for f in ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change"))
            expected[i] = nums + (lenient_number(entry.get("last_updated_at"), True), inst)
    assert got == expected
