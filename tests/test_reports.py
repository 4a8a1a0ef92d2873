"""The feed reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from quotelake.plans import dashboards, history, ingest, reports, stores
from quotelake.sources import tables

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_landing_delay(spark):
    first = {}
    for r in tables.bronze_objects(spark, ROOT).selectExpr("object_key k", "version v", "unix_micros(last_modified) w").collect():
        first[r.k] = min(first.get(r.k, (r.v, r.w)), (r.v, r.w))
    groups = defaultdict(list)
    for key, (_, written) in first.items():
        found = re.fullmatch(r"(stocks|crypto)/(?:.*/)?([0-9]+)\.json", key, re.S)
        if found and not key.startswith(("stocks/UNKNOWN/", "crypto/None/")):
            groups[found[1], int(found[2]) // 86400].append((written - int(found[2]) * 10**6, written // 86400 // 10**6))
    want = {}
    for (feed, day), rows in groups.items():
        delays = sorted(d for d, _ in rows)
        at = lambda percent: delays[math.ceil(len(delays) * percent / 100) - 1] / 1e6
        want[feed, dt.date(1970, 1, 1) + dt.timedelta(day)] = (len(rows), at(50), at(95), delays[-1] / 1e6, sum(w > day for _, w in rows))
    got = {(r.feed, r.day): tuple(r)[2:] for r in reports.landing_delay(spark, ROOT).collect()}
    assert got == want and len(got) > 50


def test_quote_gaps(spark):
    want = {}
    for feed, rows in (("stocks", history.silver_stocks(spark, ROOT).select("symbol", "fetched_at")),
                       ("crypto", history.silver_crypto(spark, ROOT).select("crypto", "last_updated_at"))):
        times = defaultdict(list)
        for instrument, at in rows.collect():
            times[instrument].append(at)
        end = max(max(t) for t in times.values())
        for instrument, t in times.items():
            t.sort()
            gap, start = max(((b - a, a) for a, b in zip(t, t[1:], strict=False)), key=lambda g: g[0], default=(None, None))
            want[feed, instrument] = (len(t), t[0], t[-1], gap and int(gap.total_seconds()), start,
                                      (t[-1].date() - t[0].date()).days + 1 - len({x.date() for x in t}), int((end - t[-1]).total_seconds()))
    assert {(r.feed, r.instrument): tuple(r)[2:] for r in reports.quote_gaps(spark, ROOT).collect()} == want


def test_treemap_from_the_stored_summary(spark):
    want = {r.symbol: tuple(r)[1:] for r in dashboards.stock_treemap(spark, ROOT).collect()}
    got = {r.symbol: tuple(r)[1:] for r in stores.stock_summary_treemap(spark, ROOT).collect()}
    assert got.keys() == want.keys() and want
    for symbol, values in want.items():
        assert got[symbol] == pytest.approx(values, rel=1e-9, abs=1e-9)


def test_poll_health(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    usable = set()
    for messages, price in ((ingest.stock_responses, "c"), (ingest.crypto_responses, "usd")):
        usable |= {r[0] for r in messages(spark, root).where(f"{price} <> 0 and not isnan({price})").select("response_id").collect()}
    polls = defaultdict(list)
    for r in tables.api_responses(spark, root).drop("body").collect():
        polls[r.feed, r.instrument].append((r.fetched_at, r.response_id, r.status))
    want = {}
    for key, rows in polls.items():
        outage, longest, last, kinds = [], [], None, Counter()
        for at, response, status in sorted(rows):
            if response in usable:
                outage, last = [], at
                continue
            kinds["limited" if status == 429 else "error" if status >= 400 else "unusable"] += 1
            outage = [*outage, at]
            longest = max(longest, outage, key=len)
        ends = (longest[0], longest[-1]) if longest else (None, None)
        want[key] = (len(rows), kinds["limited"], kinds["error"], kinds["unusable"], last, len(longest), *ends)
    got = {(r.feed, r.instrument): tuple(r)[2:] for r in reports.poll_health(spark, root).collect()}
    assert got == want and any(r[5] > 1 for r in want.values())
