"""Column helpers: rounding, validity, time conversion and JSON round trips."""

from __future__ import annotations

import datetime as dt
import json
import math


from quotelake.functions import encode_json, epoch_to_utc, iso_text, iso_to_utc, round_half_even, usable_price, utc_to_epoch


def test_round_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(10.125,), (9.375,), (-0.001,), (None,), (2.675,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:4] == [10.12, 9.38, 0.0, None]
    assert math.copysign(1.0, got[2]) == 1.0
    assert got[4] == round(2.675 * 100) / 100
    assert math.isnan(got[5])


def test_usable_price(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (-1.0,), (3.5,)], "c double")
    assert [r[0] for r in df.select(usable_price("c")).collect()] == [False, False, False, True, True]


def test_epoch_conversion_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    assert zone != "UTC"
    df = spark.createDataFrame([(1779825600,), (0,), (None,), (1710054000,)], "t long")
    got = df.select(epoch_to_utc("t").alias("ts")).select("ts", iso_text("ts"), utc_to_epoch("ts")).collect()
    assert got[0][0] == dt.datetime(2026, 5, 26, 20, 0, 0)
    assert got[0][1] == "2026-05-26T20:00:00"
    assert got[1][0] == dt.datetime(1970, 1, 1)
    assert got[2][0] is None
    # 2024-03-10 07:00 UTC falls in New York's spring-forward gap hour; it must not move.
    assert got[3][1] == "2024-03-10T07:00:00" and got[3][2] == 1710054000
    back = spark.createDataFrame([("2026-05-26T20:00:00",)], "s string").select(iso_to_utc("s")).first()[0]
    assert back == dt.datetime(2026, 5, 26, 20, 0, 0)


def test_json_encoding_keeps_nulls_and_round_trips_doubles(spark):
    rows = [(0.1 + 0.2, None, 1779825600, "AAA"), (1e-7, -0.0, None, None)]
    df = spark.createDataFrame(rows, "c double, d double, t long, symbol string")
    out = [json.loads(bytes(r[0])) for r in df.select(encode_json(["c", "d", "t", "symbol"])).collect()]
    assert out[0] == {"c": 0.1 + 0.2, "d": None, "t": 1779825600, "symbol": "AAA"}
    assert out[1]["c"] == 1e-7 and out[1]["t"] is None and "symbol" in out[1]


def test_shuffle_partitions_scale_with_input():
    from quotelake.session import shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 819200
