"""Means with the same bits for any order, partitioning and merging."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotelake.functions.exact import exact_mean, exact_sums, mean_of_sums, merged_sums


def _mean(df):
    return df.agg(exact_mean("x").alias("mean")).first()[0]


def test_any_order_and_merging_give_the_same_bits(spark):
    rng = random.Random(5)
    values = [rng.choice((1e-7, 0.3, 70.0, 91_000.0, -12.5)) * rng.random() for _ in range(5_000)] + [None] * 20
    exact = sum(map(Fraction, values[:5_000])) / 5_000
    means, merged = set(), set()
    for parts in (1, 3, 7):
        rng.shuffle(values)
        df = spark.createDataFrame([(i % 11, v) for i, v in enumerate(values)], "part int, x double").repartition(parts)
        means.add(_mean(df))
        states = df.groupBy("part").agg(F.count("x").alias("n"), *[total.alias(name) for name, total in exact_sums(F.col("x")).items()])
        merged.add(states.agg(mean_of_sums(merged_sums(), F.sum("n"))).first()[0])
    assert means == merged and len(means) == 1
    assert means.pop() == pytest.approx(float(exact), rel=1e-15)


def test_values_outside_the_exact_range(spark):
    mean = lambda *values: _mean(spark.createDataFrame([(v,) for v in values], "x double"))
    assert mean(None) is None
    assert mean(0.1) == 0.1 and mean(-2.5e-5) == -2.5e-5
    assert mean(1e300, 1.0) == 5e299
    assert mean(math.inf, 1.0) == math.inf and math.isnan(mean(math.nan, 1.0))
