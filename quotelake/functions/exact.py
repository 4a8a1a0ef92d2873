"""Means of doubles that are the same, to the last bit, for any order and partitioning.

A sum of doubles depends on the order of its terms. Here every value is cut into whole
multiples of 2^-20 and, for the rest, of 2^-82; both are integers, so their sums are exact
and merge exactly. All digits of a value between 2^-30 and 2^42 are kept. Values beyond
that (and NaN and infinity) are summed as plain doubles beside the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COARSE, _FINE, _LARGEST = 2.0**20, 2.0**62, 2.0**42

#: Columns that hold an exact sum in a stored table.
SUM_FIELDS = [T.StructField("sum_coarse", T.DecimalType(38, 0)), T.StructField("sum_fine", T.DecimalType(38, 0)),
              T.StructField("sum_large", T.DoubleType())]
SUMS = tuple(field.name for field in SUM_FIELDS)


def exact_sums(value: Column) -> dict[str, Column]:
    """Aggregates that together hold the exact sum of ``value``; nulls are left out."""
    small = F.abs(value) < _LARGEST
    scaled = F.when(small, value) * _COARSE
    whole = F.floor(scaled)
    total = lambda part: F.sum(part.cast("decimal(28,0)"))
    return dict(zip(SUMS, (total(whole), total(F.floor((scaled - whole) * _FINE)), F.sum(F.when(~small, value))), strict=True))


def merged_sums() -> dict[str, Column]:
    """Aggregates that combine stored exact sums."""
    return {field.name: F.sum(field.name).cast(field.dataType) for field in SUM_FIELDS}


def mean_of_sums(sums: Mapping[str, Column], n: Column) -> Column:
    """The mean of ``n`` values with the given exact sums; NULL when there are none."""
    coarse, fine, large = (F.coalesce(sums[name].cast("double"), F.lit(0.0)) for name in SUMS)
    return F.when(n > 0, (coarse / _COARSE + fine / (_COARSE * _FINE) + large) / n)


def exact_mean(value: Column | str) -> Column:
    """Aggregate: the mean of ``value``, in place of ``avg``."""
    value = F.col(value) if isinstance(value, str) else value
    return mean_of_sums(exact_sums(value), F.count(value))
