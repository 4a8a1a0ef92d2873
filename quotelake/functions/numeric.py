"""Numeric column helpers: reproducible rounding, validity and zero-safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.time import in_time_range


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals the way the history tables store prices.

    The double is scaled by 10^places, taken to the nearest integer with halves going
    to the even neighbour (``rint``), and scaled back. ``F.round`` rounds halves away
    from zero on the decimal value instead, which disagrees on values such as 10.125.
    A negative zero result is returned as 0.0 so that it prints and compares plainly.
    NULL stays NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10**places))
    rounded = F.rint(col * scale) / scale
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def usable_price(col: Column | str) -> Column:
    """True when a price is present, a number and non-zero. Negative prices pass.

    ``NaN != 0`` is true in Spark, so NaN needs its own test.
    """
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & ~F.isnan(col) & (col != 0)


def usable_epoch(col: Column | str) -> Column:
    """True when an epoch-seconds value is present, non-zero and within what timestamps hold."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & (col != 0) & in_time_range(col)


def divide_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL.

    Plain ``/`` raises on a zero divisor under ANSI mode; this never does.
    """
    return F.when(denominator != 0, numerator / denominator)


def as_double(col: Column | str) -> Column:
    """Lenient cast to DOUBLE: anything that is not a number becomes NULL, never an error."""
    col = F.col(col) if isinstance(col, str) else col
    return col.try_cast("double")
