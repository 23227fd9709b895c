"""Numeric coercions used by normalization and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.timefn import as_column


def nan_to_null(value) -> Column:
    """NaN becomes NULL so that no NaN reaches sums, minima or percentiles."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def to_int(value) -> Column:
    """Integer, truncated toward zero; NULL, NaN, overflow and non-numbers give NULL.

    Text such as '1.9' goes through double first, so it gives 1 rather than
    the NULL a direct text-to-int cast would give.
    """
    value = as_column(value)
    as_double = value.try_cast("double")
    return F.when(~F.isnan(as_double), as_double.try_cast("int"))


def round_half_even(value, digits: int = 2) -> Column:
    """round(x * 10^d) / 10^d with ties to the even integer; NULL stays NULL."""
    scale = float(10 ** digits)
    return F.rint(as_column(value) * F.lit(scale)) / F.lit(scale)
