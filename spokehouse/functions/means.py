"""Exact means of floating-point measures.

Floating-point sums are order-dependent, so a mean near a rounding boundary could vary between
runs. A *total* is a partial aggregate that instead holds the count and decimal sum of the finite
values, each in its shortest decimal representation. Totals can be stored and merged later.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# `whole` sums the integer parts of large values, which would overflow `exact`. `excess` sums, as
# doubles, the values that are too large to sum as decimals.
TOTAL_TYPE = (
    "struct<n: bigint, exact: decimal(38,18), whole: decimal(38,0), excess: double>"
)

_DECIMAL_TYPE = "decimal(37,18)"
_DECIMAL_LIMIT = 1e7
_WHOLE_LIMIT = 1e26
_HUNDREDTHS_LIMIT = 1e4


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def total(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate a column of doubles into a total, per group or over ``window``.

    Casting a double to a decimal is slow, so typical readings (small, at most two decimal places)
    take a fast path that sums integer hundredths. Only the other values are cast.
    """
    magnitude = F.abs(value)
    hundredths = F.rint(value * 100)
    use_fast_path = (magnitude < _HUNDREDTHS_LIMIT) & (hundredths / 100 == value)
    fast_sum = _sum(F.when(use_fast_path, hundredths.cast("bigint")), window) * F.expr(
        "0.01"
    )
    # At or above _DECIMAL_LIMIT, a double's shortest representation has at most ten decimal places.
    large = F.when(
        (magnitude >= _DECIMAL_LIMIT) & (magnitude < _WHOLE_LIMIT), value
    ).cast("decimal(37,10)")
    decimals = F.when(
        ~use_fast_path & (magnitude < _DECIMAL_LIMIT), value.cast(_DECIMAL_TYPE)
    )
    slow_sum = _sum(
        decimals.otherwise((large - F.floor(large)).cast(_DECIMAL_TYPE)), window
    )
    return F.struct(
        F.zeroifnull(_sum(F.when(magnitude < math.inf, 1), window)).alias("n"),
        (
            F.zeroifnull(fast_sum).cast(_DECIMAL_TYPE)
            + F.zeroifnull(slow_sum).cast(_DECIMAL_TYPE)
        ).alias("exact"),
        _sum(F.floor(large), window).alias("whole"),
        _sum(F.when(magnitude >= _WHOLE_LIMIT, finite_or_null(value)), window).alias(
            "excess"
        ),
    )


def merge_totals(totals: Column) -> Column:
    """Merge partial totals by summing each field."""
    fields = ("n", "exact", "whole", "excess")
    return F.struct(*(F.sum(totals[field]).alias(field) for field in fields))


def _sum(value: Column, window: WindowSpec | None) -> Column:
    return F.sum(value) if window is None else F.sum(value).over(window)


def _split_mean(totals: Column) -> tuple[Column, Column]:
    """Return the mean of a total with large values as an integer quotient and a small residual."""
    remainder = totals["whole"] % totals["n"]
    quotient = ((totals["whole"] - remainder) / totals["n"]).cast("decimal(27,0)")
    return (
        quotient,
        (totals["exact"].cast(_DECIMAL_TYPE) + remainder.cast(_DECIMAL_TYPE))
        / totals["n"],
    )


def mean(totals: Column) -> Column:
    """Return the mean of a total as the nearest double; null if it has no values."""
    quotient, residual = _split_mean(totals)
    small_mean = F.try_divide(totals["exact"], totals["n"]).cast("double")
    exact_mean = F.when(totals["whole"].isNull(), small_mean).otherwise(
        (quotient + residual).cast("double")
    )
    return exact_mean + F.zeroifnull(F.try_divide(totals["excess"], totals["n"]))


def rounded_mean(totals: Column, places: int = 2) -> Column:
    """Return the mean of a total, rounded half to even; null if it has no values."""
    quotient, residual = _split_mean(totals)
    small_mean = F.bround(F.try_divide(totals["exact"], totals["n"]), places).cast(
        "double"
    )
    large_mean = (quotient + F.bround(residual, places)).cast("double")
    exact_mean = F.when(totals["whole"].isNull(), small_mean).otherwise(large_mean)
    return exact_mean + F.zeroifnull(F.try_divide(totals["excess"], totals["n"]))


def deviation_from_mean(value: Column, totals: Column) -> Column:
    """Return ``value`` minus the mean of a total, using decimal arithmetic where possible."""
    quotient, residual = _split_mean(totals)
    small_mean = F.try_divide(totals["exact"], totals["n"]).cast(_DECIMAL_TYPE)
    large_mean = (quotient + residual).try_cast(_DECIMAL_TYPE)
    exact_mean = F.when(totals["whole"].isNull(), small_mean).otherwise(large_mean)
    exact_deviation = F.when(
        totals["excess"].isNull(), value.try_cast(_DECIMAL_TYPE) - exact_mean
    )
    return F.coalesce(exact_deviation.cast("double"), value - mean(totals))
