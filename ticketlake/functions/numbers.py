"""Exact arithmetic on counts and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, try_sum, when


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without floating-point arithmetic."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return the exact quotient of two positive integers, rounded half up to two decimal places.

    Averaging in doubles can round ties the wrong way once sums grow large.
    """
    total = total.cast("decimal(20,0)")
    count = count.cast("decimal(20,0)")
    numerator = total * 200 + count
    denominator = count * 2
    cents = (numerator - numerator % denominator) / denominator
    return (cents / 100).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_or_null_on_overflow(value: Column | str) -> Column:
    """Sum positive values, returning null on 64-bit overflow or if any input is null (an upstream overflow)."""
    return when(F.count(value) == F.count("*"), try_sum(value))


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column_name)))
