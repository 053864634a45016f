"""Guarded arithmetic for rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_of_two(a: Column, b: Column) -> Column:
    """(a + b) / 2 as a double; NULL when either is NULL."""
    return (a.cast("double") + b.cast("double")) / F.lit(2.0)
