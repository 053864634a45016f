"""Date repair and calendar truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extracts sometimes carry the year without its century (0025 for 2025).
CENTURY_SHIFT_MONTHS = 2000 * 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_century(c: Column | str) -> Column:
    """Add 2000 years to a date whose year is below 100; NULL stays NULL.

    ``add_months`` keeps the result a DATE and maps 0024-02-29 to 2024-02-29.
    """
    d = _col(c)
    return F.when(F.year(d) < 100, F.add_months(d, CENTURY_SHIFT_MONTHS)).otherwise(d)


def is_damaged_year(c: Column | str) -> Column:
    """True for a non-NULL date whose year is below 100."""
    d = _col(c)
    return d.isNotNull() & (F.year(d) < 100)


def quarter_start(c: Column | str) -> Column:
    """First day of the date's calendar quarter, as a DATE."""
    return F.trunc(_col(c), "quarter")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1
