"""Parsing of free-text yes/no flags and the contractor classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as true and as false, after trimming spaces and lower-casing.
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")

# Employee IDs classified as contractors in one reporting month, and that month.
CONTRACTOR_OVERRIDE_IDS = ("10256", "10257", "10258")
CONTRACTOR_OVERRIDE_PERIOD = dt.date(2025, 8, 1)

# ID patterns that mark contractors, per feed.
HEADCOUNT_CONTRACTOR_PATTERN = "%101%"
HIRES_CONTRACTOR_PATTERN = "%101%"
TERMINATIONS_CONTRACTOR_PATTERN = "999%"
CONTRACTOR_MIN_ID_LENGTH = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_flag(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def is_readable_flag(c: Column | str) -> Column:
    """True when the raw text is one of the recognised tokens."""
    return F.coalesce(normalized_flag(c).isin(*TRUE_TOKENS, *FALSE_TOKENS), F.lit(False))


def parse_flag(c: Column | str) -> Column:
    """Text to boolean; NULL for NULL or unrecognised text."""
    norm = normalized_flag(c)
    return (F.when(norm.isin(*TRUE_TOKENS), F.lit(True))
            .when(norm.isin(*FALSE_TOKENS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def classify_contractor(employee_id: Column | str, raw_period: Column | str,
                        raw_flag: Column | str, id_pattern: str,
                        override_ids: tuple[str, ...] = CONTRACTOR_OVERRIDE_IDS,
                        override_period: dt.date = CONTRACTOR_OVERRIDE_PERIOD) -> Column:
    """Contractor flag: the ID pattern first, then the dated override, then the flag.

    The override compares the raw, unrepaired period, so a damaged year misses it.
    """
    eid, period = _col(employee_id), _col(raw_period)
    return (F.when(eid.like(id_pattern) & (F.length(eid) >= CONTRACTOR_MIN_ID_LENGTH),
                   F.lit(True))
            .when(eid.isin(*override_ids) & (period == F.lit(override_period)), F.lit(True))
            .otherwise(parse_flag(raw_flag)))
