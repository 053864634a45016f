"""Text cleaning rules for job titles, metrics and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case each letter at the start or after a space."""
    return F.initcap(F.lower(_col(c)))


def canonical_job_title(name: Column | str, code: Column | str) -> Column:
    """Headcount's canonical title; the first matching rule wins.

    A title containing 'hr generalist' (any case) is 'HR Generalist'; one
    containing 'ml engineer' is 'ML Engineer'; a missing title whose code
    starts with 'MLE' (case-sensitive) is 'ML Engineer'; anything else is
    title-cased.
    """
    n, k = _col(name), _col(code)
    return (F.when(n.ilike("%hr generalist%"), F.lit("HR Generalist"))
            .when(n.ilike("%ml engineer%"), F.lit("ML Engineer"))
            .when(n.isNull() & k.startswith("MLE"), F.lit("ML Engineer"))
            .otherwise(title_case(n)))


def job_description(clean_title: Column | str, raw_code: Column | str) -> Column:
    """'<title> - <code>'; NULL when either part is NULL."""
    return F.concat(_col(clean_title), F.lit(" - "), _col(raw_code))
