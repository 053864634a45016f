"""Collects the DuckDB reference SQL that sits beside each query's code."""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    from peoplemart.operators.hr_reference_sql import HR_REFERENCE_SQL
    from peoplemart.operators.payload_reference_sql import PAYLOAD_REFERENCE_SQL
    return {**HR_REFERENCE_SQL, **PAYLOAD_REFERENCE_SQL}
