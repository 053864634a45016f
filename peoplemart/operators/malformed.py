"""Saved responses whose body is not one JSON value of the expected kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.json import is_json_array, is_json_object

# Expected top-level kind per table: only country snapshots are arrays.
EXPECTED_KIND = {
    "termination_feeds": "object",
    "catalog_listing": "object",
    "catalog_details": "object",
    "country_snapshots": "array",
    "character_pages": "object",
}


def malformed_rows(name: str, df: DataFrame, kind: str, id_col: str, time_col: str) -> DataFrame:
    ok = is_json_array("body") if kind == "array" else is_json_object("body")
    return df.filter(~ok).select(
        F.lit(name).alias("source_table"), F.col(id_col).cast("bigint").alias("row_id"),
        F.col(time_col).alias("arrived_at"), F.length("body").cast("int").alias("body_chars"))


def malformed_payloads(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per malformed body across the saved-response tables.

    The row id is each table's first column and the arrival time its
    received_at or fetched_at.
    """
    parts = []
    for name, df in tables.items():
        time_col = "received_at" if "received_at" in df.columns else "fetched_at"
        parts.append(malformed_rows(name, df, EXPECTED_KIND[name], df.columns[0], time_col))
    return reduce(lambda a, b: a.unionByName(b), parts)
