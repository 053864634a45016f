"""Termination export files: flattening records and loading the raw table.

One saved export is one row of the feeds table, so the work spreads over
files; each body is validated, decoded once, and its ``data`` array exploded
into records with their position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.json import is_json_object
from peoplemart.sources.payloads import explode_positions, parse_object_bodies
from peoplemart.sources.schemas import SOURCE_TERMINATIONS, TERMINATION_EXPORT

FEED_DATE_FORMAT = "yyyy-MM-dd"

# Record leaves in raw-table order: output name and path inside a record.
RECORD_FIELDS = (
    ("employee_id", "employee.employee_id"),
    ("is_contractor", "employee.is_contractor"),
    ("job_name", "employee.job.name"),
    ("job_name_code", "employee.job.code"),
    ("period_date", "termination.period_date"),
    ("termination_date", "termination.termination_date"),
    ("termination_type", "termination.termination_type"),
    ("termination_reason", "termination.termination_reason"),
    ("metric", "termination.metric"),
    ("exec_leader", "org.exec_leader"),
    ("l1_from_top_leader", "org.l1_from_top_leader"),
    ("l2_from_top_leader", "org.l2_from_top_leader"),
    ("l3_from_top_leader", "org.l3_from_top_leader"),
)
DATE_FIELDS = ("period_date", "termination_date")
RAW_COLUMNS = tuple(f.name for f in SOURCE_TERMINATIONS.fields)


def termination_feed_records(feeds: DataFrame) -> DataFrame:
    """One text row per record of every parsable export, with feed and position."""
    docs = parse_object_bodies(feeds.select("feed_id", "file_name", "received_at", "body"),
                               TERMINATION_EXPORT, number_text=True)
    records = explode_positions(docs.select("feed_id", "file_name", "received_at",
                                            F.col("doc.data").alias("data")), "data", "record")
    return records.select(
        "feed_id", "file_name", "received_at", "position",
        *[F.col(f"record.{path}").alias(name) for name, path in RECORD_FIELDS])


def quarantined_feeds(feeds: DataFrame) -> DataFrame:
    """Export rows whose body is not one JSON object; they load nothing."""
    return (feeds.filter(~is_json_object("body"))
            .select("feed_id", "file_name", "received_at",
                    F.length("body").cast("int").alias("body_chars")))


def typed_records(records: DataFrame, ingested_at) -> DataFrame:
    """Raw-table rows: text kept as written, yyyy-MM-dd dates parsed, load time stamped."""
    cols = []
    for name, _ in RECORD_FIELDS:
        c = F.col(name)
        cols.append(F.to_date(c, FEED_DATE_FORMAT).alias(name) if name in DATE_FIELDS else c)
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    return records.select(*cols, stamp.alias("ingested_at")).select(*RAW_COLUMNS)


def ingest_termination_feeds(feeds: DataFrame, at: dt.datetime) -> DataFrame:
    """Every record of every parsable export as a raw termination row stamped ``at``.

    A re-sent file loads again; unparsable files give no rows (see
    :func:`quarantined_feeds`).
    """
    return typed_records(termination_feed_records(feeds), at)


def latest_records_by_key(records: DataFrame) -> DataFrame:
    """Per (employee_id, period_date, termination_date), NULLs equal, the record of
    the latest received_at, then highest feed_id, then highest position.

    The winner is picked with ``max_by`` in a grouped aggregation, which
    combines map-side, so a key repeated across many files never gathers in
    one task.  ``records`` must carry received_at, feed_id and position.
    """
    key = ["employee_id", "period_date", "termination_date"]
    payload = [c for c in RAW_COLUMNS if c not in key and c != "ingested_at"]
    order = F.struct("received_at", "feed_id", "position")
    best = records.groupBy(*key).agg(
        F.max_by(F.struct(*payload, "received_at", "feed_id", "position"), order).alias("_best"))
    return best.select(*key, "_best.*")


def upsert_terminations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming keyed records into an existing table: newer wins, new keys insert.

    Both sides carry the raw columns plus feed_id and position so that ties
    on the load time resolve the same way whatever the merge order.
    """
    cols = list(RAW_COLUMNS) + ["feed_id", "position"]
    both = existing.select(*cols).unionByName(incoming.select(*cols))
    merged = latest_records_by_key(both.withColumnRenamed("ingested_at", "received_at"))
    return merged.withColumnRenamed("received_at", "ingested_at").select(*cols)


def first_received_per_file(feeds: DataFrame) -> DataFrame:
    """For each file name, its earliest-received row (ties: lowest feed_id).

    The earliest copy is chosen over (received_at, feed_id) alone, combined
    map-side, and its row fetched back by its unique feed_id, so a name sent
    many times never gathers its copies (or their bodies) in one task.
    """
    first = (feeds.groupBy("file_name")
             .agg(F.min(F.struct("received_at", "feed_id")).alias("_f"))
             .select(F.col("_f.feed_id").alias("feed_id")))
    return feeds.join(first, "feed_id").select(*feeds.columns)
