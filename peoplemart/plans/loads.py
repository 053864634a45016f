"""Loading saved termination exports into the raw terminations table.

``load_termination_feeds`` replaces the table's contents with one batch
and quarantines bodies that are not valid JSON objects, with their feed id and
file name; ``merge_termination_records`` merges records into it by key.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.operators import feeds
from peoplemart.session import checkpoint_root, load_time
from peoplemart.sources.payloads import read_json_documents
from peoplemart.sources.sinks import (LOAD_BATCH, ensure_table, overwrite_existing_table, replace_rows,
                                      table_columns)

log = logging.getLogger(__name__)


def quarantine(feed_rows: DataFrame, quarantine_table: str | None) -> int:
    """Record the unparsable exports of a batch in the quarantine table (replaced)."""
    bad = feeds.quarantined_feeds(feed_rows)
    if quarantine_table is None:
        n = bad.count()
    else:
        layer, name = quarantine_table.split(".", 1)
        ensure_table(feed_rows.sparkSession, layer, name, bad.schema)
        bad.select(*table_columns(feed_rows.sparkSession, quarantine_table)).write.insertInto(
            quarantine_table, overwrite=True)
        n = feed_rows.sparkSession.table(quarantine_table).count()
    if n:
        log.warning("%d export file(s) quarantined as unparsable", n)
    return n


def load_termination_feeds(feed_rows: DataFrame, table: str, at: dt.datetime | None = None,
                           allow_empty: bool = False,
                           quarantine_table: str | None = None) -> int:
    """Replace the existing raw terminations table with every record of the batch.

    The table must exist (it is never created here).  Every row carries the
    batch load time ``at``.  An empty batch is refused unless ``allow_empty``.
    Returns the number of rows loaded; a rerun with the same ``at`` leaves
    the same table.
    """
    rows = feeds.ingest_termination_feeds(feed_rows, load_time(at)).withColumn(LOAD_BATCH, F.lit("full"))
    quarantine(feed_rows, quarantine_table)
    loaded = overwrite_existing_table(rows, table, allow_empty=allow_empty)
    log.info("loaded %d termination row(s) into %s", loaded, table)
    return loaded


def load_termination_files(spark: SparkSession, folder: str, table: str, at: dt.datetime | None = None,
                           allow_empty: bool = False, quarantine_table: str | None = None) -> int:
    """Replace the existing raw terminations table with the records of all JSON files in a folder.

    Bad files are quarantined with their path.  Returns the number of rows loaded.
    """
    files = read_json_documents(spark, folder).select(
        F.xxhash64("file_name").alias("feed_id"), "file_name", F.lit(None).cast("timestamp").alias("received_at"), "body")
    return load_termination_feeds(files, table, at, allow_empty, quarantine_table)


def keyed_records(feed_rows: DataFrame) -> DataFrame:
    """Feed records as raw-table rows that also carry received_at, feed_id and position."""
    rec = feeds.termination_feed_records(feed_rows)
    cols = [F.to_date(c, feeds.FEED_DATE_FORMAT).alias(c) if c in feeds.DATE_FIELDS else F.col(c)
            for c, _p in feeds.RECORD_FIELDS]
    return rec.select(*cols, F.col("received_at").alias("ingested_at"), "feed_id", "position")


def merge_termination_records(spark: SparkSession, table: str, feed_rows: DataFrame) -> DataFrame:
    """Merge export records into a keyed table; returns the table's rows.

    Per (employee_id, period_date, termination_date), NULLs equal, the record
    of the latest received_at wins, then the higher feed_id, then the higher
    position, whether it is already stored or arriving now, so merging the
    same records again or in another order gives the same table.  The table
    (raw columns plus feed_id and position, partitioned by period_date)
    must exist; only the periods the batch touches are rewritten.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    incoming = keyed_records(feed_rows)
    touched = incoming.select("period_date").distinct()
    existing = spark.table(table)
    in_scope = existing.join(touched, existing["period_date"].eqNullSafe(touched["period_date"]),
                             "left_semi")
    merged = feeds.upsert_terminations(in_scope, incoming)
    checkpoint_root(spark)
    # The merge reads the table it replaces, so its lineage is cut first.
    settled = merged.checkpoint(eager=True)
    replace_rows(settled, table, "dynamic")
    return spark.table(table).select(*feeds.RAW_COLUMNS, "feed_id", "position")
