"""Continuous loading of termination export files, each file name once.

Every micro-batch keeps, per file name, its earliest-received row, drops the
names already counted, flattens the rest and appends them to the raw table
under a ``load_batch`` of its own.  A ledger table lists every counted file,
quarantined ones included.  Both are replaced when the same batch runs again
after a failure, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peoplemart.functions.json import is_json_object
from peoplemart.operators import feeds
from peoplemart.session import checkpoint_root
from peoplemart.sources.schemas import TERMINATION_FEEDS
from peoplemart.sources.sinks import LOAD_BATCH, ensure_raw_terminations, ensure_table, replace_rows

LEDGER = (T.StructType().add("feed_id", T.LongType()).add("file_name", T.StringType())
          .add("received_at", T.TimestampType()).add("quarantined", T.BooleanType())
          .add("body_chars", T.IntegerType()).add(LOAD_BATCH, T.StringType()))


def ensure_stream_tables(spark: SparkSession, table: str, ledger_table: str) -> None:
    """Create the raw table and the file ledger if they do not exist."""
    ensure_raw_terminations(spark, table)
    if LOAD_BATCH not in spark.table(table).columns:
        # A batch replaces its own rows when it runs again; without a mark it could not find them.
        raise ValueError(f"{table} has no column {LOAD_BATCH}; create it with ensure_raw_terminations")
    layer, name = ledger_table.split(".", 1)
    ensure_table(spark, layer, name, LEDGER, [LOAD_BATCH])


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of an export landing folder, oldest first.

    A micro-batch takes all files that have arrived, so its tasks share them
    and the earliest copy of an export counts, whichever file it is in;
    ``max_files_per_trigger`` makes smaller batches.
    """
    reader = spark.readStream.schema(TERMINATION_FEEDS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def load_batch(batch: DataFrame, mark: str, table: str, ledger_table: str) -> None:
    """Load one micro-batch: first copy of each new file name, flattened.

    The ledger records every counted file (quarantined ones too), so a name
    never loads twice; both writes replace only the rows with this batch's ``mark``.
    """
    spark = batch.sparkSession
    seen = spark.table(ledger_table).filter(F.col(LOAD_BATCH) != mark).select("file_name").distinct()
    fresh = feeds.first_received_per_file(batch).join(seen, "file_name", "left_anti")
    checkpoint_root(spark)
    # The batch reads the ledger it writes to, so its lineage is cut first.
    fresh = fresh.checkpoint(eager=True)
    rows = feeds.typed_records(feeds.termination_feed_records(fresh), F.col("received_at"))
    replace_rows(rows.withColumn(LOAD_BATCH, F.lit(mark)), table, "dynamic")
    ledger = fresh.select("feed_id", "file_name", "received_at",
                          (~is_json_object("body")).alias("quarantined"),
                          F.length("body").cast("int").alias("body_chars"), F.lit(mark).alias(LOAD_BATCH))
    replace_rows(ledger, ledger_table, "dynamic")


def start_feed_stream(feed_stream: DataFrame, table: str, ledger_table: str,
                      checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start appending new export files' records to ``table``.

    The records are written before the ledger; a batch stopped between the
    two writes is run again with the same batch id and replaces both
    partitions, so nothing is lost or repeated.  Marks carry a hash of the
    checkpoint location, so several streams can load into one table.
    """
    stream = hashlib.sha256(checkpoint_location.encode()).hexdigest()[:12]
    spark = feed_stream.sparkSession
    ensure_stream_tables(spark, table, ledger_table)
    writer = (feed_stream.writeStream.option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, number: load_batch(df, f"{stream}-{number}", table, ledger_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
