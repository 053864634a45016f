"""Monthly headcount per region kept up to date as snapshot rows stream in.

Staging is a stateless projection, so the streaming rows are staged with the
batch code.  A stored table keeps which employees were seen in which month and
region: every micro-batch adds the new ones under a ``load_batch`` of its own,
so a repeated row arriving in a later batch never counts twice.  What was seen
is read from files and joined, never held in memory, so it can grow with the
snapshots.  Another table keeps the counts after each batch, and the next batch
adds only its new employees to them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peoplemart.operators.staging import stage_headcount
from peoplemart.sources.schemas import SOURCE_HEADCOUNT
from peoplemart.sources.sinks import LOAD_BATCH, ensure_table, replace_rows

OUTPUT = (T.StructType().add("period_start", T.DateType()).add("region", T.StringType())
          .add("ending_headcount", T.LongType()))
TOTALS = T.StructType([*OUTPUT.fields, T.StructField(LOAD_BATCH, T.StringType())])
SEEN = (T.StructType().add("period_start", T.DateType()).add("region", T.StringType())
        .add("employee_id", T.StringType()).add(LOAD_BATCH, T.StringType()))


def seen_table(table: str) -> str:
    """The table that keeps the employees counted in ``table``."""
    return f"{table}_seen"


def totals_table(table: str) -> str:
    """The table that keeps what ``table`` held after each batch."""
    return f"{table}_totals"


def read_headcount_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a snapshot landing folder (or glob).

    A micro-batch takes all files that have arrived, so its tasks share them;
    ``max_files_per_trigger`` makes smaller batches.
    """
    reader = spark.readStream.schema(SOURCE_HEADCOUNT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def count_batch(batch: DataFrame, as_of: dt.date, stream: str, number: int, table: str) -> None:
    """Add one micro-batch's new employees to those seen by this stream and replace the counts.

    Only months of the batch are searched for employees seen before.  A batch
    that runs again replaces what it had added.  If the batch before left no
    counts, all employees seen are counted.
    """
    spark, mark = batch.sparkSession, f"{stream}-{number}"
    people = (stage_headcount(batch, as_of).select(F.col("period_date_clean").alias("period_start"), "region", "employee_id")
              .distinct())
    months = [r[0] for r in people.select("period_start").distinct().collect()]

    def seen() -> DataFrame:
        return spark.table(seen_table(table)).filter(F.col(LOAD_BATCH).startswith(f"{stream}-"))

    before = seen().filter((F.col(LOAD_BATCH) != mark) & F.col("period_start").isin(months)).alias("before")
    same = [F.col(f"people.{c}").eqNullSafe(F.col(f"before.{c}")) for c in people.columns]
    new = people.alias("people").join(before, same, "left_anti").withColumn(LOAD_BATCH, F.lit(mark))
    replace_rows(new, seen_table(table), "dynamic")
    totals = spark.table(totals_table(table))
    earlier = totals.filter(F.col(LOAD_BATCH) == f"{stream}-{number - 1}")
    uncounted = seen() if earlier.isEmpty() else seen().filter(F.col(LOAD_BATCH) == mark)
    added = uncounted.groupBy("period_start", "region").agg(F.count("employee_id").alias("ending_headcount"))
    counts = (earlier.select(*added.columns).unionByName(added).groupBy("period_start", "region")
              .agg(F.sum("ending_headcount").alias("ending_headcount")))
    replace_rows(counts.withColumn(LOAD_BATCH, F.lit(mark)), totals_table(table), "dynamic")
    replace_rows(spark.table(totals_table(table)).filter(F.col(LOAD_BATCH) == mark), table, "static")


def start_headcount_stream(snapshot_stream: DataFrame, as_of: dt.date, table: str,
                           checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Write the complete counts to ``table`` after every micro-batch.

    Progress lives in ``checkpoint_location``, and the employees seen and their
    counts in tables beside ``table``, marked with a hash of that location.  So a
    restart resumes without double counting and a new location starts from
    nothing; to start over, take a new one.
    """
    spark = snapshot_stream.sparkSession
    stream = hashlib.sha256(checkpoint_location.encode()).hexdigest()[:12]
    ensure_table(spark, *table.split(".", 1), OUTPUT)
    ensure_table(spark, *seen_table(table).split(".", 1), SEEN, [LOAD_BATCH])
    ensure_table(spark, *totals_table(table).split(".", 1), TOTALS, [LOAD_BATCH])
    writer = (snapshot_stream.writeStream.option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, number: count_batch(df, as_of, stream, number, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
