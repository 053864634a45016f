"""A dated history of every employee, from the monthly snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_index
from peoplemart.sources.schemas import LEADER_COLUMNS

VERSION_COLUMNS = ("job_name", "job_code", "is_contractor", *LEADER_COLUMNS, "direct_manager", "region", "state")


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def employee_history(headcount: DataFrame, as_of: dt.date) -> DataFrame:
    """Which job, leaders, manager, region and state applied to whom, from when to when.

    A row is one combination of these values and an unbroken run of months
    in which the snapshot holds it.  A value that comes back later starts a
    new row, and snapshots of a month that differ give rows that overlap.
    ``is_current`` marks runs that reach the latest snapshot month.

    The months of a combination are gathered where the rows are read, so
    repeated rows and an id with very many snapshots shrink before the
    shuffle; a group then holds no more than the months of the calendar.
    """
    month = month_index("period_date_clean")
    rows = headcount.filter(F.col("employee_id").isNotNull() & (F.col("period_date_clean") <= F.lit(as_of)))
    latest = rows.agg(F.max(month)).scalar()
    runs = (rows.withColumnRenamed("job_name_clean", "job_name").groupBy("employee_id", *VERSION_COLUMNS)
            .agg(F.array_sort(F.collect_set(month)).alias("months")).withColumn("run", F.explode(F.arrays_zip(
                F.filter("months", lambda m: ~F.array_contains("months", m - 1)).alias("first"),
                F.filter("months", lambda m: ~F.array_contains("months", m + 1)).alias("last")))))
    return runs.select("employee_id", _first_day(F.col("run.first")).alias("valid_from"),
                       F.last_day(_first_day(F.col("run.last"))).alias("valid_to"),
                       (F.col("run.last") == latest).alias("is_current"), *VERSION_COLUMNS)
