"""Data-quality checks and profiles of the raw and modelled HR tables.

A check returns its offending rows (or offending groups with a count), so an
empty result is a pass.  Profiles are single aggregations per table, unioned;
each scans its table once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplemart.functions.dates import is_damaged_year, repair_century
from peoplemart.functions.flags import is_readable_flag
from peoplemart.operators.staging import period_cutoff
from peoplemart.sources.schemas import SOURCE_TERMINATIONS

ACCEPTED_METRICS = ("Headcount", "Hires", "Terminations", "Surveys", "Trainings")
TERMINATION_KEY = ("employee_id", "period_date_clean", "termination_date")
ATTRITION_GRAIN = ("quarter_start", "period_start")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per input row and NULL column, tagged with ``failed_column``."""
    return union_all([
        df.filter(F.col(c).isNull()).select(F.lit(c).alias("failed_column"), *df.columns)
        for c in columns])


def check_terminations_not_null(raw_terminations: DataFrame) -> DataFrame:
    cols = [f.name for f in SOURCE_TERMINATIONS.fields]
    return check_not_null(raw_terminations.select(*cols), ["employee_id", "termination_date"])


def check_fact_employee_not_null(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("employee_id").isNull())


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct values outside the accepted list (NULL passes), with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))


def check_fact_metric_values(fact: DataFrame) -> DataFrame:
    return check_accepted_values(fact, "metric", ACCEPTED_METRICS)


def check_unique_combination(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Groups of the columns (NULL equal to NULL) holding more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def check_staged_termination_key_unique(staged_terminations: DataFrame) -> DataFrame:
    return check_unique_combination(staged_terminations, TERMINATION_KEY)


def check_duplicate_periods(report: DataFrame, distinct_first: bool = False) -> DataFrame:
    """Repeated (quarter_start, period_start) pairs of a one-row-per-month report."""
    rows = report.select(*ATTRITION_GRAIN)
    if distinct_first:
        rows = rows.distinct()
    return check_unique_combination(rows, ATTRITION_GRAIN)


def check_attrition_duplicate_periods(report: DataFrame) -> DataFrame:
    return check_duplicate_periods(report, distinct_first=False)


def data_quality_summary(raw_terminations: DataFrame, fact: DataFrame,
                         staged_terminations: DataFrame, report: DataFrame) -> DataFrame:
    """One pass-or-fail row per check with its number of offending rows."""
    not_null = check_terminations_not_null(raw_terminations)

    def count_rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows")

    def sum_counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint")
                      .alias("failing_rows")).select(F.lit(name).alias("check_name"),
                                                     "failing_rows")

    parts = [
        count_rows(not_null.filter(F.col("failed_column") == "employee_id"),
                   "terminations_employee_id_not_null"),
        count_rows(not_null.filter(F.col("failed_column") == "termination_date"),
                   "terminations_termination_date_not_null"),
        count_rows(check_fact_employee_not_null(fact), "fact_employee_id_not_null"),
        sum_counts(check_fact_metric_values(fact), "fact_metric_accepted"),
        sum_counts(check_staged_termination_key_unique(staged_terminations),
                   "stage_terminations_key_unique"),
        sum_counts(check_attrition_duplicate_periods(report), "attrition_periods_unique"),
    ]
    return union_all(parts).withColumn("passed", F.col("failing_rows") == 0)


def source_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: dt.date) -> DataFrame:
    """Latest raw load date per source and its age in days at the run date.

    ``sources`` maps a table name to (table, declared load-date column).
    """
    return union_all([
        df.agg(F.max(col).alias("latest_loaded")).select(
            F.lit(name).alias("source_name"), F.lit(col).alias("loaded_at_field"),
            "latest_loaded",
            F.datediff(F.lit(as_of), F.col("latest_loaded")).cast("int").alias("age_days"))
        for name, (df, col) in sources.items()])


def damaged_century_dates(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per raw date column: rows, values with a year below 100, and NULLs.

    ``columns`` maps a table name to (table, its date columns); each table is
    scanned once for all of its columns.
    """
    frames = []
    for table, (df, cols) in columns.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        for c in cols:
            aggs += [F.count_if(is_damaged_year(c)).alias(f"_d_{c}"),
                     F.count_if(F.col(c).isNull()).alias(f"_n_{c}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `_d_{c}`, `_n_{c}`" for c in cols)
        frames.append(wide.selectExpr(
            f"'{table}' AS table_name", "_total AS total_rows",
            f"stack({len(cols)}, {stack}) AS (column_name, damaged_rows, null_rows)"))
    return union_all(frames).select(
        "table_name", "column_name", F.col("total_rows").cast("bigint"),
        F.col("damaged_rows").cast("bigint"), F.col("null_rows").cast("bigint"))


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Total, distinct (over all columns, NULLs equal) and repeated rows of a table.

    Rows are grouped by 128 bits of hashes of all their values, so a few bytes
    are shuffled for each row whatever its width.  The hashes skip NULLs, which
    is why they start with where those are.
    """
    values = [F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns]
    groups = (df.groupBy(F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("again"), *values).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_rows(name, df) for name, df in tables.items()])


def unparsed_contractor_flags(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw contractor flag values the flag parser cannot read, per table."""
    return union_all([
        df.filter(~is_readable_flag("is_contractor"))
        .groupBy(F.col("is_contractor").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "raw_value", "row_count")
        for name, df in tables.items()])


def future_period_rows(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Rows the future-month filter drops or keeps, per table.

    kept_damaged_future counts kept rows whose damaged year hides a future
    month: the test reads the raw date, the repaired date is after the cutoff.
    """
    cutoff = period_cutoff(as_of)
    p = F.col("period_date")
    kept = p <= cutoff
    return union_all([
        df.agg(F.count_if(p > cutoff).alias("dropped_future"),
               F.count_if(p.isNull()).alias("dropped_null"),
               F.count_if(kept & is_damaged_year(p) & (repair_century(p) > cutoff))
               .alias("kept_damaged_future"),
               F.count_if(kept).alias("kept_rows"))
        .select(F.lit(name).alias("table_name"),
                *[F.col(c).cast("bigint") for c in
                  ("dropped_future", "dropped_null", "kept_damaged_future", "kept_rows")])
        for name, df in tables.items()])


def _values(df: DataFrame) -> DataFrame:
    """One row per value of any column: its text, and for all but texts the number it is ordered by."""
    entries = []
    for field in df.schema.fields:
        column, number = F.col(field.name), F.lit(None).cast("double")
        if isinstance(field.dataType, T.DateType):
            text, number = F.date_format(column, "yyyy-MM-dd"), F.unix_date(column).cast("double")
        elif isinstance(field.dataType, T.TimestampType):
            text = F.date_format(F.convert_timezone(None, F.lit("UTC"), column.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
            number = F.unix_micros(column).cast("double")
        elif isinstance(field.dataType, T.NumericType):
            number = column.cast("double") + 0.0
            text = F.regexp_replace(F.format_string("%.30f", number), r"(\.[0-9]+?)0+$", "$1")
        else:
            text = column.cast("string")
        entries.append(F.struct(F.lit(field.name).alias("column_name"), number.alias("number"),
                                F.when(column.isNotNull(), text).alias("text"), F.lit(1).alias("n")))
    return df.select(F.inline(F.array(*entries)))


def profile_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column how many values are missing, blank and different, the range and the most frequent.

    A column without values has a row too.  Each table is read once; values
    are counted where they are read before anything is shuffled, so neither a
    frequent value nor a column's length lands in one task.
    """
    def profile(name: str, df: DataFrame) -> DataFrame:
        columns = df.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"), F.lit(None).cast("double").alias("number"),
            F.lit(None).cast("string").alias("text"), F.lit(0).alias("n"))
        counts = (_values(df).unionByName(columns).groupBy("column_name", "number", "text").agg(F.sum("n").alias("n")))
        known, place = F.col("text").isNotNull(), F.struct("number", "text")
        top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "number", "text")))
        return counts.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"),
            F.sum(F.when(F.trim("text") == "", F.col("n")).otherwise(0)).alias("blank_count"), F.count("text").alias("distinct_count"),
            F.min(F.when(known, place))["text"].alias("min_value"), F.max(F.when(known, place))["text"].alias("max_value"),
            top["text"].alias("top_value"), F.coalesce(-top["less"], F.lit(0)).cast("long").alias("top_count"),
        ).select(F.lit(name).alias("table_name"), "*")

    return union_all([profile(name, df) for name, df in tables.items()])
