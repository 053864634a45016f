"""The daily rebuild and the incremental refresh of the stored monthly fact.

Snapshots and hires are stored in the order of their source, each feed in
files of its own, and rows that were shuffled are sorted by reporting month and
metric, so a report that reads one metric, or a few months of extracts that
were added month by month, skips the other row groups.  With each build
go notes of what it was built from: the source files, and after a refresh also
a fingerprint of every month's staged rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplemart.operators import attrition, quality, turnover
from peoplemart.operators.fact import employee_monthly_parts
from peoplemart.plans.inputs import RunInputs
from peoplemart.sources.models import model_notes, publish_build, store_model, write_build
from peoplemart.sources.sinks import PRODUCTION_LAYER, SHAREABLE_LAYER

log = logging.getLogger(__name__)

FACT_TABLE = "employee_monthly"
TURNOVER_TABLE = "hr_turnover_mart"
ATTRITION_TABLE = "aggregated_attrition"
NO_MONTH = "none"
UNUSED_COLUMNS = ("metric", "direct_manager")  # of the staged feeds; the fact names its metrics itself
_SOURCES, _MONTH = "sources", "month."  # keys of the notes stored with the fact


class DataQualityError(RuntimeError):
    """Raised when a caller asks a run to fail on failing data checks."""


def _month_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_MONTH))


def month_fingerprints(headcount: DataFrame, hires: DataFrame, terminations: DataFrame) -> dict[str, str]:
    """For each reporting month a digest of its staged rows in every feed.

    Columns that the fact leaves out are not read.  A feed's part is its row count and the sum of a 64-bit hash of every row,
    so it does not depend on row order or partitioning and counts repeats.
    The result has one entry per month of the calendar.
    """
    def one(df: DataFrame, feed: str) -> DataFrame:
        digest = F.sum(F.xxhash64(*[c for c in df.columns if c not in UNUSED_COLUMNS]).cast(T.DecimalType(38, 0)))
        return (df.groupBy(_month_key("period_date_clean").alias("month"))
                .agg(F.concat_ws(":", F.lit(feed), F.count(F.lit(1)), digest).alias("digest")))
    feeds = (one(headcount, "headcount").unionByName(one(hires, "hires"))
             .unionByName(one(terminations, "terminations")))
    return dict(feeds.groupBy("month").agg(F.concat_ws(" ", F.sort_array(F.collect_list("digest")))).collect())


def _sorted_fact(fact: DataFrame) -> DataFrame:
    """Sort each writer's rows by month and metric.

    Removing repeats has just spread the rows evenly over tasks, whatever
    their month, so they are written from there without another shuffle.
    """
    return fact.sortWithinPartitions("period_date", "metric")


def _fact_to_store(headcount: DataFrame, hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """The fact's rows, sorted only where they were shuffled: a sort of whole source files would go through disk."""
    single, others = employee_monthly_parts(headcount, hires, terminations)
    return single.unionByName(_sorted_fact(others))


def store_fact(inputs: RunInputs) -> DataFrame:
    """Rebuild the stored fact in full and return its rows."""
    sources = inputs.fact_sources()  # first, so that files which arrive meanwhile count as new
    fact = _fact_to_store(inputs.headcount(), inputs.hires(), inputs.terminations())
    return store_model(fact, PRODUCTION_LAYER, FACT_TABLE, {_SOURCES: sources})


def refresh_employee_monthly(spark: SparkSession, headcount: DataFrame, hires: DataFrame, terminations: DataFrame,
                             table: str = FACT_TABLE, sources: str = "") -> DataFrame:
    """Bring the stored fact up to date by rebuilding only the changed months.

    A month's fact rows depend only on that month's staged rows (leavers are
    placed from the same month's snapshot), so a changed month is rebuilt
    from its own rows, and the others are copied as they were stored.  Rows
    without a month are a month like any other, and months that no feed has any
    more are left out.  A fact stored without fingerprints is rebuilt in full.  The
    result is published as a whole, so a run that stops earlier changes
    nothing and the next one does its work.

    The rebuild looks at its rows several times, so the staged rows of the
    changed months are first picked into tables of their own.  These are
    dropped at the end; a run that is killed leaves them among the old builds.
    """
    marks = month_fingerprints(headcount, hires, terminations)
    notes = {_SOURCES: sources} | {_MONTH + month: mark for month, mark in marks.items()}
    stored = model_notes(spark, PRODUCTION_LAYER, table) or {}
    known = {key.removeprefix(_MONTH): mark for key, mark in stored.items() if key.startswith(_MONTH)}
    changed = sorted(month for month in marks.keys() | known.keys() if marks.get(month) != known.get(month))
    log.info("employee_monthly refresh rebuilds %d month(s)", len(changed))
    if known.keys() <= set(changed):  # nothing stored can be kept
        return store_model(_fact_to_store(headcount, hires, terminations), PRODUCTION_LAYER, table, notes)
    if not changed:
        publish_build(spark, PRODUCTION_LAYER, table, stored["build"], notes)
        return spark.table(stored["build"])
    in_scope = _month_key("period_date_clean").isin(changed)
    kept = spark.table(stored["build"]).filter(~_month_key("period_date").isin(changed))
    picked: list[str] = []
    try:
        for feed in (headcount, hires, terminations):
            picked.append(write_build(feed.filter(in_scope).drop(*UNUSED_COLUMNS), PRODUCTION_LAYER, table))
        rebuilt = _fact_to_store(*[spark.table(rows) for rows in picked])
        return store_model(kept.unionByName(rebuilt), PRODUCTION_LAYER, table, notes)
    finally:
        for rows in picked:
            spark.sql(f"DROP TABLE {rows}")


def current_fact(inputs: RunInputs) -> DataFrame:
    """The stored fact; built if there is none, refreshed if source files or the run date changed."""
    stored = model_notes(inputs.spark, PRODUCTION_LAYER, FACT_TABLE)
    if stored is None:
        return store_fact(inputs)
    sources = inputs.fact_sources()
    if stored.get(_SOURCES) == sources:
        return inputs.spark.table(stored["build"])
    return refresh_employee_monthly(inputs.spark, inputs.headcount(), inputs.hires(), inputs.terminations(),
                                    sources=sources)


def run_data_checks(inputs: RunInputs, fact: DataFrame, report: DataFrame,
                    fail_on_error: bool = False) -> list:
    """Run the HR data checks, log each result, and optionally fail the run."""
    summary = quality.data_quality_summary(inputs.raw("source_terminations"), fact,
                                           inputs.terminations(), report).collect()
    for name, staged in (("trainings", inputs.trainings()), ("surveys", inputs.surveys())):
        missing = staged.filter(F.col("employee_id").isNull()).count()
        log.info("staged %s: %d row(s) without an employee", name, missing)
    failed = [r for r in summary if not r["passed"]]
    for r in summary:
        level = logging.INFO if r["passed"] else logging.WARNING
        log.log(level, "check %s: %d failing row(s)", r["check_name"], r["failing_rows"])
    if failed and fail_on_error:
        raise DataQualityError(", ".join(f"{r['check_name']}={r['failing_rows']}" for r in failed))
    return summary


def daily_hr_refresh(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     fail_on_error: bool = False) -> DataFrame:
    """Full daily rebuild: the fact, the turnover mart and the attrition report
    as stored tables, then the data checks.

    Each table is rebuilt in full, so a rerun after a stop builds the same
    three tables.  Checks run on the stored tables after the writes, and on
    the staged feeds, trainings and surveys included; failures are reported
    (and raise only with ``fail_on_error``), never repaired.
    Returns the number of rows stored per table.
    """
    inputs = RunInputs(spark, source_dir, as_of)
    fact = store_fact(inputs)
    mart = store_model(turnover.turnover_mart(fact), PRODUCTION_LAYER, TURNOVER_TABLE)
    report = store_model(attrition.attrition_report(fact), SHAREABLE_LAYER, ATTRITION_TABLE)
    counts = [(FACT_TABLE, fact.count()), (TURNOVER_TABLE, mart.count()),
              (ATTRITION_TABLE, report.count())]
    run_data_checks(inputs, fact, report, fail_on_error)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
