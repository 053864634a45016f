"""The long monthly employee fact: snapshots, hires and terminations stacked.

Each leaver is placed in a region from the same month's headcount snapshot.
The snapshot lookup is reduced to employees and months with a leaver, and to
distinct (employee, month, region, state), before the join: the reduction runs
map-side first, so a placeholder ID that holds a large share of all snapshot
rows collapses to a handful of rows per month before anything is shuffled by
employee.

Snapshots are by far the largest feed and few of their rows are repeated, so
only rows that may have a twin are shuffled to remove repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplemart.operators.marks import split_by_keys
from peoplemart.sources.schemas import LEADER_COLUMNS

# Leaders whose leavers are always reported in one region, and that region.
REGION_OVERRIDE_LEADER = "Alex Kim"
REGION_OVERRIDE = "WEST"
# Region given to a leaver without a same-month snapshot region.
UNPLACED_REGION = "EAST"

FACT_COLUMNS = (
    "metric", "employee_id", "period_date", "beg_of_quarter", "hire_date", "termination_date",
    "termination_type", "termination_reason", "job_name", "job_code", "job_description",
    "is_contractor", *LEADER_COLUMNS, "region", "state")

FACT_TYPES = {
    "metric": T.StringType(), "employee_id": T.StringType(), "period_date": T.DateType(),
    "beg_of_quarter": T.DateType(), "hire_date": T.DateType(), "termination_date": T.DateType(),
    "termination_type": T.StringType(), "termination_reason": T.StringType(),
    "job_name": T.StringType(), "job_code": T.StringType(), "job_description": T.StringType(),
    "is_contractor": T.BooleanType(), "region": T.StringType(), "state": T.StringType(),
    **{c: T.StringType() for c in LEADER_COLUMNS},
}

METRIC_HEADCOUNT = "Headcount"
METRIC_HIRES = "Hires"
METRIC_TERMINATIONS = "Terminations"


def tag_and_pad(df: DataFrame, metric: str, columns: dict[str, str], *more: str) -> DataFrame:
    """Project a feed onto the fact's columns: a literal metric, the given
    source columns, and typed NULLs for the columns the feed lacks.  ``more``
    columns follow as they are."""
    out = []
    for name in FACT_COLUMNS:
        if name == "metric":
            out.append(F.lit(metric).alias("metric"))
        elif name in columns:
            out.append(F.col(columns[name]).cast(FACT_TYPES[name]).alias(name))
        else:
            out.append(F.lit(None).cast(FACT_TYPES[name]).alias(name))
    return df.select(*out, *more)


def snapshot_locations(headcount: DataFrame) -> DataFrame:
    """Distinct (employee_id, period_date_clean, region, state) of staged headcount."""
    return (headcount.select("employee_id", "period_date_clean", "region", "state")
            .distinct())


def resolve_region(exec_leader, matched_region) -> F.Column:
    """Override leader first, then the matched region, else the default region."""
    return (F.when(exec_leader == F.lit(REGION_OVERRIDE_LEADER), F.lit(REGION_OVERRIDE))
            .when(matched_region.isNull(), F.lit(UNPLACED_REGION))
            .otherwise(matched_region))


def placed_terminations(terminations: DataFrame, headcount: DataFrame) -> DataFrame:
    """Staged terminations left-joined to the same month's snapshot locations.

    Equal employee_id text and equal period; NULLs never match.  A leaver whose
    snapshots differ in region or state fans out into one row per location.
    Adds ``region`` (resolved) and ``state``; keeps every termination column.
    """
    month_of_person = F.xxhash64("employee_id", "period_date_clean")
    _, near_leavers = split_by_keys(headcount, month_of_person, terminations.select(month_of_person.alias("key")))
    loc = snapshot_locations(near_leavers).withColumnsRenamed(
        {"region": "_matched_region", "state": "_matched_state"})
    joined = terminations.join(loc, ["employee_id", "period_date_clean"], "left")
    return (joined
            .withColumn("region", resolve_region(F.col("exec_leader"), F.col("_matched_region")))
            .withColumn("state", F.col("_matched_state"))
            .drop("_matched_region", "_matched_state"))


def termination_location(terminations: DataFrame, headcount: DataFrame) -> DataFrame:
    """Region and state of each staged termination, one row per distinct result."""
    return (placed_terminations(terminations, headcount)
            .select("employee_id", "period_date_clean", "termination_date",
                    "termination_reason", "exec_leader", "region", "state")
            .distinct())


def leavers_without_snapshot(terminations: DataFrame, headcount: DataFrame) -> DataFrame:
    """Staged terminations with no same-employee, same-month snapshot row."""
    keys = headcount.select("employee_id", "period_date_clean").distinct()
    missing = terminations.join(keys, ["employee_id", "period_date_clean"], "left_anti")
    return (missing
            .select("employee_id", "period_date_clean", "termination_date", "exec_leader",
                    F.when(F.col("exec_leader") == F.lit(REGION_OVERRIDE_LEADER),
                           F.lit(REGION_OVERRIDE)).otherwise(F.lit(UNPLACED_REGION))
                    .alias("assigned_region"))
            .distinct())


# Columns of the fact that every staged feed has, by their staged names.
SHARED_COLUMNS = {
    "employee_id": "employee_id", "period_date": "period_date_clean", "beg_of_quarter": "beg_of_quarter",
    "job_name": "job_name_clean", "job_code": "job_code", "job_description": "job_description",
    "is_contractor": "is_contractor", **{c: c for c in LEADER_COLUMNS}}


def snapshot_and_hire_rows(headcount: DataFrame, hires: DataFrame) -> DataFrame:
    """Staged snapshots and hires on the fact's columns, repeats included.  Hires carry no region or state."""
    return (tag_and_pad(headcount, METRIC_HEADCOUNT, {**SHARED_COLUMNS, "region": "region", "state": "state"})
            .unionByName(tag_and_pad(hires, METRIC_HIRES, {**SHARED_COLUMNS, "hire_date": "hire_date"})))


def termination_rows(terminations: DataFrame, headcount: DataFrame, *more: str) -> DataFrame:
    """Placed terminations on the fact's columns, repeats included, with ``more`` of their columns.

    The leaver's is_contractor and leader columns are the termination row's own.
    """
    own = {c: c for c in ("termination_date", "termination_type", "termination_reason", "region", "state")}
    return tag_and_pad(placed_terminations(terminations, headcount), METRIC_TERMINATIONS, {**SHARED_COLUMNS, **own}, *more)


# Columns that staging passes on or hardly changes, so that comparing rows by them costs little.
TELLING_COLUMNS = ("metric", "employee_id", "period_date", "hire_date", "job_code", *LEADER_COLUMNS, "region", "state")


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the fact that surely come once, left where they are, and the others without their repeats.

    Equal rows agree in a hash of their telling columns, so a row whose hash
    comes once has no equal.  Only hashes are shuffled for all rows.
    """
    telling = F.xxhash64(*TELLING_COLUMNS)
    shared = rows.groupBy(telling.alias("key")).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("key")
    single, others = split_by_keys(rows, telling, shared)
    return single, others.distinct()


def employee_monthly_parts(headcount: DataFrame, hires: DataFrame, terminations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact in two parts: rows in the order of their source, and rows that were shuffled to remove repeats."""
    single, others = split_repeats(snapshot_and_hire_rows(headcount, hires))
    return single, others.unionByName(termination_rows(terminations, headcount).distinct())


def employee_monthly(headcount: DataFrame, hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Stack the three staged feeds into the 18-column fact, distinct over all columns."""
    single, others = employee_monthly_parts(headcount, hires, terminations)
    return single.unionByName(others)


def countable_rows(headcount: DataFrame, hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """The fact's rows for reports that count employees, with repeated snapshots and hires left in.

    Such reports count distinct employees, so only terminations, which are
    also counted by row, need their repeats removed.  The snapshot, by far
    the largest feed, is then read in just the columns a report uses.
    """
    return snapshot_and_hire_rows(headcount, hires).unionByName(termination_rows(terminations, headcount).distinct())
