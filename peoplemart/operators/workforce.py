"""Workforce breakdowns: spells, movements, tenure, rehires, org rollups.

Employee-level steps first reduce to one row per employee and month (or per
employee and date) with map-side combining, so a placeholder ID holding a
large share of snapshot rows shrinks before any per-employee window runs.
Per-employee windows then hold at most one row per month or event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_index, month_start, repair_century
from peoplemart.functions.rates import safe_ratio
from peoplemart.operators.fact import METRIC_HEADCOUNT, METRIC_HIRES, METRIC_TERMINATIONS
from peoplemart.operators.staging import exclude_future_periods
from peoplemart.functions.text import canonical_job_title, job_description, title_case
from peoplemart.sources.schemas import LEADER_COLUMNS

DEFAULT_GRACE_DAYS = 31


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def employment_spells(headcount: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months per employee (gaps and islands)."""
    months = (headcount.filter(F.col("employee_id").isNotNull()
                               & F.col("period_date_clean").isNotNull())
              .select("employee_id", month_start("period_date_clean").alias("month"))
              .distinct())
    w = Window.partitionBy("employee_id").orderBy("month")
    islands = months.withColumn("_island", month_index("month") - F.row_number().over(w))
    return (islands.groupBy("employee_id", "_island")
            .agg(F.min("month").alias("spell_start"), F.max("month").alias("spell_end"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .drop("_island"))


def late_hire_entries(hires: DataFrame) -> DataFrame:
    """Staged hires whose hire month differs from the reporting month they were filed under."""
    p, h = F.col("period_date_clean"), F.col("hire_date")
    off = (month_index(p) - month_index(h)).cast("int")
    return (hires.filter(p.isNotNull() & h.isNotNull())
            .select("employee_id", "period_date_clean", "hire_date", off.alias("months_off"))
            .filter(F.col("months_off") != 0))


def termination_reason_mix(fact: DataFrame) -> DataFrame:
    """Share of each reason among the quarter's distinct leavers."""
    leavers = (fact.filter((F.col("metric") == METRIC_TERMINATIONS)
                           & F.col("employee_id").isNotNull()
                           & F.col("beg_of_quarter").isNotNull())
               .select(F.col("beg_of_quarter").alias("quarter_start"), "termination_reason",
                       "employee_id"))
    by_reason = (leavers.groupBy("quarter_start", "termination_reason")
                 .agg(F.count_distinct("employee_id").alias("leavers")))
    by_quarter = (leavers.groupBy("quarter_start")
                  .agg(F.count_distinct("employee_id").alias("_quarter_leavers")))
    return (by_reason.join(by_quarter, "quarter_start")
            .select("quarter_start", "termination_reason", "leavers",
                    safe_ratio(F.col("leavers"), F.col("_quarter_leavers")).alias("share")))


def trainings_after_termination(trainings: DataFrame, terminations: DataFrame) -> DataFrame:
    """Trainings starting after the employee's latest termination date."""
    last = (terminations.filter(F.col("employee_id").isNotNull()
                                & F.col("termination_date").isNotNull())
            .groupBy("employee_id").agg(F.max("termination_date").alias("last_termination")))
    started = trainings.filter(F.col("employee_id").isNotNull()
                               & F.col("training_start_date_clean").isNotNull())
    return (started.join(last, "employee_id")
            .filter(F.col("training_start_date_clean") > F.col("last_termination"))
            .select("employee_id", "training_name", "training_start_date_clean",
                    "last_termination"))


def headcount_without_hire(headcount: DataFrame, hires: DataFrame) -> DataFrame:
    """Employees first seen after the snapshot's first month with no hire row, per month."""
    first = (headcount.filter(F.col("employee_id").isNotNull()
                              & F.col("period_date_clean").isNotNull())
             .groupBy("employee_id").agg(F.min("period_date_clean").alias("first_month")))
    span_start = headcount.agg(F.min("period_date_clean")).scalar()
    hired = hires.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    return (first.filter(F.col("first_month") > span_start)
            .join(hired, "employee_id", "left_anti")
            .groupBy("first_month").agg(F.count(F.lit(1)).alias("employees")))


def quarterly_headcount_snapshot(fact: DataFrame) -> DataFrame:
    """Distinct headcount by region and job at each quarter's latest reported month."""
    monthly = (fact.filter(F.col("metric") == METRIC_HEADCOUNT)
               .groupBy(F.col("beg_of_quarter").alias("quarter_start"), "period_date", "region", "job_name")
               .agg(F.count_distinct("employee_id").alias("headcount")))
    latest = F.max("period_date").over(Window.partitionBy("quarter_start"))
    return (monthly.withColumn("closing_month", latest)
            .filter(F.col("period_date") == F.col("closing_month"))
            .select("quarter_start", "closing_month", "region", "job_name", "headcount"))


def headcount_movement(fact: DataFrame) -> DataFrame:
    """Monthly bridge: opening, hires, leavers and closing distinct employees."""
    has_id = F.col("employee_id").isNotNull()
    per_emp = (fact.filter(F.col("period_date").isNotNull())
               .groupBy(F.col("period_date").alias("period_start"), "employee_id")
               .agg(F.max(_flag((F.col("metric") == METRIC_HEADCOUNT) & has_id)).alias("_hc"),
                    F.max(_flag((F.col("metric") == METRIC_HIRES) & has_id)).alias("_hi"),
                    F.max(_flag((F.col("metric") == METRIC_TERMINATIONS) & has_id)).alias("_te")))
    monthly = per_emp.groupBy("period_start").agg(
        F.sum("_hi").cast("bigint").alias("hires"),
        F.sum("_te").cast("bigint").alias("terminations"),
        F.sum("_hc").cast("bigint").alias("ending_headcount"))
    w = Window.orderBy("period_start")
    return (monthly.withColumn("beginning_headcount", F.lag("ending_headcount").over(w))
            .select("period_start", "beginning_headcount", "hires", "terminations",
                    "ending_headcount")
            .orderBy("period_start"))


def _events(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Hire and termination events per employee; on one date hires sort first."""
    h = (hires.filter(F.col("employee_id").isNotNull() & F.col("hire_date").isNotNull())
         .select("employee_id", F.col("hire_date").alias("event_date"), F.lit(0).alias("_kind"))
         .distinct())
    t = (terminations.filter(F.col("employee_id").isNotNull()
                             & F.col("termination_date").isNotNull())
         .select("employee_id", F.col("termination_date").alias("event_date"),
                 F.lit(1).alias("_kind"))
         .distinct())
    return h.unionByName(t).withColumn(
        "_hire_date", F.when(F.col("_kind") == 0, F.col("event_date")))


def tenure_at_termination(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Days from the latest hire on or before each termination date."""
    w = (Window.partitionBy("employee_id").orderBy("event_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = _events(hires, terminations).withColumn(
        "hire_date", F.last("_hire_date", ignorenulls=True).over(w))
    return (ev.filter((F.col("_kind") == 1) & F.col("hire_date").isNotNull())
            .select("employee_id", F.col("event_date").alias("termination_date"), "hire_date",
                    F.datediff("event_date", "hire_date").cast("int").alias("tenure_days")))


def rehires(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """First hire strictly after each termination of the same employee."""
    w = (Window.partitionBy("employee_id").orderBy("event_date", "_kind")
         .rowsBetween(1, Window.unboundedFollowing))
    ev = _events(hires, terminations).withColumn(
        "rehire_date", F.first("_hire_date", ignorenulls=True).over(w))
    return (ev.filter((F.col("_kind") == 1) & F.col("rehire_date").isNotNull())
            .select("employee_id", F.col("event_date").alias("termination_date"), "rehire_date",
                    F.datediff("rehire_date", "event_date").cast("int").alias("gap_days")))


def span_of_control(headcount: DataFrame) -> DataFrame:
    """Direct reports (distinct employees) and snapshot rows per manager and month."""
    return (headcount.filter(F.col("direct_manager").isNotNull())
            .groupBy(F.col("period_date_clean").alias("period_start"), "direct_manager")
            .agg(F.count_distinct("employee_id").alias("direct_reports"),
                 F.count(F.lit(1)).alias("snapshot_rows")))


def leader_headcount_rollup(headcount: DataFrame) -> DataFrame:
    """Distinct headcount per month at each depth of the fixed leader hierarchy.

    An employee's leader chains of a month are put in order, and each counts the
    employee from the depth on where it leaves the chain before.  So everybody
    counts once in each group, and only the sums per chain are rolled up.
    """
    people = headcount.select(F.col("period_date_clean").alias("period_start"), *LEADER_COLUMNS, "employee_id").distinct()
    own_chains = Window.partitionBy("employee_id", "period_start").orderBy(*LEADER_COLUMNS)
    new_from = F.when(F.row_number().over(own_chains) == 1, 0)
    for depth, leader in enumerate(LEADER_COLUMNS, 1):
        new_from = new_from.when(~F.col(leader).eqNullSafe(F.lag(leader).over(own_chains)), depth)
    depths = range(len(LEADER_COLUMNS) + 1)
    chains = (people.withColumn("_new_from", new_from).groupBy("period_start", *LEADER_COLUMNS)
              .agg(*[F.count(F.when(F.col("_new_from") <= k, F.col("employee_id"))).alias(f"_people_{k}") for k in depths]))
    below = sum(F.grouping(c) for c in LEADER_COLUMNS)
    return (chains.groupingSets([["period_start", *LEADER_COLUMNS[:k]] for k in depths], "period_start", *LEADER_COLUMNS)
            .agg((len(LEADER_COLUMNS) - below).cast("int").alias("level"),
                 F.array(*[F.sum(f"_people_{k}") for k in depths]).alias("_people"))
            .select("period_start", "level", *LEADER_COLUMNS, F.get("_people", "level").alias("headcount")))


def contractor_share(headcount: DataFrame) -> DataFrame:
    """Distinct employees, contractors and unknown flags per month and region.

    Rows without an employee keep their group but count as nobody.
    """
    people = (headcount.groupBy(F.col("period_date_clean").alias("period_start"), "region", "employee_id")
              .agg(F.max(F.coalesce("is_contractor", F.lit(False))).alias("_true"),
                   F.max(F.col("is_contractor").isNull()).alias("_null")))
    known = F.col("employee_id").isNotNull()
    return (people.groupBy("period_start", "region")
            .agg(F.count("employee_id").alias("employees"), F.count_if(known & F.col("_true")).alias("contractors"),
                 F.count_if(known & ~F.col("_true") & F.col("_null")).alias("unknown"))
            .withColumn("contractor_share", safe_ratio(F.col("contractors"), F.col("employees"))))


def job_title_map(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Cleaned title, code and description per distinct raw (title, code) per feed.

    The raw pairs are counted first and the cleaning rules then run once per
    distinct pair.  ``raw_feeds`` maps 'headcount', 'hires' and 'terminations'
    to the rows each feed's staging keeps.
    """
    rules = {
        "headcount": (canonical_job_title("job_name", "job_name_code"), F.col("job_name_code")),
        "hires": (title_case("job_name"), F.upper("job_name_code")),
        "terminations": (title_case("job_name"), F.col("job_name_code")),
    }
    frames = []
    for feed, df in raw_feeds.items():
        clean, code = rules[feed]
        pairs = df.groupBy("job_name", "job_name_code").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(pairs.select(
            F.lit(feed).alias("feed"), "job_name", "job_name_code",
            clean.alias("job_name_clean"), code.alias("job_code"),
            job_description(clean, "job_name_code").alias("job_description"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def job_title_feeds(raw_headcount: DataFrame, raw_hires: DataFrame,
                    raw_terminations: DataFrame, as_of) -> dict[str, DataFrame]:
    """The raw rows each feed's staging keeps, for :func:`job_title_map`."""
    return {"headcount": exclude_future_periods(raw_headcount, as_of),
            "hires": exclude_future_periods(raw_hires, as_of),
            "terminations": raw_terminations}


def active_trainings_by_name(trainings: DataFrame) -> DataFrame:
    """Active and inactive training rows and distinct employees per training name."""
    return trainings.groupBy("training_name").agg(
        F.count_if(F.col("training_status") == "Active").cast("bigint").alias("active_rows"),
        F.count_if(F.col("training_status") == "Inactive").cast("bigint").alias("inactive_rows"),
        F.count_distinct("employee_id").alias("employees"))


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_terminations(raw_terminations: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Raw termination rows loaded more than ``grace_days`` after their month ended."""
    period = repair_century("period_date")
    month_end = F.last_day(period)
    days_late = F.datediff(utc_date(F.col("ingested_at")), month_end)
    return (raw_terminations
            .select("employee_id", period.alias("period_date"),
                    repair_century("termination_date").alias("termination_date"),
                    "termination_reason", "ingested_at", days_late.cast("int").alias("days_late"))
            .filter(F.col("period_date").isNotNull() & (F.col("days_late") > grace_days)))


def termination_corrections(raw_terminations: DataFrame) -> DataFrame:
    """Leaver records loaded again with another reason (NULL counts as a reason)."""
    key = ["employee_id", "period_date", "termination_date"]
    reason = F.col("termination_reason")
    per_load = raw_terminations.groupBy(*key, "ingested_at").agg(
        F.collect_set(reason).alias("_load_reasons"),
        F.max(_flag(reason.isNull())).alias("_load_null"))
    grouped = per_load.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_load_reasons")))).alias("reasons"),
        (F.max("_load_null") == 1).alias("has_null_reason"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.max_by(F.struct("_load_reasons", "_load_null"), "ingested_at").alias("_latest"))
    latest_n = F.size("_latest._load_reasons") + F.col("_latest._load_null")
    latest_reason = F.when((latest_n == 1) & (F.col("_latest._load_null") == 0),
                           F.get(F.col("_latest._load_reasons"), 0))
    distinct_n = F.size("reasons") + F.col("has_null_reason").cast("int")
    return (grouped.filter(distinct_n > 1)
            .select(*key, "reasons", "has_null_reason", "latest_ingested_at",
                    latest_reason.cast("string").alias("latest_reason")))




MOVE_ATTRIBUTES = ("region", "job_name_clean", "direct_manager")


def internal_moves(headcount: DataFrame) -> DataFrame:
    """Changes of region, job or manager between an employee's consecutive months.

    Each employee-month is reduced to one row (the smallest value of each
    attribute, NULLs last) before the per-employee window, so the window
    holds at most one row per month.  A move is counted when the value
    differs from the previous reported month (NULL-safe) and both months are
    calendar neighbours; a gap in the snapshot starts a new spell, not a move.
    """
    monthly = (headcount.filter(F.col("employee_id").isNotNull()
                                & F.col("period_date_clean").isNotNull())
               .groupBy("employee_id", month_start("period_date_clean").alias("period_start"))
               .agg(*[F.min(c).alias(c) for c in MOVE_ATTRIBUTES]))
    w = Window.partitionBy("employee_id").orderBy("period_start")
    prev_month = F.lag("period_start").over(w)
    out = monthly.withColumn("_adjacent", F.add_months(prev_month, 1) == F.col("period_start"))
    for c in MOVE_ATTRIBUTES:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    kinds = F.array(*[F.when(F.col("_adjacent") & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
                             F.lit(k)) for c, k in zip(MOVE_ATTRIBUTES,
                                                       ("region", "job", "manager"))])
    moves = out.select("period_start", F.explode(kinds).alias("move_kind")).filter(
        F.col("move_kind").isNotNull())
    return (moves.groupBy("period_start", "move_kind")
            .agg(F.count(F.lit(1)).alias("employees")))
