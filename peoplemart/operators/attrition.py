"""Monthly and quarterly attrition rates.

Counts come from one pass over the fact: a first aggregation to
(quarter, month, employee) combines map-side (so a placeholder ID with many
rows per month shrinks to one row per map task), and a second one to
(quarter, month) is tiny.  The lag and quarter windows then run over one row
per month (per job or region for the breakdowns), so their partitions are
bounded by the calendar, not by the number of employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.rates import mean_of_two, safe_ratio
from peoplemart.session import settle
from peoplemart.operators.fact import (FACT_COLUMNS, METRIC_HEADCOUNT, METRIC_TERMINATIONS, snapshot_and_hire_rows,
                                       termination_rows)

DEFAULT_COHORT = "Data Engineer"
DEFAULT_MIN_YEAR = 2025
EXCLUDED_METRICS = ("Trainings", "Surveys")


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _monthly_counts(rows: DataFrame, keys: list[str], cohort: str | None) -> DataFrame:
    """T (termination rows) and E (distinct headcount employees) per key, with
    cohort versions when a cohort is given."""
    is_hc = (F.col("metric") == METRIC_HEADCOUNT) & F.col("employee_id").isNotNull()
    is_term = F.col("metric") == METRIC_TERMINATIONS
    aggs = [F.max(_flag(is_hc)).alias("_hc"), F.sum(_flag(is_term)).alias("_t")]
    if cohort is not None:
        in_cohort = F.col("job_name") == F.lit(cohort)
        aggs += [F.max(_flag(is_hc & in_cohort)).alias("_hc_c"),
                 F.sum(_flag(is_term & in_cohort)).alias("_t_c")]
    per_employee = rows.groupBy(*keys, "employee_id").agg(*aggs)
    out = [F.sum("_t").cast("bigint").alias("T"), F.sum("_hc").cast("bigint").alias("E")]
    if cohort is not None:
        out += [F.sum("_t_c").cast("bigint").alias("T_c"),
                F.sum("_hc_c").cast("bigint").alias("E_c")]
    return per_employee.groupBy(*keys).agg(*out)


def _rates(df: DataFrame, partition: list[str], t: str, e: str, monthly: str,
           quarterly: str, closing_frame: str = "quarter") -> DataFrame:
    """Add monthly and quarterly rates for one (T, E) pair of columns.

    B is the previous row's E in period order (NULL first).  The quarterly
    rate divides the quarter's T by the mean of its first row's B and its last
    row's E; ``closing_frame="running"`` takes the current row's E instead.
    """
    order = F.col("period_start").asc_nulls_last()
    series = Window.partitionBy(*partition).orderBy(order)
    quarter = Window.partitionBy(*partition, "quarter_start")
    quarter_ordered = quarter.orderBy(order)
    whole = quarter_ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = f"_{e}_beg"
    df = df.withColumn(b, F.lag(e).over(series))
    closing = F.last(e).over(whole) if closing_frame == "quarter" else F.col(e)
    return (df
            .withColumn(monthly, safe_ratio(F.col(t), mean_of_two(F.col(b), F.col(e))))
            .withColumn(quarterly, safe_ratio(
                F.sum(t).over(quarter),
                mean_of_two(F.first(b, ignorenulls=False).over(whole), closing))))


def attrition_report(fact: DataFrame, cohort: str = DEFAULT_COHORT,
                     min_year: int = DEFAULT_MIN_YEAR, closing_frame: str = "quarter") -> DataFrame:
    """Overall and cohort attrition per month, from ``min_year`` on.

    Rates are computed over every month group first and the year filter is
    applied last, so the first reported month still sees the month before.
    Only dates and rates are returned.
    """
    rows = (fact.filter(~F.col("metric").isin(*EXCLUDED_METRICS))
            .select(F.col("beg_of_quarter").alias("quarter_start"),
                    F.col("period_date").alias("period_start"),
                    "metric", "employee_id", "job_name"))
    counts = _monthly_counts(rows, ["quarter_start", "period_start"], cohort)
    rated = _rates(counts, [], "T", "E", "overall_attrition_monthly",
                   "overall_attrition_quarterly", closing_frame)
    rated = _rates(rated, [], "T_c", "E_c", "data_engineer_attrition_monthly",
                   "data_engineer_attrition_quarterly", closing_frame)
    return (rated.filter(F.year("period_start") >= min_year)
            .select("quarter_start", "period_start", "overall_attrition_monthly",
                    "overall_attrition_quarterly", "data_engineer_attrition_monthly",
                    "data_engineer_attrition_quarterly")
            .orderBy(F.col("period_start").asc_nulls_last()))


def attrition_by(fact: DataFrame, member: str, member_metrics: tuple[str, ...]) -> DataFrame:
    """Attrition per member (a job title or a region) over every month group.

    Every member gets a row for every (quarter, month) of the fact, with 0
    counts where it had none, so its previous-month headcount is always the
    calendar series' previous group.  One aggregation of the fact to
    (member, quarter, month), settled once, feeds everything else: the month
    groups (bounded by the calendar) are gathered into one sorted array by a
    scalar subquery and exploded on each member row, and the counts join on
    the full key.
    """
    is_hc = (F.col("metric") == METRIC_HEADCOUNT) & F.col("employee_id").isNotNull()
    keys = [member, "quarter_start", "period_start"]
    per_employee = (fact.select(F.col("beg_of_quarter").alias("quarter_start"),
                                F.col("period_date").alias("period_start"),
                                "metric", "employee_id", F.col(member))
                    .groupBy(*keys, "employee_id")
                    .agg(F.max(_flag(is_hc)).alias("_hc"),
                         F.sum(_flag(F.col("metric") == METRIC_TERMINATIONS)).alias("_t"),
                         F.max(_flag(F.col("metric").isin(*member_metrics))).alias("_m")))
    groups = settle(per_employee.groupBy(*keys).agg(
        F.sum("_t").cast("bigint").alias("T"), F.sum("_hc").cast("bigint").alias("E"),
        F.max("_m").alias("_m")))
    calendar = (groups.filter(F.col("period_start").isNotNull())
                .select("period_start", "quarter_start").distinct()
                .agg(F.array_sort(F.collect_list(F.struct("period_start", "quarter_start"))))
                .scalar())
    members = groups.filter(F.col(member).isNotNull() & (F.col("_m") == 1)).select(member).distinct()
    grid = members.select(member, F.explode(calendar).alias("_g")).select(
        member, "_g.quarter_start", "_g.period_start")
    counts = groups.filter(F.col(member).isNotNull()).select(
        F.col(member).alias("_c_member"), F.col("quarter_start").alias("_c_quarter"),
        F.col("period_start").alias("_c_period"), F.col("T").alias("_c_t"),
        F.col("E").alias("_c_e"))
    on = ((F.col(member) == F.col("_c_member")) & (F.col("period_start") == F.col("_c_period"))
          & F.col("quarter_start").eqNullSafe(F.col("_c_quarter")))
    filled = (grid.join(counts, on, "left")
              .select(member, "quarter_start", "period_start",
                      F.coalesce("_c_t", F.lit(0)).cast("bigint").alias("T"),
                      F.coalesce("_c_e", F.lit(0)).cast("bigint").alias("E")))
    rated = _rates(filled, [member], "T", "E", "attrition_monthly", "attrition_quarterly")
    return rated.select(member, "quarter_start", "period_start", "attrition_monthly",
                        "attrition_quarterly")


def attrition_by_job(fact: DataFrame) -> DataFrame:
    """Attrition for every non-NULL job title, as the report computes its cohort."""
    return attrition_by(fact, "job_name", ("Headcount", "Hires", "Terminations"))


def attrition_by_region(fact: DataFrame) -> DataFrame:
    """Attrition for every region seen on a Headcount or Terminations row."""
    return attrition_by(fact, "region", (METRIC_HEADCOUNT, METRIC_TERMINATIONS))


def attrition_restatements(headcount: DataFrame, hires: DataFrame, loads: DataFrame) -> DataFrame:
    """Each month's overall attrition after every day on which leavers of that month were loaded.

    ``loads`` are cleaned terminations, repeats included, with the day they
    were ``loaded_on``.  A row of the fact counts from the first day that
    yields it, so a repeat loaded later changes nothing and a corrected reason
    adds a row.  The mean headcount is always the whole fact's, and a month's
    last row gives the rate that the attrition report shows.
    """
    period = F.col("period_date").alias("period_start")
    # One row per month and day of loading.
    added = settle(termination_rows(loads, headcount, "loaded_on").groupBy(*FACT_COLUMNS).agg(F.min("loaded_on").alias("loaded_on"))
                   .groupBy(period, "loaded_on").agg(F.count(F.lit(1)).alias("terminations_added")))
    people = snapshot_and_hire_rows(headcount, hires).select(period, "metric", "employee_id", "job_name")
    months = (_monthly_counts(people, ["period_start"], None).select("period_start", "E")
              .unionByName(added.select("period_start", F.lit(0).cast("bigint").alias("E")))
              .groupBy("period_start").agg(F.max("E").alias("E"))
              .withColumn("B", F.lag("E").over(Window.orderBy(F.col("period_start").asc_nulls_last())))
              .select("period_start", mean_of_two(F.col("B"), F.col("E")).alias("mean_headcount")))
    so_far = Window.partitionBy("period_start").orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, 0)
    return (added.join(months, "period_start").withColumn("terminations", F.sum("terminations_added").over(so_far))
            .select("period_start", "loaded_on", "terminations_added", "terminations",
                    safe_ratio(F.col("terminations"), F.col("mean_headcount")).alias("attrition_monthly")))
