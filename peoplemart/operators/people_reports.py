"""Reports that follow people over several feeds: retention, managers, trainings and leaders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.dates import repair_century
from peoplemart.functions.rates import safe_ratio
from peoplemart.functions.text import WHITE_SPACE
from peoplemart.operators.fact import METRIC_HEADCOUNT, METRIC_HIRES, METRIC_TERMINATIONS
from peoplemart.operators.turnover import rolling_window


def _month(column: str) -> Column:
    return F.trunc(column, "month")


def training_completion_summary(trainings: DataFrame) -> DataFrame:
    """Participants who completed each raw training or not, per name and month of start.

    Somebody with any completed row counts as completed.  Repeats of a
    participant are reduced before the groups are counted.
    """
    done = F.coalesce(F.lower(F.trim("training_completion", F.lit(WHITE_SPACE))).isin("complete", "completed"), F.lit(False))
    people = (trainings.select("employee_id", "training_name", done.alias("done"),
                               F.trunc(repair_century("training_start_date"), "month").alias("start_month"))
              .groupBy("training_name", "start_month", "employee_id").agg(F.max("done").alias("done")))
    known = F.col("employee_id").isNotNull()
    return (people.groupBy("training_name", "start_month")
            .agg(F.count_if(known & F.col("done")).alias("completed"),
                 F.count_if(known & ~F.col("done")).alias("not_completed"))
            .withColumn("completion_rate", safe_ratio(F.col("completed"), F.col("completed") + F.col("not_completed"))))


def hire_cohort_retention(hires: DataFrame, headcount: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of each month's new hires with a snapshot in that and every later month.

    Somebody hired again stays in the cohort of the first hire.  Snapshots
    are reduced to one row per person and month before the join.
    """
    cohorts = (hires.filter(F.col("employee_id").isNotNull() & F.col("hire_date").isNotNull())
               .groupBy("employee_id").agg(F.trunc(F.min("hire_date"), "month").alias("hire_month")))
    present = (headcount.select("employee_id", _month("period_date_clean").alias("month"))
               .filter(F.col("month") <= F.trunc(F.lit(as_of), "month")).distinct())
    # One value per month of the calendar.
    months = F.array(*[F.lit(r[0]) for r in present.select("month").distinct().collect()]).cast("array<date>")
    frame = (cohorts.groupBy("hire_month").agg(F.count(F.lit(1)).alias("hired"))
             .withColumn("month", F.explode(months)).filter("month >= hire_month"))
    left = (cohorts.join(present, "employee_id").groupBy("hire_month", "month")
            .agg(F.count(F.lit(1)).alias("retained")))
    return (frame.join(left, ["hire_month", "month"], "left").select(
        "hire_month", F.months_between("month", "hire_month").cast("int").alias("months_since_hire"), "hired",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"))
        .withColumn("retention", safe_ratio(F.col("retained"), F.col("hired"))))


def manager_turnover(headcount: DataFrame, terminations: DataFrame, as_of: dt.date) -> DataFrame:
    """Leavers per direct manager over twelve rows, against the manager's average team.

    A leaver belongs to whoever managed them in their latest snapshot up to
    the month they left, and to nobody without such a snapshot.
    """
    def reported(df: DataFrame, *columns: str) -> DataFrame:
        period = F.col("period_date_clean")
        return (df.filter(F.col("employee_id").isNotNull() & period.isNotNull() & (period <= F.lit(as_of)))
                .select("employee_id", period.alias("period_start"), *columns).distinct())

    teams = reported(headcount, "direct_manager")
    leavers = reported(terminations)
    seen = teams.select("employee_id", F.col("period_start").alias("seen")).distinct()
    last = (leavers.join(seen, "employee_id", "left")
            .groupBy("employee_id", "period_start")
            .agg(F.max(F.when(F.col("seen") <= F.col("period_start"), F.col("seen"))).alias("seen")))
    managed = (last.join(teams.withColumnRenamed("period_start", "seen"), ["employee_id", "seen"], "left")
               .groupBy("period_start", "direct_manager").agg(F.count(F.lit(1)).alias("leavers")))
    sizes = teams.groupBy("period_start", "direct_manager").agg(F.count(F.lit(1)).alias("team_size"))
    window = rolling_window(["direct_manager"])
    return (sizes.unionByName(managed, allowMissingColumns=True).groupBy("period_start", "direct_manager")
            .agg(F.max("team_size").alias("team_size"), F.coalesce(F.max("leavers"), F.lit(0)).alias("leavers"))
            .withColumn("leavers_12m", F.sum("leavers").over(window))
            .withColumn("avg_team_size_12m", F.avg("team_size").over(window))
            .withColumn("turnover_rate_12m", safe_ratio(F.col("leavers_12m"), F.col("avg_team_size_12m"))))


def exec_leader_scorecard(fact: DataFrame, trainings: DataFrame, surveys: DataFrame, as_of: dt.date) -> DataFrame:
    """Headcount, hires, leavers, people in training and survey results per month and leader.

    Surveys carry no date, so a leader's results repeat on all months.
    People are counted once per group before the groups are summed up, and a
    training becomes one row per month it runs in, so joins are on equal keys.
    """
    people = (fact.filter(F.col("period_date").isNotNull() & (F.col("period_date") <= F.lit(as_of)))
              .groupBy(F.col("period_date").alias("period_start"), "exec_leader", "employee_id")
              .agg(*[F.max(F.col("metric") == metric).alias(name) for name, metric in (
                  ("staff", METRIC_HEADCOUNT), ("hired", METRIC_HIRES), ("left", METRIC_TERMINATIONS))]))
    # Open trainings may end in the year 9999; months after the run date never count.
    start, end = F.col("training_start_date_clean"), F.least("training_end_date_final", F.last_day(F.lit(as_of)))
    running = (trainings.filter(F.col("employee_id").isNotNull() & (start <= end))
               .select("employee_id", F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"),
                                                           F.expr("interval 1 month"))).alias("month"))
               .distinct().withColumn("training", F.lit(True)))
    known = F.col("employee_id").isNotNull()
    counts = (people.withColumn("month", _month("period_start")).join(running, ["employee_id", "month"], "left")
              .groupBy("period_start", "exec_leader").agg(
                  F.count_if(known & F.col("staff")).alias("headcount"), F.count_if(known & F.col("hired")).alias("hires"),
                  F.count_if(known & F.col("left")).alias("terminations"),
                  F.count_if(F.col("staff") & F.col("training")).alias("in_training")))
    answered = F.when(F.col("section_answered") == "Yes", F.col("employee_id"))
    results = surveys.groupBy(F.col("exec_leader").alias("_leader")).agg(
        F.count_distinct(answered).alias("survey_respondents"), F.avg("section_score").alias("mean_survey_score"))
    return (counts.join(results, F.col("exec_leader").eqNullSafe(F.col("_leader")), "left").drop("_leader")
            .withColumn("survey_respondents", F.coalesce("survey_respondents", F.lit(0))))
