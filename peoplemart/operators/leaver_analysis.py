"""Analyses of who leaves and when: survival by length of service, late reports, and causes of change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_index, repair_century
from peoplemart.functions.rates import safe_ratio
from peoplemart.functions.text import WHITE_SPACE

_FIRST, _LAST = Window.unboundedPreceding, Window.unboundedFollowing


def tenure_survival(headcount: DataFrame, hires: DataFrame, terminations: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance of still being employed after each length of service at which somebody left, per job.

    People are followed from their first hire to the first termination after
    it, or else to the end of their latest snapshot month: they may stay on,
    so they count as present up to then and not as leavers.  This is the
    product-limit estimate.  Only counts per job and day of service are ordered.
    """
    today = F.lit(as_of)
    started = (hires.filter(F.col("employee_id").isNotNull() & (F.col("hire_date") <= today))
               .groupBy("employee_id", "hire_date").agg(F.collect_set(F.struct("job_name_clean")).alias("jobs"))
               .groupBy("employee_id").agg(F.min("hire_date").alias("start"), F.min_by("jobs", "hire_date").alias("jobs")))
    ended = terminations.select("employee_id", F.col("termination_date").alias("left")).filter(F.col("left") <= today).distinct()
    seen = (headcount.filter(F.col("period_date_clean") <= today).groupBy("employee_id")
            .agg(F.least(F.last_day(F.max("period_date_clean")), today).alias("seen")))
    followed = (started.join(ended, "employee_id", "left").groupBy("employee_id", "start", "jobs")
                .agg(F.min(F.when(F.col("left") >= F.col("start"), F.col("left"))).alias("left"))
                .join(seen, "employee_id", "left")
                .withColumn("tenure_days", F.date_diff(F.coalesce("left", "seen"), "start")).filter("tenure_days >= 0"))
    ends = (followed.withColumn("job", F.explode("jobs")).groupBy(F.col("job.job_name_clean").alias("job_name"), "tenure_days")
            .agg(F.count(F.lit(1)).alias("ended"), F.count("left").alias("leavers")))
    job = Window.partitionBy("job_name").orderBy("tenure_days")
    return (ends.withColumn("at_risk", F.sum("ended").over(job.rowsBetween(0, _LAST))).filter("leavers > 0")
            .withColumn("survival", F.product(1 - F.col("leavers") / F.col("at_risk")).over(job.rowsBetween(_FIRST, 0)))
            .select("job_name", "tenure_days", "at_risk", "leavers", "survival"))


def late_leaver_estimate(terminations: DataFrame, as_of: dt.date) -> DataFrame:
    """How many leavers of each month are still unreported, judged by how late earlier ones were loaded.

    A chain-ladder estimate over the raw terminations: from all months old
    enough follows by which factor the leavers known after so many months
    grow in the next, and each month's count is multiplied by the factors it
    has yet to go through.  The month before the run date's is the latest that counts.
    After the first two groupings there is a row per month and delay.
    """
    latest = as_of.year * 12 + as_of.month - 2
    period, loaded = month_index(repair_century("period_date")), month_index(F.to_date("ingested_at"))
    leavers = (terminations.select("employee_id", period.alias("period"), loaded.alias("loaded"))
               .filter(f"employee_id is not null and period <= {latest} and loaded <= {latest}")
               .groupBy("employee_id", "period").agg(F.min("loaded").alias("loaded")))
    late = (leavers.groupBy("period", F.greatest(F.col("loaded") - F.col("period"), F.lit(0)).alias("delay"))
            .agg(F.count(F.lit(1)).alias("n")).groupBy("period")
            .agg(F.map_from_entries(F.collect_list(F.struct("delay", "n"))).alias("by_delay"), F.sum("n").alias("reported"))
            .withColumn("age", latest - F.col("period")))
    known = (late.select("period", "age", "by_delay", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
             .withColumn("known", F.sum(F.coalesce(F.col("by_delay")[F.col("delay")], F.lit(0))).over(
                 Window.partitionBy("period").orderBy("delay")))
             .withColumn("next", F.lead("known").over(Window.partitionBy("period").orderBy("delay"))))
    # One row per delay: no more than the months that the reports span.
    growth = (known.filter("delay < age").groupBy("delay").agg(safe_ratio(F.sum("next"), F.sum("known")).alias("factor")))
    to_come = Window.orderBy(F.desc("delay")).rowsBetween(_FIRST, 0)
    growth = growth.select(F.col("delay").alias("age"), F.when(
        F.count_if(F.col("factor").isNull()).over(to_come) == 0, F.product("factor").over(to_come)).alias("factor"),
        F.lit(True).alias("grows"))
    total = F.when(F.col("grows"), F.col("reported") * F.col("factor")).otherwise(F.col("reported").cast("double"))
    return late.join(growth, "age", "left").select(
        F.make_date(F.floor(F.col("period") / 12).cast("int"), F.col("period") % 12 + 1, F.lit(1)).alias("period_start"),
        "reported", total.alias("expected_total"),
        F.when(total.isNotNull(), F.greatest(total - F.col("reported"), F.lit(0.0))).alias("expected_missing"))


def turnover_change_breakdown(headcount: DataFrame, terminations: DataFrame, as_of: dt.date) -> DataFrame:
    """What each job and region adds to the yearly change in turnover, by its rate and by its share of staff.

    A leaver counts in the last month in which the snapshot holds them.  A
    group's rate effect is the change of its leaving rate at its mean share;
    its mix effect the change of its share, by how much its rate is above
    the mean.  Together they make up the year's change.  People are
    reduced to one row per month and group before anything is joined.
    """
    def reported(df: DataFrame, *columns: str) -> DataFrame:
        return (df.filter(F.col("employee_id").isNotNull() & (F.col("period_date_clean") <= F.lit(as_of)))
                .select("employee_id", F.col("period_date_clean").alias("period"), *columns).distinct())

    staff = reported(headcount, F.col("job_name_clean").alias("job_name"), "region")
    months = staff.groupBy("employee_id").agg(F.array_sort(F.collect_set("period")).alias("months"))
    last = (reported(terminations).withColumnRenamed("period", "left").join(months, "employee_id")
            .select("employee_id", F.array_max(F.filter("months", lambda m: m <= F.col("left"))).alias("period"))
            .filter("period is not null").distinct().withColumn("leaves", F.lit(True)))
    groups = (staff.join(last, ["employee_id", "period"], "left").groupBy(F.year("period").alias("year"), "job_name", "region")
              .agg(F.count(F.lit(1)).alias("staff"), F.count("leaves").alias("leavers")))
    year = Window.partitionBy("year")
    rates = groups.select("year", "job_name", "region", F.struct(
        (F.col("staff") / F.sum("staff").over(year)).alias("share"), (F.col("leavers") / F.col("staff")).alias("rate")).alias("g"))
    means = groups.groupBy("year").agg((F.sum("leavers") / F.sum("staff")).alias("mean"))
    pairs = means.join(means.select((F.col("year") + 1).alias("year"), F.col("mean").alias("mean_before")), "year")
    both = (rates.withColumn("now", F.lit(True))
            .unionByName(rates.withColumn("year", F.col("year") + 1).withColumn("now", F.lit(False)))
            .groupBy("year", "job_name", "region")
            .agg(F.max(F.when(F.col("now"), F.col("g"))).alias("now"), F.max(F.when(~F.col("now"), F.col("g"))).alias("before")))

    def share(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.share"), F.lit(0.0))

    rate, rate_before = F.coalesce("now.rate", "before.rate"), F.coalesce("before.rate", "now.rate")
    return both.join(pairs, "year").select(
        "year", "job_name", "region", ((share("now") + share("before")) / 2 * (rate - rate_before)).alias("rate_effect"),
        ((share("now") - share("before")) * ((rate + rate_before) / 2 - (F.col("mean") + F.col("mean_before")) / 2))
        .alias("mix_effect"))


def training_retention_effect(headcount: DataFrame, terminations: DataFrame, trainings: DataFrame, as_of: dt.date) -> DataFrame:
    """How many participants of each training leave within a year, and how many of their colleagues who never completed it.

    Colleagues share the participant's month, job and region.  Those without
    the training are all of a group less those with it, so nobody is paired
    with anybody: people are counted per group, and per group and training.
    """
    completed = (F.lower(F.trim("training_completion", F.lit(WHITE_SPACE))).isin("complete", "completed"))
    done = (trainings.filter(completed & F.col("employee_id").isNotNull() & F.col("training_name").isNotNull())
            .groupBy("employee_id", F.lower(F.trim("training_name", F.lit(WHITE_SPACE))).alias("training_name"))
            .agg(month_index(F.min(repair_century("training_end_date"))).alias("completed")))
    month = month_index("period_date_clean")
    exits = (terminations.filter("employee_id is not null and period_date_clean is not null")
             .groupBy("employee_id").agg(F.collect_set(month).alias("exits")))
    latest = as_of.year * 12 + as_of.month - 1 - 12
    staff = (headcount.filter(F.col("employee_id").isNotNull() & (month <= latest))
             .select("employee_id", F.struct("period_date_clean", "job_name_clean", "region").alias("group"), month.alias("month"))
             .distinct().join(exits, "employee_id", "left")
             .select("employee_id", "group", "month", F.coalesce(F.exists(
                 "exits", lambda m: (m > F.col("month")) & (m <= F.col("month") + 12)), F.lit(False)).cast("int").alias("leaves")))
    groups = staff.groupBy("group").agg(F.count(F.lit(1)).alias("people"), F.sum("leaves").alias("leavers"))
    then = F.col("completed") == F.col("month")
    trained = (staff.join(done, "employee_id").groupBy("group", "training_name").agg(
        F.count(F.lit(1)).alias("trained"), F.sum("leaves").alias("trained_leavers"),
        F.count_if(then).alias("participants"), F.sum(F.when(then, F.col("leaves")).otherwise(0)).alias("left"))
        .filter("participants > 0"))
    others_leaving = (F.col("leavers") - F.col("trained_leavers")) / (F.col("people") - F.col("trained"))
    return (trained.join(groups, "group").filter("people > trained").groupBy("training_name").agg(
        F.sum("participants").alias("participants"), (F.sum("left") / F.sum("participants")).alias("left_rate"),
        (F.sum(F.col("participants") * others_leaving) / F.sum("participants")).alias("comparison_left_rate")))
