"""Rows that can have a partner are found before anything is shuffled."""

from pyspark.sql import functions as F

from peoplemart.operators import fact
from peoplemart.operators.marks import split_by_keys
from peoplemart.plans.refresh import month_fingerprints
from tests.test_plans import plan_text


def rows(df):
    return sorted(map(repr, df.collect()))


def test_rows_with_a_known_key_are_never_missed(spark):
    without, possible = split_by_keys(spark.range(20000), F.col("id"), spark.range(0, 20000, 100))
    found = {r[0] for r in possible.collect()}
    assert found >= set(range(0, 20000, 100)) and len(found) < 300
    assert without.count() + len(found) == 20000


def snapshots(spark):
    """Made-up snapshots of 1000 people, 10 of them twice; two more differ in their job alone."""
    people = spark.range(1000).unionByName(spark.range(10)).select(
        F.col("id").cast("string").alias("employee_id"), F.lit("Analyst").alias("job_name"))
    people = people.unionByName(spark.createDataFrame([("x", "Analyst"), ("x", "Nurse")], people.schema))
    return people.select(*[F.col(c) if c in people.columns else F.lit(None).cast(fact.FACT_TYPES[c]).alias(c)
                           for c in fact.FACT_COLUMNS])


def test_only_rows_that_may_be_repeated_are_shuffled(spark):
    single, others = fact.split_repeats(snapshots(spark))
    assert rows(single.unionByName(others)) == rows(snapshots(spark).distinct())
    assert single.count() > 980
    assert [line for line in plan_text(single).splitlines() if "Exchange hashpartitioning(" in line and "job_name#" in line] == []


def test_snapshots_of_people_who_stay_are_not_looked_up(spark):
    headcount = spark.range(5000).select(
        F.col("id").cast("string").alias("employee_id"), F.lit("2025-01-01").cast("date").alias("period_date_clean"),
        F.when(F.col("id") >= 5, F.raise_error(F.lit("looked up"))).otherwise("NORTH").cast("string").alias("region"),
        F.lit("s").alias("state"))
    leavers = headcount.filter("id < 5").select("employee_id", "period_date_clean", F.lit("Ona Velt").alias("exec_leader"))
    assert {r["region"] for r in fact.placed_terminations(leavers, headcount).collect()} == {"NORTH"}


def test_changes_that_the_fact_does_not_hold_rebuild_no_month(spark, data_dir):
    from peoplemart.plans.inputs import RunInputs
    inputs = RunInputs(spark, f"{data_dir}/sf0.001")
    feeds = inputs.hires(), inputs.terminations()
    before = month_fingerprints(inputs.headcount(), *feeds)
    assert month_fingerprints(inputs.headcount().withColumn("direct_manager", F.lit("new")), *feeds) == before
    assert month_fingerprints(inputs.headcount().withColumn("state", F.lit("new")), *feeds) != before
