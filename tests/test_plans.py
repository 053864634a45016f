"""Plan shape: no Python UDFs, filters reach the scan, results ignore partitioning."""

import datetime as dt
import os

from peoplemart.plans import hr_jobs, payload_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (hr_jobs.turnover_by_exec_leader, hr_jobs.attrition_by_job,
                hr_jobs.leader_headcount_rollup, payload_jobs.catalog_profile,
                payload_jobs.character_episode_counts):
        text = plan_text(job(spark, folder))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_future_filter_pushed_to_scan(spark, data_dir):
    df = hr_jobs.stage_headcount(spark, os.path.join(data_dir, "sf0.001"))
    assert "PushedFilters: [IsNotNull(period_date), LessThanOrEqual(period_date" in plan_text(df)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = sorted(map(repr, hr_jobs.contractor_share(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(repr, hr_jobs.contractor_share(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_snapshot_lookup_combines_before_the_shuffle(spark, data_dir):
    import re
    from peoplemart.plans.inputs import RunInputs
    fact = RunInputs(spark, os.path.join(data_dir, "sf0.001")).fact()
    text = fact._jdf.queryExecution().sparkPlan().toString()
    lookup = re.findall(r"HashAggregate\(keys=\[employee_id#\d+, period_date_clean#\d+, "
                        r"region#\d+, state#\d+\], functions=\[\]", text)
    # A partial aggregation below the exchange and the final one above it.
    assert len(lookup) == 2


def test_the_fact_is_written_from_where_repeats_were_removed(spark, data_dir):
    from peoplemart.plans.inputs import RunInputs
    from peoplemart.plans.refresh import _sorted_fact
    fact = RunInputs(spark, os.path.join(data_dir, "sf0.001")).fact()
    assert plan_text(_sorted_fact(fact)).count("Exchange") == plan_text(fact).count("Exchange")


def test_repeated_rows_are_counted_without_shuffling_their_values(spark):
    from peoplemart.operators.quality import duplicate_rows
    rows = [("a", None), ("a", None), (None, "a"), ("A", None), ("", None), (None, None), (None, None), ("a", "")]
    counts = duplicate_rows("t", spark.createDataFrame(rows, "x string, y string"))
    assert counts.collect() == [("t", 8, 6, 2)]
    assert [line for line in plan_text(counts).splitlines() if "Exchange hashpartitioning(" in line and "x#" in line] == []


def test_counts_read_one_metric_from_the_stored_fact(spark, data_dir):
    from peoplemart.operators import turnover
    stored = hr_jobs.employee_monthly(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(turnover.headcount_by_region(stored))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,Headcount)]" in text


def test_the_leader_rollup_repeats_leader_chains_per_depth_and_not_employees(spark):
    from peoplemart.operators.workforce import leader_headcount_rollup
    # The people and leaders are made up for the test.
    chains = [("a", "x", "y", "z", "t"), ("a", "x", "y", "z", "t"), ("a", "x", "y", None, "t"), ("a", "x", None, "z", "t"),
              ("a", None, None, None, None), ("a", "w", "y", "z", "t"), ("b", "x", "y", "z", "t"), ("b", "x", "y", "z", "u"),
              ("", "x", "", "z", "t"), (None, "x", "y", "z", "t"), (None, None, "v", None, None), (None, "only", None, None, None)]
    rows = [(month, *chain) for month in (dt.date(2025, 1, 1), dt.date(2025, 2, 1), None) for chain in chains]
    groups = {}
    for month, person, *leaders in rows:
        for level in range(5):
            group = (month, level, *leaders[:level], *[None] * (4 - level))
            groups.setdefault(group, set()).update({person} - {None})
    people = spark.createDataFrame(rows, "period_date_clean date, employee_id string, exec_leader string, "
                                   "l1_from_top_leader string, l2_from_top_leader string, l3_from_top_leader string")
    counts = leader_headcount_rollup(people)
    found = [tuple(r) for r in counts.collect()]
    assert len(found) == len(groups) and set(found) == {(*group, len(ids)) for group, ids in groups.items()}
    assert leader_headcount_rollup(people.limit(0)).collect() == []
    repeated = [line for line in plan_text(counts).splitlines() if "Expand [" in line]
    assert repeated and not [line for line in repeated if "employee_id" in line]
