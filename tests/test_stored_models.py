"""Stored models: builds that run side by side, stop partway, or replace single months."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from peoplemart.plans import hr_jobs, refresh
from peoplemart.plans.inputs import RunInputs
from peoplemart.sources.models import model_notes, old_builds, store_model


def rows(df):
    return sorted(map(repr, df.collect()))


def staged(inputs):
    return inputs.headcount(), inputs.hires(), inputs.terminations()


def test_a_reader_keeps_its_build_while_another_is_published(spark):
    old = store_model(spark.range(3), "test", "numbers")
    reader = spark.table("test.numbers")
    store_model(spark.range(3, 9).withColumn("more", F.lit("it's")), "test", "numbers", {"note": "it's \\ noted"})
    assert old.count() == reader.count() == 3
    assert spark.table("test.numbers").count() == spark.newSession().table("test.numbers").count() == 6
    assert spark.table("test.numbers").columns == ["id", "more"]
    assert model_notes(spark, "test", "numbers")["note"] == "it's \\ noted"


def test_old_builds_can_be_dropped(spark):
    for rows in (1, 2, 3):
        store_model(spark.range(rows), "test", "dropped")
    store_model(spark.range(9), "test", "dropped_other")
    old = old_builds(spark, "test", "dropped")
    assert [spark.table(build).count() for build in old] == [1, 2]
    for build in old:
        spark.sql(f"DROP TABLE {build}")
    assert old_builds(spark, "test", "dropped") == [] and spark.table("test.dropped").count() == 3
    assert model_notes(spark, "test", "never_built") is None


def test_jobs_side_by_side(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(lambda job=job: job(spark, folder).count()) for job in
                (hr_jobs.employee_monthly, hr_jobs.attrition_report, hr_jobs.turnover_mart) * 2]
        counts = [job.result() for job in jobs]
    assert counts[:3] == counts[3:] and all(counts)


def test_refresh_replaces_changed_months_only(spark, data_dir):
    headcount, hires, terminations = staged(RunInputs(spark, os.path.join(data_dir, "sf0.001")))
    month = headcount.agg(F.max("period_date_clean")).first()[0]
    older = headcount.filter(F.col("period_date_clean") != F.lit(month))
    first = refresh.refresh_employee_monthly(spark, older, hires, terminations, "fact_months")
    # Stored months are marked, to tell them from rebuilt ones.
    notes = model_notes(spark, "production", "fact_months")
    store_model(first.withColumn("state", F.lit("as stored")), "production", "fact_months", notes)
    refresh.refresh_employee_monthly(spark, headcount, hires, terminations, "fact_months")
    fact = spark.table("production.fact_months")
    whole = RunInputs(spark, os.path.join(data_dir, "sf0.001")).fact()
    rebuilt = F.col("state").isNull() | (F.col("state") != "as stored")
    assert {r[0] for r in fact.filter(rebuilt).select("period_date").distinct().collect()} == {month}
    assert rows(fact.drop("state")) == rows(whole.drop("state"))


def test_refresh_reads_the_sources_once_for_all_steps_of_a_rebuild(spark, data_dir, monkeypatch):
    inputs = RunInputs(spark, os.path.join(data_dir, "odd"))
    headcount, hires, terminations = staged(inputs)
    month = headcount.agg(F.max("period_date_clean")).first()[0]
    older = terminations.filter(F.col("period_date_clean").isNotNull())
    refresh.refresh_employee_monthly(spark, headcount.filter(F.col("period_date_clean") != F.lit(month)), hires, older, "fact_picked")
    build, read = refresh._fact_to_store, []

    def watched_build(*feeds):
        read.extend(path for feed in feeds for path in feed.inputFiles())
        return build(*feeds)

    monkeypatch.setattr(refresh, "_fact_to_store", watched_build)
    fact = refresh.refresh_employee_monthly(spark, headcount, hires, terminations, "fact_picked")
    assert rows(fact) == rows(inputs.fact())
    assert read and not [path for path in read if "source_" in path]
    assert len(old_builds(spark, "production", "fact_picked")) == 1  # the picked rows are gone


def test_a_build_that_stops_changes_nothing(spark, data_dir):
    headcount, hires, terminations = staged(RunInputs(spark, os.path.join(data_dir, "sf0.001")))
    first = refresh.refresh_employee_monthly(spark, headcount.limit(0), hires, terminations, "fact_stopped")
    before = model_notes(spark, "production", "fact_stopped")
    broken = headcount.withColumn("region", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        refresh.refresh_employee_monthly(spark, broken, hires, terminations, "fact_stopped")
    assert model_notes(spark, "production", "fact_stopped") == before
    assert first.count() > 0
    fact = refresh.refresh_employee_monthly(spark, headcount, hires, terminations, "fact_stopped")
    assert rows(fact) == rows(RunInputs(spark, os.path.join(data_dir, "sf0.001")).fact())


def test_reports_rebuild_the_fact_only_after_changes(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    for name in ("source_headcount", "source_hires", "source_terminations"):
        RunInputs(spark, os.path.join(data_dir, "sf0.001")).raw(name).write.parquet(f"{folder}/{name}.parquet")
    def build():
        return model_notes(spark, "production", "employee_monthly")["build"]
    hr_jobs.employee_monthly(spark, folder)
    first = build()
    hr_jobs.turnover_mart(spark, folder)
    assert build() == first
    more = RunInputs(spark, folder).raw("source_hires").limit(1).withColumn("employee_id", F.lit("new"))
    more.write.mode("append").parquet(f"{folder}/source_hires.parquet")
    hr_jobs.attrition_report(spark, folder)
    assert build() != first
    assert rows(spark.table("production.employee_monthly")) == rows(RunInputs(spark, folder).fact())
    assert spark.table("production.hr_turnover_mart").count() and spark.table("shareable.aggregated_attrition").count()


def test_run_date_defaults_to_today(monkeypatch):
    import datetime as dt

    from peoplemart.session import as_date
    monkeypatch.delenv("PEOPLEMART_AS_OF")
    assert as_date() == dt.datetime.now(dt.timezone.utc).date()


@pytest.mark.parametrize("body, valid", [
    ('{"a":1}', True), (' [1] ', True), ("null", True), ('{"a":1}] junk', False), ('{"a":1}}', False),
    ("{'a':1}", False), ('{"a":"x\ny"}', False), ('{"a":NaN}', False), ('{"a":1}{"b":2}', False),
    ('{"a":1', False), ("", False), (None, False), ("1,2", False), ("1],[2", False), ('1,"w":2', False), ('"a,b]"', True),
    ('{"a":1},', False), ("[1", False), ("1]", False)])
def test_single_json_value(spark, body, valid):
    from peoplemart.functions.json import is_single_json_value
    assert spark.createDataFrame([(body,)], "body string").select(is_single_json_value("body")).first()[0] is valid
