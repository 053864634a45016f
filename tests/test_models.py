"""Forecasts against brute-force arithmetic, and the risk model's held-out accuracy."""

# Employees, leaders, dates and payloads built in this module are made up for the tests.

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from peoplemart.operators import forecasting, risk
from peoplemart.operators.fact import FACT_COLUMNS
from peoplemart.plans.inputs import RunInputs


def fact_rows(spark, rows):
    cols = ", ".join(f"{c} {'date' if c in ('period_date', 'beg_of_quarter', 'hire_date', 'termination_date') else 'boolean' if c == 'is_contractor' else 'string'}"
                     for c in FACT_COLUMNS)
    full = [{c: None for c in FACT_COLUMNS} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in full], cols)


def test_forecast_extends_a_linear_series(spark):
    rows = []
    for m in range(6):
        month = dt.date(2025, 1 + m, 1)
        rows += [{"metric": "Headcount", "employee_id": f"e{i}", "period_date": month,
                  "region": "R"} for i in range(10 + 2 * m)]
    out = forecasting.headcount_forecast(fact_rows(spark, rows), horizon=3).orderBy("months_ahead")
    got = [(r["period_start"], r["forecast_headcount"]) for r in out.collect()]
    assert [g[0] for g in got] == [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1)]
    assert [g[1] for g in got] == pytest.approx([22.0, 24.0, 26.0])


def test_projection_compounds_recent_rates(spark):
    rows = []
    for m in range(2):
        month = dt.date(2025, 1 + m, 1)
        leavers = [f"x{m}{i}" for i in range(10)]
        rows += [{"metric": "Headcount", "employee_id": e, "period_date": month,
                  "region": "R"} for e in [f"e{i}" for i in range(90)] + leavers]
        rows += [{"metric": "Terminations", "employee_id": e, "period_date": month,
                  "region": "R"} for e in leavers]
    out = forecasting.headcount_projection(fact_rows(spark, rows), horizon=2)
    got = sorted((r["months_ahead"], r["projected_headcount"]) for r in out.collect())
    assert got == [(1, pytest.approx(90.0)), (2, pytest.approx(81.0))]


def test_flows_place_people_by_their_snapshots(spark):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    rows = [{"metric": m, "employee_id": e, "period_date": p, "region": r} for m, e, p, r in [
        ("Headcount", "a", jan, "NORTH"), ("Headcount", "b", jan, None), ("Headcount", "c", jan, None),
        ("Hires", "b", jan, None), ("Headcount", "c", feb, None), ("Headcount", "d", feb, "NORTH"),
        # The first two left without a snapshot of that month; the third was never in one.
        ("Terminations", "a", feb, "EAST"), ("Terminations", "b", feb, "EAST"), ("Terminations", "x", feb, "EAST")]]
    got = {(r["period_date"], r["region"]): (r["ending_headcount"], r["hires"], r["leavers"])
           for r in forecasting.monthly_flows(fact_rows(spark, rows)).collect()}
    assert got == {(jan, "NORTH"): (1, 0, 0), (jan, None): (2, 1, 0), (feb, "NORTH"): (1, 0, 1), (feb, None): (1, 0, 1)}


def test_risk_features_know_only_the_past(spark):
    month = [dt.date(2025, m, 1) for m in range(1, 6)]
    headcount = spark.createDataFrame(
        [("a", m, "R", "J", False) for m in month[1:4]] + [("b", month[3], "R", "J", None), (None, month[0], "R", "J", None)],
        "employee_id string, period_date_clean date, region string, job_name_clean string, is_contractor boolean")
    hires = spark.createDataFrame([("a", dt.date(2025, 1, 20)), ("b", None)], "employee_id string, hire_date date")
    trainings = spark.createDataFrame(
        [("a", dt.date(2025, 2, 3), dt.date(2025, 3, 4)), ("a", dt.date(2025, 4, 1), None), ("a", dt.date(2025, 5, 1), None)],
        "employee_id string, training_start_date_clean date, training_end_date_clean date")
    got = {(r["employee_id"], r["period_start"].month): (r["tenure_months"], r["trainings"], r["active_trainings"])
           for r in risk.employee_months(headcount, hires, trainings, month[4]).collect()}
    assert got == {("a", 2): (1, 1, 1), ("a", 3): (2, 1, 1), ("a", 4): (3, 2, 1), ("b", 4): (0, 0, 0)}


def test_risk_model_learns_who_leaves(spark):
    # Every second employee is a contractor, and only contractors leave, spread over the months.
    months = [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(18)]
    leave = {f"e{i}": 3 + i % 15 for i in range(0, 240, 2)}
    headcount = spark.createDataFrame(
        [(f"e{i}", months[m], "R", "J", i % 2 == 0) for i in range(240) for m in range(leave.get(f"e{i}", 17) + 1)],
        "employee_id string, period_date_clean date, region string, job_name_clean string, is_contractor boolean")
    left = spark.createDataFrame([(e, months[m]) for e, m in leave.items()], "employee_id string, period_date_clean date")
    none = spark.createDataFrame([], "employee_id string, hire_date date, training_start_date_clean date, "
                                     "training_end_date_clean date, section_score double")
    known, _ = risk.training_frames(headcount, none, left, none, none, months[-1])
    assert risk.held_out_auc(known) > 0.8


def test_equal_examples_are_trained_on_once_with_their_number(spark):
    months = [dt.date(2025, m, 1) for m in (1, 2)]
    headcount = spark.createDataFrame(
        [(f"e{i}", m, "R", "J", False) for i in range(4000) for m in months],
        "employee_id string, period_date_clean date, region string, job_name_clean string, is_contractor boolean")
    none = spark.createDataFrame([], "employee_id string, hire_date date, period_date_clean date, training_start_date_clean date, "
                                     "training_end_date_clean date")
    # Nearly every employee has a mean score of their own.
    scores = spark.createDataFrame([(f"e{i}", 1 + i / 1000) for i in range(4000)], "employee_id string, section_score double")
    known, _ = risk.training_frames(headcount, none, none, none, scores, dt.date(2025, 6, 1))
    rows = risk.weighted_examples(known).collect()
    assert sum(r["weight"] for r in rows) == known.count() == 8000
    assert len(rows) <= 2 * risk.SCORE_STEPS
    assert known.filter(F.col("mean_score").between(1, 5)).count() == 8000


def test_latest_reported_month_is_scored(spark, data_dir):
    inputs = RunInputs(spark, os.path.join(data_dir, "sf0.01"))
    frames = [inputs.headcount(), inputs.hires(), inputs.terminations(), inputs.trainings(), inputs.surveys()]
    known, current = risk.training_frames(*frames, dt.date(2025, 12, 1))
    assert known.filter(F.col("label") == 1).count() > 0
    # The snapshot of a later month has not arrived yet.
    early = [frames[0].filter(F.col("period_date_clean") < dt.date(2025, 12, 1)), *frames[1:]]
    _, before = risk.training_frames(*early, dt.date(2025, 12, 1))
    assert current.select("period_start").distinct().collect() == [(dt.date(2025, 12, 1),)]
    assert before.select("period_start").distinct().collect() == [(dt.date(2025, 11, 1),)]
