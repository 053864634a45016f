"""Hand-computed cases for reports over several feeds.  People, leaders and dates are made up."""

import datetime as dt

import pytest

from peoplemart.operators import forecasting, people_reports

D = dt.date
AS_OF = D(2025, 6, 15)


def test_training_completion(spark):
    df = spark.createDataFrame(
        [("1", D(25, 3, 9), "A", " Completed "), ("1", D(2025, 3, 1), "A", "open"), ("2", D(2025, 3, 2), "A", None),
         ("2", D(2025, 3, 2), "A", None), (None, D(2025, 4, 2), None, "complete")],
        "employee_id string, training_start_date date, training_name string, training_completion string")
    got = {tuple(r) for r in people_reports.training_completion_summary(df).collect()}
    assert got == {("A", D(2025, 3, 1), 1, 1, 0.5), (None, D(2025, 4, 1), 0, 0, None)}


def test_retention_of_hires(spark):
    hires = spark.createDataFrame([("1", D(2025, 3, 9)), ("1", D(2025, 5, 1)), ("2", D(2025, 3, 20)), ("3", None)],
                                  "employee_id string, hire_date date")
    staff = spark.createDataFrame([("1", D(2025, 3, 1)), ("2", D(2025, 3, 1)), ("2", D(2025, 3, 1)), ("9", D(2025, 4, 1)),
                                   ("1", D(2025, 5, 1)), ("1", D(2025, 7, 1))],
                                  "employee_id string, period_date_clean date")
    got = sorted(map(tuple, people_reports.hire_cohort_retention(hires, staff, AS_OF).collect()))
    assert got == [(D(2025, 3, 1), 0, 2, 2, 1.0), (D(2025, 3, 1), 1, 2, 0, 0.0), (D(2025, 3, 1), 2, 2, 1, 0.5)]


def test_leavers_belong_to_their_last_manager(spark):
    staff = spark.createDataFrame([("1", D(2025, 1, 1), "M"), ("2", D(2025, 1, 1), "M"), ("2", D(2025, 2, 1), "N")],
                                  "employee_id string, period_date_clean date, direct_manager string")
    left = spark.createDataFrame([("1", D(2025, 2, 1)), ("2", D(2025, 1, 1)), ("8", D(2025, 2, 1)), ("1", D(2025, 9, 1))],
                                 "employee_id string, period_date_clean date")
    got = {(r[0], r[1]): tuple(r[2:]) for r in people_reports.manager_turnover(staff, left, AS_OF).collect()}
    assert got == {(D(2025, 1, 1), "M"): (2, 1, 1, 2.0, 0.5), (D(2025, 2, 1), "M"): (None, 1, 2, 2.0, 1.0),
                   (D(2025, 2, 1), "N"): (1, 0, 0, 1.0, 0.0), (D(2025, 2, 1), None): (None, 1, 1, None, None)}


def test_scorecard_of_leaders(spark):
    fact = spark.createDataFrame(
        [("Headcount", "1", D(2025, 1, 1), "X"), ("Headcount", "1", D(2025, 1, 1), "X"), ("Headcount", "2", D(2025, 1, 1), "X"),
         ("Terminations", "2", D(2025, 1, 1), "X"), ("Hires", None, D(2025, 2, 1), None)],
        "metric string, employee_id string, period_date date, exec_leader string")
    trainings = spark.createDataFrame([("1", D(2024, 12, 3), D(9999, 12, 31)), ("2", D(2025, 2, 3), D(2025, 1, 2))],
                                      "employee_id string, training_start_date_clean date, training_end_date_final date")
    surveys = spark.createDataFrame([("5", "X", "Yes", 4.0), ("5", "X", "Yes", 2.0), ("6", "X", "No", None)],
                                    "employee_id string, exec_leader string, section_answered string, section_score double")
    got = {tuple(r) for r in people_reports.exec_leader_scorecard(fact, trainings, surveys, AS_OF).collect()}
    assert got == {(D(2025, 1, 1), "X", 2, 0, 1, 1, 1, 3.0), (D(2025, 2, 1), None, 0, 0, 0, 0, 0, None)}


def test_backtest_ignores_the_held_out_months(spark):
    rows = [("Headcount", f"{region}{k}", D(2025, month, 1), region) for month in range(1, 6) for region in ("E", None)
            for k in range(month * 10 if month < 5 else 7) if region or month == 5]
    fact = spark.createDataFrame(rows, "metric string, employee_id string, period_date date, region string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in forecasting.headcount_forecast_backtest(fact, 2).collect()}
    assert got["E", D(2025, 4, 1)] == pytest.approx((40, 30 + 10, 0, (0 + 43) / 2))
    assert got["E", D(2025, 5, 1)] == pytest.approx((7, 50, 43, 21.5))
    assert got[None, D(2025, 4, 1)] == (0, None, None, None)


def test_forecasts_start_after_the_latest_month_of_all_regions(spark):
    rows = [("Headcount", f"{region}{k}", D(2025, month, 1), region) for region, last in (("open", 5), ("shut", 2))
            for month in range(1, last + 1) for k in range(10)]
    fact = spark.createDataFrame(rows, "metric string, employee_id string, period_date date, region string")
    got = {(r[0], r[1]): tuple(r[2:5]) for r in forecasting.headcount_forecast(fact, 1).collect()}
    assert got == {("open", D(2025, 6, 1)): (1, pytest.approx(10), 10), ("shut", D(2025, 6, 1)): (1, 0.0, 0)}
