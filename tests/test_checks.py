"""Each data check finds a fault planted in otherwise clean rows."""

# Employees, leaders, dates and payloads built in this module are made up for the tests.

import datetime as dt


from peoplemart.operators import quality
from peoplemart.operators.fact import FACT_COLUMNS
from peoplemart.sources import schemas

D = dt.date


def terms(spark, rows):
    return spark.createDataFrame(rows, schemas.SOURCE_TERMINATIONS)


def term(emp, tdate, reason="Pay"):
    return (emp, "no", "Analyst", "AN1", D(2025, 1, 1), tdate, "voluntary", reason, "term",
            "E", "L1", "L2", "L3", dt.datetime(2025, 2, 1))


def test_not_null_reports_each_failing_column(spark):
    got = quality.check_terminations_not_null(terms(spark, [
        term("1", D(2025, 1, 3)), term(None, D(2025, 1, 3)), term(None, None), term("", None)]))
    assert sorted((r["failed_column"], repr(r["employee_id"])) for r in got.collect()) == [
        ("employee_id", "None"), ("employee_id", "None"), ("termination_date", "''"),
        ("termination_date", "None")]


def test_metric_outside_accepted_values(spark):
    cols = ", ".join(f"{c} string" for c in FACT_COLUMNS)
    fact = spark.createDataFrame([("Headcount",) + (None,) * 17, ("headcount",) + (None,) * 17,
                                  (None,) * 18], cols)
    assert [tuple(r) for r in quality.check_fact_metric_values(fact).collect()] == [("headcount", 1)]


def test_repeated_key_found_with_nulls_equal(spark):
    staged = spark.createDataFrame(
        [("1", D(2025, 1, 1), D(2025, 1, 3), "Pay"), ("1", D(2025, 1, 1), D(2025, 1, 3), "Career"),
         (None, None, None, "Pay"), (None, None, None, "Other"), ("2", D(2025, 1, 1), None, "Pay")],
        "employee_id string, period_date_clean date, termination_date date, termination_reason string")
    got = sorted((r["employee_id"] or "", r["row_count"])
                 for r in quality.check_staged_termination_key_unique(staged).collect())
    assert got == [("", 2), ("1", 2)]


def test_summary_marks_failures(spark):
    raw = terms(spark, [term(None, D(2025, 1, 3))])
    cols = ", ".join(f"{c} string" for c in FACT_COLUMNS)
    fact = spark.createDataFrame([("Headcount",) + (None,) * 17], cols)
    staged = spark.createDataFrame([("1", D(2025, 1, 1), D(2025, 1, 3))] * 2,
                                   "employee_id string, period_date_clean date, termination_date date")
    report = spark.createDataFrame([(D(2025, 1, 1), D(2025, 1, 1))],
                                   "quarter_start date, period_start date")
    got = {r["check_name"]: (r["failing_rows"], r["passed"]) for r in
           quality.data_quality_summary(raw, fact, staged, report).collect()}
    assert got == {"terminations_employee_id_not_null": (1, False),
                   "terminations_termination_date_not_null": (0, True),
                   "fact_employee_id_not_null": (1, False),
                   "fact_metric_accepted": (0, True),
                   "stage_terminations_key_unique": (2, False),
                   "attrition_periods_unique": (0, True)}
