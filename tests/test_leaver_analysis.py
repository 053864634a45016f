"""Hand-computed cases of histories and leaver analyses.  People, jobs and dates are made up."""

import datetime as dt

import pytest

from peoplemart.operators.history import VERSION_COLUMNS, employee_history
from peoplemart.operators.leaver_analysis import late_leaver_estimate, tenure_survival, turnover_change_breakdown

D = dt.date
AS_OF = D(2025, 6, 15)
PERSON_DATE = "employee_id string, period_date_clean date"


def test_history_has_gaps_returning_values_and_overlaps(spark):
    months = [("1", 1, "A"), ("1", 2, "A"), ("1", 2, "A"), ("1", 3, "B"), ("1", 4, "A"), ("1", 6, "A"), ("2", 5, None),
              ("2", 6, None), ("2", 6, "A"), ("2", 7, "A"), (None, 1, "A")]
    rows = [(who, D(2025, month, 1), None, None, None, None, None, None, None, None, region, "x") for who, month, region in months]
    columns = ", ".join(f"{c} {'boolean' if c == 'is_contractor' else 'string'}" for c in VERSION_COLUMNS)
    staged = spark.createDataFrame(rows, f"{PERSON_DATE}, {columns}").withColumnRenamed("job_name", "job_name_clean")
    got = [(r["employee_id"], r["region"], r["valid_from"], r["valid_to"], r["is_current"]) for r in employee_history(staged, AS_OF).collect()]
    assert sorted(got, key=str) == sorted([
        ("1", "A", D(2025, 1, 1), D(2025, 2, 28), False), ("1", "B", D(2025, 3, 1), D(2025, 3, 31), False),
        ("1", "A", D(2025, 4, 1), D(2025, 4, 30), False), ("1", "A", D(2025, 6, 1), D(2025, 6, 30), True),
        ("2", None, D(2025, 5, 1), D(2025, 6, 30), True), ("2", "A", D(2025, 6, 1), D(2025, 6, 30), True)], key=str)
    assert employee_history(staged.limit(0), AS_OF).count() == 0


def test_survival_counts_people_who_stay_as_incomplete(spark):
    hires = spark.createDataFrame(
        [("1", D(2025, 1, 1), "J"), ("2", D(2025, 1, 1), "J"), ("3", D(2025, 1, 1), "J"), ("4", D(2025, 1, 1), "J"),
         ("4", D(2025, 1, 1), None), ("1", D(2025, 4, 1), "later"), ("5", D(2025, 1, 1), "J"), ("6", D(2026, 1, 1), "J")],
        "employee_id string, hire_date date, job_name_clean string")
    left = spark.createDataFrame([("1", D(2025, 1, 11)), ("1", D(2025, 1, 11)), ("2", D(2024, 1, 1)), ("3", D(2025, 3, 2)), ("4", D(2025, 3, 2))],
                                 "employee_id string, termination_date date")
    staff = spark.createDataFrame([("2", D(2025, 1, 1)), ("2", D(2025, 9, 1)), ("1", D(2025, 5, 1))], PERSON_DATE)
    got = sorted(map(tuple, tenure_survival(staff, hires, left, AS_OF).collect()), key=str)
    assert got == [("J", 10, 4, 1, 0.75), ("J", 60, 2, 2, 0.0), (None, 60, 1, 1, 0.0)]


def test_late_leavers_follow_the_growth_of_earlier_months(spark):
    def loads(month, *delays):
        return [(f"{month}-{k}", D(25 if k else 2025, month, 1), dt.datetime(2025, month + delay, 20)) for k, delay in enumerate(delays)]
    rows = loads(2, 0, 0, 1, 3) + loads(3, 0, 0, 0, 1, 9) + loads(4, 0, 1) + loads(5, 0, 0, 0)
    rows += [rows[0], (None, D(2025, 2, 1), dt.datetime(2025, 2, 1)), ("x", D(2025, 6, 1), dt.datetime(2025, 6, 2))]
    df = spark.createDataFrame(rows, "employee_id string, period_date date, ingested_at timestamp")
    got = {r[0].month: tuple(r[1:]) for r in late_leaver_estimate(df, AS_OF).collect()}
    # Known after one month: 3 of 2, 4 of 3 and 2 of 1; after two: 7 of 7; after three: 4 of 3.
    first, third = 9 / 6, 4 / 3
    assert got == {2: (4, 4.0, 0.0), 3: pytest.approx((4, 4 * third, 4 * third - 4)),
                   4: pytest.approx((2, 2 * third, 2 * third - 2)), 5: pytest.approx((3, 3 * first * third, 3 * first * third - 3))}
    assert late_leaver_estimate(df.limit(0), AS_OF).count() == 0


def test_effects_add_up_to_the_change_in_turnover(spark):
    staff = [(f"{job}{k}", D(year, 1, 1), job, "R") for year, sizes in ((2023, {"A": 6, "B": 4}), (2024, {"A": 5, None: 5}))
             for job, n in sizes.items() for k in range(n)]
    left = [("A0", D(2023, 5, 1)), ("B0", D(2023, 1, 1)), ("A1", D(2024, 1, 1)), ("None1", D(2024, 3, 1)), ("None2", D(2024, 3, 1))]
    got = {r["job_name"]: (r["rate_effect"], r["mix_effect"]) for r in turnover_change_breakdown(
        spark.createDataFrame(staff, f"{PERSON_DATE}, job_name_clean string, region string"),
        spark.createDataFrame(left, PERSON_DATE), AS_OF).collect()}
    # The mean turnover is 0.2 in the first year and 0.3 in the second.
    assert got["A"] == pytest.approx((0.55 * (1 / 5 - 1 / 6), -0.1 * ((1 / 5 + 1 / 6) / 2 - 0.25)))
    assert got["B"] == pytest.approx((0, -0.4 * (1 / 4 - 0.25))) and got[None] == pytest.approx((0, 0.5 * (2 / 5 - 0.25)))
    assert sum(map(sum, got.values())) == pytest.approx(0.1)
