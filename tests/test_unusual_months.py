"""Months that break from a region's usual course.  People and regions are made up."""

import datetime as dt

from peoplemart.operators.forecasting import unusual_months

LEAVERS = [8, 2, 3, 2, 3, 12, 2, 3, 2, 3, 2, 3]  # many in January and June, every year


def fact(spark, years, closing=None, surge=None, gap=None):
    """A region that hires whom it loses, but for a month that nobody replaces and one in which many leave."""
    rows, staff, next_id = [], [f"p{k}" for k in range(200)], 0
    for k in range(12 * years):
        month = dt.date(2021 + k // 12, k % 12 + 1, 1)
        gone = LEAVERS[k % 12] + (30 if month == surge else 0)
        rows += [("Terminations", who, month, "A") for who in staff[:gone]]
        staff = staff[gone:] + ([] if month == closing else [f"n{next_id + j}" for j in range(gone)])
        next_id += gone
        if month == closing:
            staff = staff[40:]
        if month != gap:
            rows += [("Headcount", who, month, "A") for who in staff]
    return spark.createDataFrame(rows, "metric string, employee_id string, period_date date, region string")


def flagged(df):
    return {(r["measure"], r["period_start"]) for r in unusual_months(df).filter("unusual").collect()}


def test_only_breaks_from_the_season_are_flagged(spark):
    closing, surge = dt.date(2022, 9, 1), dt.date(2023, 3, 1)
    assert flagged(fact(spark, 4)) == set()
    assert flagged(fact(spark, 4, closing, surge)) == {("headcount", closing), ("leavers", surge)}


def test_short_empty_and_broken_histories(spark):
    one_year = fact(spark, 1)
    rows = unusual_months(one_year).collect()
    assert len(rows) == 24 and sum(r["expected"] is None for r in rows) == 2
    assert unusual_months(one_year.limit(0)).count() == 0
    gap = dt.date(2022, 5, 1)
    after = [r for r in unusual_months(fact(spark, 3, gap=gap)).collect() if r["period_start"] == dt.date(2022, 6, 1)]
    assert len(after) == 2 and all(r["expected"] is None and not r["unusual"] for r in after)
