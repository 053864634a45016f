"""The rolling turnover mart and the attrition report against plain Python over the fact's rows."""

import os

import pytest

from peoplemart.operators import attrition, turnover
from peoplemart.plans.inputs import RunInputs


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return RunInputs(spark, os.path.join(data_dir, "sf0.001")).fact().cache()


def test_turnover_mart(fact):
    staff, leavers = {}, {}
    for r in fact.collect():
        if r["metric"] == "Headcount":
            staff.setdefault((r["period_date"], r["region"]), set()).add(r["employee_id"])
        elif r["metric"] == "Terminations":
            leavers.setdefault((r["period_date"], r["region"], r["termination_reason"]), set()).add(r["employee_id"])

    def distinct(members):
        return len(members - {None})

    headcount, left = {}, {}
    for (month, region), members in staff.items():
        headcount[month, region] = distinct(members)
        headcount[month, "All"] = headcount.get((month, "All"), 0) + distinct(members)
    for (month, region, reason), members in leavers.items():
        for key in ((month, region, reason), (month, region, "All"), (month, "All", reason), (month, "All", "All")):
            left[key] = left.get(key, 0) + distinct(members)

    def last_twelve(values, month, *group):
        months = sorted(k[0] for k in values if k[1:] == group and k[0] is not None and k[0] <= month)
        return [values[(m, *group)] for m in months[-12:]]

    rows = [r for r in turnover.turnover_mart(fact).collect() if r["period_start"] is not None]
    assert len(rows) == sum(key[0] is not None for key in left)
    for r in rows:
        month, region, reason = r["period_start"], r["region"], r["termination_reason"]
        assert r["terminations"] == left[month, region, reason]
        if region is None:
            continue
        assert r["terminations_12m"] == sum(last_twelve(left, month, region, reason))
        assert r["ending_headcount"] == headcount.get((month, region))
        if r["ending_headcount"] is not None:
            mean = last_twelve(headcount, month, region)
            assert r["avg_headcount_12m"] == pytest.approx(sum(mean) / len(mean))
            assert r["turnover_rate_12m"] == pytest.approx(r["terminations_12m"] / r["avg_headcount_12m"])


def test_attrition_report(fact):
    months, quarter = {}, {}
    for r in fact.collect():
        if r["period_date"] is None:
            continue
        row = months.setdefault(r["period_date"], [0, set()])
        quarter[r["period_date"]] = r["beg_of_quarter"]
        row[0] += r["metric"] == "Terminations"
        if r["metric"] == "Headcount":
            row[1].add(r["employee_id"])
    order = sorted(months)
    closing = {m: len(months[m][1] - {None}) for m in order}
    opening = {m: closing[before] for before, m in zip(order, order[1:])}

    def rate(leavers, before, after):
        return pytest.approx(leavers * 2 / (before + after)) if before + after else None

    rows = [r for r in attrition.attrition_report(fact).collect() if r["period_start"] is not None]
    assert {r["period_start"] for r in rows} == {m for m in order if m.year >= 2025}
    for r in rows:
        month = r["period_start"]
        of_quarter = [m for m in order if quarter[m] == quarter[month]]
        assert r["overall_attrition_monthly"] == rate(months[month][0], opening[month], closing[month])
        assert r["overall_attrition_quarterly"] == rate(
            sum(months[m][0] for m in of_quarter), opening[of_quarter[0]], closing[of_quarter[-1]])
