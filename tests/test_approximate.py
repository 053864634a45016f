"""Approximate and sampled queries against exact brute-force answers on the real tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from peoplemart.plans import hr_jobs
from peoplemart.plans.inputs import RunInputs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_headcount_close_to_exact(spark, folder):
    approx = {(r["period_start"], r["region"]): r["ending_headcount_estimate"]
              for r in hr_jobs.approx_headcount_by_region(spark, folder).collect()}
    exact = {(r["period_start"], r["region"]): r["ending_headcount"]
             for r in hr_jobs.headcount_by_region(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_score_quantiles_have_the_right_rank(spark, folder):
    got = {r["survey_section"]: r for r in hr_jobs.approx_score_quantiles(spark, folder).collect()}
    scores = (RunInputs(spark, folder).surveys().filter(F.col("section_score").isNotNull())
              .groupBy("survey_section").agg(F.sort_array(F.collect_list("section_score"))
                                             .alias("s")).collect())
    assert {r["survey_section"] for r in scores} == set(got)
    for r in scores:
        s, row = r["s"], got[r["survey_section"]]
        n = len(s)
        assert row["n"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_sample_bounds_per_survey(spark, folder):
    surveys = RunInputs(spark, folder).surveys()
    sample = hr_jobs.sample_survey_responses(spark, folder)
    m = {r[0]: r[1] for r in surveys.groupBy("survey_name").count().collect()}
    k = {r[0]: r[1] for r in sample.groupBy("survey_name").count().collect()}
    for name, rows in m.items():
        bound = 4 * math.sqrt(rows * 0.1 * 0.9) + 1
        assert abs(k.get(name, 0) - rows * 0.1) <= bound
    again = sorted(map(repr, hr_jobs.sample_survey_responses(spark, folder).collect()))
    assert again == sorted(map(repr, sample.collect()))
    assert sample.exceptAll(surveys).count() == 0


def test_approx_headcount_ignores_partitioning(spark, folder):
    from peoplemart.operators import turnover
    fact = RunInputs(spark, folder).fact().filter(F.col("metric") == "Headcount")
    one = sorted(map(tuple, turnover.approx_headcount_by_region(fact.coalesce(1)).collect()),
                 key=repr)
    many = sorted(map(tuple, turnover.approx_headcount_by_region(fact.repartition(11)).collect()),
                  key=repr)
    assert one == many
