"""Every query with reference SQL agrees with DuckDB on the small and the odd tables."""

import os

import pytest

from oracle import diff, duck_connection
from peoplemart.plans import hr_jobs, payload_jobs, refresh
from peoplemart.reference_sql import all_queries

def job(name):
    return (getattr(hr_jobs, name, None) or getattr(payload_jobs, name, None)
            or getattr(refresh, name, None))


# Queries whose runs need set-up tables or landing folders are checked elsewhere.
SQL = {name: sql for name, sql in all_queries().items() if job(name) is not None}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, folder, duck, name):
    spark_rows = job(name)(spark, folder).collect()
    duck_rows = duck.execute(SQL[name]).fetchall()
    assert diff(spark_rows, duck_rows) == ""
