"""Hidden counts, checked by listing every table that fits the published ones."""

import datetime as dt
import itertools

import numpy as np
import pytest

from peoplemart.operators.disclosure import protected_leaver_counts
from peoplemart.operators.turnover import terminations_cube

LIMIT = 3
SCHEMA = "period_start date, region string, termination_reason string, terminations long"


def all_tables(cells, highest=7):
    """Every choice of base counts, with its totals, as {(region, reason): array}."""
    grid = np.array(list(itertools.product(range(highest + 1), repeat=len(cells)))).T
    tables = dict(zip(cells, grid))
    for region, reason in itertools.product({c[0] for c in cells} | {"All"}, {c[1] for c in cells} | {"All"}):
        if "All" in (region, reason):
            tables[region, reason] = sum(v for c, v in zip(cells, grid) if region in ("All", c[0]) and reason in ("All", c[1]))
    return tables


def given_away(tables, published):
    fits = np.logical_and.reduce([tables[c] == n for c, n in published.items()] or [np.ones(len(tables["All", "All"]), bool)])
    return {c for c, values in tables.items() if len(np.unique(values[fits])) == 1}


@pytest.fixture(scope="module")
def months():
    rng = np.random.default_rng(8)
    cells = [list(itertools.product("NS", "abc")), list(itertools.product("NS", "ab")), [("N", "a"), ("N", "b"), ("S", "b")],
             [("N", "a")], [("N", "a"), ("S", "b")]]
    return {dt.date(2025, 1 + k % 12, 1 + k // 12): {c: int(rng.choice([0, 1, 2, 3, 4, 5])) for c in cells[k % len(cells)]}
            for k in range(40)}


def test_no_small_count_follows_and_nothing_is_hidden_needlessly(spark, months):
    base = spark.createDataFrame([(month, *cell, n) for month, table in months.items() for cell, n in table.items()], SCHEMA)
    cube = terminations_cube(base)
    true = {(r[0], r[1], r[2]): r[3] for r in cube.collect()}
    shown = {(r[0], r[1], r[2]): r[3] for r in protected_leaver_counts(cube, LIMIT).collect()}
    assert shown.keys() == true.keys() and any(v is not None for v in shown.values())
    for month, table in months.items():
        tables = all_tables(list(table))
        counts = {k[1:]: v for k, v in true.items() if k[0] == month}
        published = {k[1:]: v for k, v in shown.items() if k[0] == month and v is not None}
        small = {c for c, n in counts.items() if n < LIMIT}
        assert all(counts[c] == n for c, n in published.items()) and not small & published.keys()
        assert not small & given_away(tables, published)
        for cell in counts.keys() - published.keys() - small:
            assert small & given_away(tables, {**published, cell: counts[cell]}), (month, cell)


def test_an_empty_cube(spark):
    assert protected_leaver_counts(spark.createDataFrame([], SCHEMA)).count() == 0
