"""Hand-written cases of catalog reports, answered survey sections and source ages.  All names are made up."""

import datetime as dt
import json

from peoplemart.operators import catalog
from peoplemart.operators.quality import source_freshness
from peoplemart.operators.staging import stage_surveys

AT = dt.datetime(2025, 1, 1)
PROFILE = "url string, name string, primary_type string, moves_count long, height long, weight long"


def test_listed_items_meet_their_details(spark):
    def listing(*names):
        return json.dumps({"results": [{"name": n, "url": f"u/{n}"} for n in names]})
    def detail(**fields):
        return json.dumps(fields)
    pages = spark.createDataFrame([(2, 50, AT, listing("c", "a")), (1, 0, AT, listing("b", "a", "missing"))],
                                  "listing_id long, page_offset int, fetched_at timestamp, body string")
    documents = spark.createDataFrame([
        (1, "u/a", AT, detail(name="a", height=3, types=[{"type": {"name": "fire"}}, {"type": {"name": "ice"}}],
                              abilities=[{"ability": {"name": "run"}}], moves=[{}, {}])),
        (2, "u/b", AT, detail(name="b", types=[], moves=None)), (3, "u/c", AT, "{"), (4, "u/other", AT, detail(name="o"))],
        "detail_id long, url string, fetched_at timestamp, body string")
    got = {tuple(r) for r in catalog.catalog_profile(pages, documents).collect()}
    assert got == {("u/a", "a", "fire", "run", 2, 3, None), ("u/b", "b", None, None, 0, None, None)}
    assert [tuple(r) for r in catalog.catalog_first_listed(pages, 4).collect()] == [
        (1, "b", "u/b"), (2, "a", "u/a"), (3, "missing", "u/missing"), (4, "c", "u/c")]


def test_catalog_reports_are_ordered(spark):
    profile = spark.createDataFrame([("1", "x", "ice", 5, 2, 10), ("2", "b", "fire", 9, None, 20), ("3", "a", "fire", 9, 4, None),
                                     ("4", None, None, 9, 100, 1)], PROFILE)
    assert [tuple(r) for r in catalog.catalog_type_counts(profile).collect()] == [("fire", 2), ("ice", 1)]
    assert [tuple(r) for r in catalog.catalog_type_means(profile).collect()] == [("fire", 4.0, 20.0), ("ice", 2.0, 10.0)]
    assert [r["name"] for r in catalog.catalog_top_moves(profile, 3).collect()] == ["a", "b", None]


def test_a_score_of_zero_is_an_answer(spark):
    leaders = "exec_leader string, l1_from_top_leader string, l2_from_top_leader string, l3_from_top_leader string"
    rows = [(str(k), "s", "part", score, None, None, None, None, None) for k, score in enumerate((0.0, None, 4.5))]
    surveys = spark.createDataFrame(rows, f"employee_id string, survey_name string, survey_section string, "
                                          f"section_score double, {leaders}, direct_manager string")
    assert [r["section_answered"] for r in stage_surveys(surveys).orderBy("employee_id").collect()] == ["Yes", "No", "Yes"]


def test_source_age(spark):
    loaded = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 3, 1),), (None,)], "day date")
    got = source_freshness({"full": (loaded, "day"), "empty": (loaded.limit(0), "day")}, dt.date(2025, 3, 11)).collect()
    assert [tuple(r) for r in got] == [("full", "day", dt.date(2025, 3, 1), 10), ("empty", "day", None, None)]


def test_profile_writes_values_as_text(spark):
    from peoplemart.operators.quality import profile_sources
    df = spark.sql("""SELECT * FROM VALUES (' ', DATE '0023-05-01', TIMESTAMP '2024-01-01 00:00:01.5', 12345678.5D),
        ('', DATE '2023-05-01', TIMESTAMP '2024-01-01 00:00:01', 0.0001D), ('b', NULL, NULL, 9D), ('B', NULL, NULL, 9D),
        (NULL, NULL, NULL, -10D) AS t(s, d, at, x)""")
    got = {r["column_name"]: tuple(r)[2:] for r in profile_sources({"t": df}).collect()}
    assert got == {"s": (5, 1, 2, 4, "", "b", "", 1), "d": (5, 3, 0, 2, "0023-05-01", "2023-05-01", "0023-05-01", 1),
                   "at": (5, 3, 0, 2, "2024-01-01 00:00:01", "2024-01-01 00:00:01", "2024-01-01 00:00:01", 1),
                   "x": (5, 0, 0, 4, "-10.0", "12345678.5", "9.0", 2)}
    empty = profile_sources({"t": df.limit(0)}).collect()
    assert len(empty) == 4 and all(tuple(r)[2:] == (0, 0, 0, 0, None, None, None, 0) for r in empty)
