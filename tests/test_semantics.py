"""Hand-computed cases for the rules where the obvious code gives other numbers."""

# Employees, leaders, dates and payloads built in this module are made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peoplemart.functions.dates import repair_century
from peoplemart.functions.flags import parse_flag
from peoplemart.operators import attrition, catalog, fact, responses, staging, turnover
from peoplemart.operators import quality, surveys
from peoplemart.sources import schemas

D = dt.date
AS_OF = D(2025, 12, 15)


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


def hc_row(emp, period, region="west", state="S", leader="Exec 1", job="Analyst", flag="no"):
    return (emp, period, "HEADCOUNT", job, "AN1", flag, leader, "L1", "L2", "L3", "M", region, state)


def term_row(emp, period, tdate, reason="Career", leader="Exec 1", job="Analyst"):
    return (emp, "no", job, "AN1", period, tdate, "voluntary", reason, "term", leader, "L1", "L2",
            "L3", dt.datetime(2025, 12, 15))


def test_century_repair(spark):
    df = spark.createDataFrame([(D(25, 8, 1),), (D(24, 2, 29),), (D(99, 1, 1),), (D(100, 1, 1),),
                                (None,)], "d date")
    got = [r[0] for r in df.select(repair_century("d")).collect()]
    assert got == [D(2025, 8, 1), D(2024, 2, 29), D(2099, 1, 1), D(100, 1, 1), None]


def test_future_filter_reads_raw_date(spark):
    src = rows(spark, schemas.SOURCE_HEADCOUNT,
               [hc_row("1", D(2025, 12, 1)), hc_row("2", D(2026, 1, 1)),
                hc_row("3", D(26, 1, 1)), hc_row("4", None)])
    got = {r["employee_id"]: r["period_date_clean"]
           for r in staging.stage_headcount(src, AS_OF).collect()}
    assert got == {"1": D(2025, 12, 1), "3": D(2026, 1, 1)}


def test_contractor_rules(spark):
    src = rows(spark, schemas.SOURCE_HEADCOUNT,
               [hc_row("10256", D(2025, 8, 1)), hc_row("10256", D(25, 8, 1)),
                hc_row("51010", D(2025, 1, 1)), hc_row("1010", D(2025, 1, 1)),
                hc_row("99900", D(2025, 1, 1))])
    got = [r["is_contractor"] for r in staging.stage_headcount(src, AS_OF).collect()]
    assert got == [True, False, True, False, False]
    tsrc = rows(spark, schemas.SOURCE_TERMINATIONS,
                [term_row("51010", D(2025, 1, 1), D(2025, 1, 5)),
                 term_row("99900", D(2025, 1, 1), D(2025, 1, 5))])
    got = {r["employee_id"]: r["is_contractor"]
           for r in staging.stage_terminations(tsrc).collect()}
    assert got == {"51010": False, "99900": True}


def test_flag_tokens(spark):
    df = spark.createDataFrame([("ON",), (" n ",), ("maybe",), ("",), (None,)], "f string")
    assert [r[0] for r in df.select(parse_flag("f")).collect()] == [True, False, None, None, None]


def test_job_titles_per_feed(spark):
    hc = rows(spark, schemas.SOURCE_HEADCOUNT,
              [(*hc_row("1", D(2025, 1, 1))[:3], "ml engineer", "mle1",
                *hc_row("1", D(2025, 1, 1))[5:])])
    r = staging.stage_headcount(hc, AS_OF).collect()[0]
    assert r["job_description"] == "ML Engineer - mle1"
    hires = rows(spark, schemas.SOURCE_HIRES,
                 [("1", D(2025, 1, 1), D(2025, 1, 3), "hire", "ml engineer", "mle1", "no",
                   "E", "L1", "L2", "L3")])
    h = staging.stage_hires(hires, AS_OF).collect()[0]
    assert (h["job_code"], h["job_description"]) == ("MLE1", "Ml Engineer - mle1")


def _fact(spark, hc_rows, term_rows):
    hc = staging.stage_headcount(rows(spark, schemas.SOURCE_HEADCOUNT, hc_rows), AS_OF)
    hi = staging.stage_hires(spark.createDataFrame([], schemas.SOURCE_HIRES), AS_OF)
    te = staging.stage_terminations(rows(spark, schemas.SOURCE_TERMINATIONS, term_rows))
    return fact.employee_monthly(hc, hi, te)


def test_twelve_rows_not_twelve_months(spark):
    terms = [term_row("a", D(2024, 1, 1), D(2024, 1, 5)), term_row("b", D(2024, 1, 1), D(2024, 1, 6)),
             term_row("c", D(2025, 6, 1), D(2025, 6, 2)), term_row("d", D(2025, 6, 1), D(2025, 6, 3)),
             term_row("e", D(2025, 6, 1), D(2025, 6, 4))]
    mart = turnover.turnover_mart(_fact(spark, [], terms))
    got = [(r["period_start"], r["terminations_12m"]) for r in
           mart.filter((F.col("region") == "EAST") & (F.col("termination_reason") == "Career"))
           .orderBy("period_start").collect()]
    assert got == [(D(2024, 1, 1), 2), (D(2025, 6, 1), 5)]


def test_all_sums_distinct_counts(spark):
    terms = [term_row("a", D(2025, 1, 1), D(2025, 1, 5), "Career"),
             term_row("a", D(2025, 1, 1), D(2025, 1, 5), "Pay")]
    cube = {(r["region"], r["termination_reason"]): r["terminations"] for r in
            turnover.terminations_cube(turnover.terminations_by_region_reason(
                _fact(spark, [], terms))).collect()}
    assert cube[("EAST", "Career")] == 1 and cube[("EAST", "All")] == 2


def test_state_fan_out_counts_differ(spark):
    hcs = [hc_row("a", D(2025, 1, 1), state="S1"), hc_row("a", D(2025, 1, 1), state="S2")]
    f = _fact(spark, hcs, [term_row("a", D(2025, 1, 1), D(2025, 1, 9))])
    assert f.filter("metric = 'Terminations'").count() == 2
    t = turnover.terminations_by_region_reason(f).collect()
    assert [r["terminations"] for r in t] == [1]


def test_region_resolution(spark):
    hcs = [hc_row("b", D(2025, 1, 1), region="south", leader="Alex Kim"),
           hc_row("c", D(2025, 1, 1), region="south")]
    terms = [term_row("a", D(2025, 1, 1), D(2025, 1, 9)),
             term_row("b", D(2025, 1, 1), D(2025, 1, 9), leader="Alex Kim"),
             term_row("c", D(2025, 1, 1), D(2025, 1, 9))]
    got = {r["employee_id"]: r["region"] for r in
           _fact(spark, hcs, terms).filter("metric = 'Terminations'").collect()}
    assert got == {"a": "EAST", "b": "WEST", "c": "SOUTH"}


def test_quarterly_attrition_whole_quarter(spark):
    hcs, terms = [], []
    for month, n in [(D(2024, 12, 1), 100), (D(2025, 1, 1), 98), (D(2025, 2, 1), 96),
                     (D(2025, 3, 1), 90)]:
        hcs += [hc_row(f"e{i}", month) for i in range(n)]
    for month, n in [(D(2025, 1, 1), 2), (D(2025, 2, 1), 2), (D(2025, 3, 1), 6)]:
        terms += [term_row(f"t{month.month}{i}", month, month) for i in range(n)]
    f = _fact(spark, hcs, terms)
    got = attrition.attrition_report(f).collect()
    assert [r["overall_attrition_monthly"] for r in got] == pytest.approx([2 / 99, 2 / 97, 6 / 93])
    assert [r["overall_attrition_quarterly"] for r in got] == pytest.approx([10 / 95] * 3)
    running = attrition.attrition_report(f, closing_frame="running").collect()
    assert [r["overall_attrition_quarterly"] for r in running] == pytest.approx(
        [10 / 99, 10 / 98, 10 / 95])


def test_training_status(spark):
    src = spark.createDataFrame(
        [("1", D(2025, 1, 1), e, "x", "y") for e in
         [None, D(2025, 12, 15), D(2025, 12, 14), D(2026, 1, 14)]], schemas.SOURCE_TRAININGS)
    got = [r["training_status"] for r in staging.stage_trainings(src, AS_OF).collect()]
    assert got == ["Active", "Active", "Inactive", "Inactive"]


def test_duplicate_period_check(spark):
    rep = spark.createDataFrame([(D(2025, 1, 1), D(2025, 1, 1))] * 2,
                                "quarter_start date, period_start date")
    assert [r["row_count"] for r in quality.check_duplicate_periods(rep).collect()] == [2]
    assert quality.check_duplicate_periods(rep, distinct_first=True).count() == 0


def test_paging_reads_each_page_once(spark):
    def page(n, k):
        res = ",".join('{"name": "c%d%d", "episode": ["e1"]}' % (n, i) for i in range(k))
        return '{"info": {"pages": 3}, "results": [%s]}' % res
    pages = spark.createDataFrame(
        [(i, 1, n, dt.datetime(2025, 1, 1, 0, i), page(n, k)) for i, (n, k) in
         enumerate([(1, 2), (2, 2), (3, 1), (4, 2)])], schemas.CHARACTER_PAGES)
    assert responses.character_episode_counts(pages).count() == 5


def test_categories_drop_null(spark):
    prof = spark.createDataFrame([("u1", "a"), ("u2", "a"), ("u3", None)],
                                 "url string, primary_type string")
    assert [tuple(r) for r in catalog.catalog_type_counts(prof).collect()] == [("a", 2)]


def test_empty_and_missing_records(spark):
    from peoplemart.operators import feeds
    f = spark.createDataFrame([(1, "f1", dt.datetime(2025, 1, 1), '{"data": [{}]}'),
                               (2, "f2", dt.datetime(2025, 1, 1), '{}'),
                               (3, "f3", dt.datetime(2025, 1, 1), '{"data": [')],
                              schemas.TERMINATION_FEEDS)
    out = feeds.ingest_termination_feeds(f, dt.datetime(2025, 1, 2)).collect()
    assert len(out) == 1 and all(out[0][c] is None for c in out[0].asDict() if c != "ingested_at")
    assert [r["feed_id"] for r in feeds.quarantined_feeds(f).collect()] == [3]


def test_native_name_in_document_order(spark):
    body = ('[{"name": {"official": "Z", "nativeName": {"z": {"official": "zo", "common": "zc"},'
            ' "a": {"official": "ao", "common": "ac"}}}, "population": 5},'
            ' {"name": {"official": "E", "nativeName": {}}}]')
    snaps = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)], schemas.COUNTRY_SNAPSHOTS)
    got = [(r["official"], r["native_official"], r["population"])
           for r in responses.country_names(snaps).orderBy("position").collect()]
    assert got == [("Z", "zo", 5), ("E", None, None)]


def test_zero_denominators_give_null(spark):
    hcs = [hc_row("a", D(2025, 1, 1), job="Data Engineer")]
    got = attrition.attrition_report(_fact(spark, hcs, [])).collect()
    assert got[0]["overall_attrition_monthly"] is None


def test_sample_is_reproducible(spark):
    df = spark.createDataFrame([(str(i % 50), "s") for i in range(2000)], "employee_id string, x string")
    a = sorted(tuple(r) for r in surveys.sample_rows(df, 0.1, 7).collect())
    b = sorted(tuple(r) for r in surveys.sample_rows(df.repartition(7), 0.1, 7).collect())
    assert a == b and 200 - 4 * (2000 * 0.09) ** 0.5 - 1 <= len(a) <= 200 + 4 * (2000 * 0.09) ** 0.5 + 1


def test_json_files_read_whole(spark, tmp_path):
    from peoplemart.operators import feeds
    from peoplemart.sources.payloads import read_json_documents
    # Made-up export files for the test: one spread over several lines, one empty object.
    (tmp_path / "a.json").write_text('{"data": [\n {"employee": {"employee_id": "7"}},\n {}\n]}\n')
    (tmp_path / "b.json").write_text('{}')
    (tmp_path / "no text é.json").write_text("")
    docs = read_json_documents(spark, str(tmp_path)).withColumn("feed_id", F.lit(1).cast("bigint")) \
        .withColumn("received_at", F.current_timestamp())
    recs = feeds.termination_feed_records(docs).collect()
    assert sorted((r["position"], r["employee_id"]) for r in recs) == [(1, "7"), (2, None)]
    assert [r["body_chars"] for r in feeds.quarantined_feeds(docs).collect()] == [0]


def test_number_text_is_kept(spark):
    from peoplemart.operators import feeds
    # Made-up export: numbers in text fields, and number-like text within strings and next to escapes.
    body = (r'{"data": [{"employee": {"employee_id": 1.50, "is_contractor": true, "job": {"name": "a \" 1.50 \\", '
            r'"code": -1e3}}, "org": {"exec_leader": "7", "l1_from_top_leader": 12345678901234567890.10}}]}')
    rows = spark.createDataFrame([(1, "f", None, body)], "feed_id long, file_name string, received_at timestamp, body string")
    got = feeds.termination_feed_records(rows).first()
    assert (got["employee_id"], got["is_contractor"], got["job_name"], got["job_name_code"], got["exec_leader"],
            got["l1_from_top_leader"]) == ("1.50", "true", 'a " 1.50 \\', "-1e3", "7", "12345678901234567890.10")


def test_leave_labels_match_brute_force(spark):
    from peoplemart.operators import risk
    months = [D(2025, m, 1) for m in range(1, 9)]
    examples = spark.createDataFrame([("a", m) for m in months] + [("b", m) for m in months[:3]],
                                     "employee_id string, period_start date")
    leaves = [("a", D(2025, 5, 1)), ("a", D(2025, 6, 1)), ("b", D(2025, 2, 1))]
    terms = spark.createDataFrame(leaves, "employee_id string, period_date_clean date")
    got = {(r["employee_id"], r["period_start"]): r["label"]
           for r in risk.leave_labels(examples, terms, 3).collect()}
    idx = {m: i for i, m in enumerate(months)}
    for (emp, m), label in got.items():
        want = any(e == emp and 0 < idx[lm] - idx[m] <= 3 for e, lm in leaves)
        assert label == (1.0 if want else 0.0)
    assert len(got) == 11


def test_sample_splits_hot_repeated_rows(spark):
    # A made-up row repeated 2,500 times, sampled with a small chunk so it is split.
    df = spark.createDataFrame([("hot", "s")] * 2500 + [("a", "s"), ("b", "s")],
                               "employee_id string, x string")
    whole = sorted(map(tuple, surveys.sample_rows(df, 0.1, 3).collect()))
    split = sorted(map(tuple, surveys.sample_rows(df, 0.1, 3, chunk=100).collect()))
    assert whole == split
    hot = sum(1 for r in split if r[0] == "hot")
    assert abs(hot - 250) <= 4 * (2500 * 0.09) ** 0.5 + 1
