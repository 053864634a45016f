"""People whose retention period is over leave all tables and exports.  People and dates are made up."""

import datetime as dt
import re

from peoplemart.operators import retention
from peoplemart.plans import hr_jobs
from peoplemart.sources.tables import read_source

D = dt.date
AS_OF = D(2025, 6, 15)


def test_records_are_cut_out_of_a_body_as_written():
    body = ' {"a" : [1.50, {"data": [9]}],\n "data": [ {"x": "],\\""} , {} ,\n{"x": 2.0}],"z":null}'
    assert retention.without_records(body, [2]) == body.replace(" , {}", "")
    assert retention.without_records(body, [1]) == body.replace('{"x": "],\\""} , ', "")
    assert retention.without_records(body, [3, 1]) == ' {"a" : [1.50, {"data": [9]}],\n "data": [ {}],"z":null}'
    assert retention.without_records(body, [1, 2, 3]) == ' {"a" : [1.50, {"data": [9]}],\n "data": [ ],"z":null}'


def test_only_people_gone_for_long_are_removed(spark):
    def table(rows, columns):
        return spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], f"employee_id string, {columns}, n int")
    old, late, damaged = D(2023, 6, 14), D(2023, 6, 15), D(25, 1, 1)
    tables = {
        "source_headcount": table([("gone", old), (" gone", None), ("stays", old), ("back", late), (None, old), (" ", old)], "period_date date"),
        "source_hires": table([("gone", old, None), ("rehired", old, damaged)], "period_date date, hire_date date"),
        "source_terminations": table([("gone\t", None, old), ("back", old, old), ("rehired", old, old), ("Gone", old, None), (None, old, old),
                                      (" ", old, old)], "period_date date, termination_date date"),
        "source_trainings": table([("gone", "t"), ("back", "t")], "training_name string"),
        "source_surveys": table([("gone", "s"), ("gone", "s"), ("Gone", "s")], "survey_name string"),
        "termination_feeds": spark.createDataFrame([
            (1, '{"data": [{"employee": {"employee_id": "gone "}}, {"employee": {"employee_id": "back"}, "n": 1.50}], "k": 1}'),
            (1, '{"data": [{"employee": {"employee_id": "gone"}}]}'), (2, '{"data": [{}, {"employee": null}]}'),
            (3, '{"data": [{"employee": {"employee_id": "gone"'), (4, '{"k": 2}')], "feed_id long, body string")}
    left = retention.without_expired(tables, AS_OF)
    numbers = {name: sorted(r["n"] for r in df.collect()) for name, df in left.items() if name != "termination_feeds"}
    assert numbers == {"source_headcount": [2, 3, 4, 5], "source_hires": [1], "source_terminations": [1, 2, 3, 4, 5],
                       "source_trainings": [1], "source_surveys": [2]}
    assert sorted(map(tuple, left["termination_feeds"].collect())) == [
        (1, '{"data": [] }'.replace(" }", "}")), (1, '{"data": [{"employee": {"employee_id": "back"}, "n": 1.50}], "k": 1}'),
        (2, '{"data": [{}, {"employee": null}]}'), (3, '{"data": [{"employee": {"employee_id": "gone"'), (4, '{"k": 2}')]
    again = retention.without_expired(left, AS_OF)
    assert {name: sorted(map(repr, df.collect())) for name, df in again.items()} == {
        name: sorted(map(repr, df.collect())) for name, df in left.items()}


def test_rows_of_other_people_are_not_shuffled(spark, capsys):
    expired = spark.range(0, 50000, 10).selectExpr("concat('p', id) AS person")
    table = spark.range(50000).selectExpr("id", "concat(' p', id) AS employee_id").unionByName(
        spark.createDataFrame([(-1, None), (-2, " ")], "id long, employee_id string"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with too many expired people for a broadcast
    try:
        left = retention.without_people(table, expired)
        assert {r["id"] for r in left.collect()} == {-1, -2} | {i for i in range(50000) if i % 10}
        left.explain("formatted")
        shuffled = re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out)
        assert shuffled and max(map(float, shuffled)) < 10000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_all_tables_are_stored_and_counted(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r["table_name"]: r for r in hr_jobs.purge_expired_leavers(spark, folder, AS_OF, 6).collect()}
    assert len(counts) == 6 and all(r["rows_removed"] > 0 for r in counts.values())
    for name, row in counts.items():
        stored, raw = spark.table(f"retained.{name}"), read_source(spark, folder, name)
        assert stored.columns == raw.columns
        if name != "termination_feeds":
            assert (raw.count(), stored.count()) == (row["rows_before"], row["rows_after"])
    assert spark.table("retained.termination_feeds").count() == read_source(spark, folder, "termination_feeds").count()
    assert set(spark.table("retained.unreadable_exports").columns) >= {"feed_id", "file_name"}
