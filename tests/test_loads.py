"""Full loads and streams into one raw table.  The exports are made up for the test."""

import datetime as dt
import json

import pytest

from peoplemart.plans.loads import load_termination_feeds
from peoplemart.sources.schemas import TERMINATION_FEEDS
from peoplemart.sources.sinks import ensure_raw_terminations
from peoplemart.streaming.feeds import read_feed_stream, start_feed_stream

TABLE, FILES = "raw.terminations_of_the_test", "raw.files_of_the_test"


def export(number, name, *people):
    body = json.dumps({"data": [{"employee": {"employee_id": p}} for p in people]}) if people else "{"
    return number, name, dt.datetime(2025, 1, number), body


def test_streams_append_to_what_a_full_load_left(spark, tmp_path):
    def people():
        spark.catalog.refreshTable(TABLE)
        return sorted(r["employee_id"] for r in spark.table(TABLE).collect())

    def land(*exports):
        spark.createDataFrame(exports, TERMINATION_FEEDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def run(stream):
        source = read_feed_stream(spark, f"{tmp_path}/landing")
        start_feed_stream(source, TABLE, FILES, f"{tmp_path}/{stream}").awaitTermination()

    with pytest.raises(ValueError, match="does not exist"):
        load_termination_feeds(spark.createDataFrame([export(1, "a", "1")], TERMINATION_FEEDS), TABLE)
    ensure_raw_terminations(spark, TABLE)
    full = spark.createDataFrame([export(1, "a", "1", "2")], TERMINATION_FEEDS)
    assert load_termination_feeds(full, TABLE) == 2 and load_termination_feeds(full, TABLE) == 2
    land(export(2, "b", "3"), export(3, "b", "again"), export(4, "broken"))
    run("first")
    assert people() == ["1", "2", "3"]
    land(export(5, "c", "4", "4"), export(6, "b", "again"))
    run("first")
    run("first")
    run("second")  # reads all files anew, but every name was loaded
    assert people() == ["1", "2", "3", "4", "4"]
    assert {r["file_name"]: r["quarantined"] for r in spark.table(FILES).collect()} == {"b": False, "broken": True, "c": False}
    assert load_termination_feeds(full, TABLE) == 2 and people() == ["1", "2"]
