"""Streams share the files that have arrived over one micro-batch.  The people are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from peoplemart.sources.schemas import SOURCE_HEADCOUNT
from peoplemart.sources.sinks import LOAD_BATCH, PRODUCTION_LAYER, ensure_table, replace_rows
from peoplemart.streaming.headcount import (OUTPUT, SEEN, TOTALS, count_batch, read_headcount_stream, seen_table,
                                            start_headcount_stream, totals_table)

TABLE = "production.streamed_headcount_of_the_test"


def test_many_files_are_one_batch_and_repeats_count_once(spark, tmp_path):
    def land(files, *people):
        rows = [{"employee_id": e, "region": r, "period_date": dt.date(2025, m, 1)} for e, r, m in people]
        columns = [F.col(f.name) if f.name in rows[0] else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_HEADCOUNT.fields]
        (spark.createDataFrame(rows, "employee_id string, region string, period_date date").select(*columns)
         .repartition(files).write.mode("append").parquet(f"{tmp_path}/landing"))

    def run(stream="first"):
        source = read_headcount_stream(spark, f"{tmp_path}/landing")
        query = start_headcount_stream(source, dt.date(2025, 12, 15), TABLE, f"{tmp_path}/{stream}")
        query.awaitTermination()
        for name in (TABLE, seen_table(TABLE)):
            spark.catalog.refreshTable(name)
        return {(r["period_start"].month, r["region"]): r["ending_headcount"] for r in spark.table(TABLE).collect()}

    land(5, ("a", "r", 1), ("b", "r", 1), ("b", "r", 1), ("c", None, 1), (None, "s", 1), ("a", "r", 2))
    first = {(1, "R"): 2, (1, None): 1, (1, "S"): 0, (2, "R"): 1}
    assert run() == first and run() == first
    assert spark.table(seen_table(TABLE)).select(LOAD_BATCH).distinct().count() == 1
    land(2, ("b", "r", 1), ("d", "r", 1), ("c", None, 1), (None, "s", 1))
    assert run() == first | {(1, "R"): 3}
    assert run("second") == first | {(1, "R"): 3}


def test_a_batch_adds_to_the_counts_of_the_batch_before(spark):
    table = f"{PRODUCTION_LAYER}.added_headcount_of_the_test"
    for name, schema, parts in ((table, OUTPUT, []), (seen_table(table), SEEN, [LOAD_BATCH]), (totals_table(table), TOTALS, [LOAD_BATCH])):
        ensure_table(spark, *name.split(".", 1), schema, parts)

    def add(number, *people):
        columns = {"employee_id": 0, "region": 1, "period_date": 2}
        rows = [tuple(p[columns[c]] if c in columns else None for c in SOURCE_HEADCOUNT.fieldNames()) for p in people]
        count_batch(spark.createDataFrame(rows, SOURCE_HEADCOUNT), dt.date(2025, 12, 15), "s", number, table)
        return {(r["period_start"], r["region"]): r["ending_headcount"] for r in spark.table(table).collect()}

    january, february, future = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2026, 2, 1)
    assert add(0, ("z", "r", future)) == {}
    assert add(1, ("a", "r", january), ("a", "r", january), (None, "s", january)) == {(january, "R"): 1, (january, "S"): 0}
    second = {(january, "R"): 2, (january, "S"): 0, (february, None): 1}
    for _ in range(2):  # a batch that stopped runs again
        assert add(2, ("a", "r", january), ("b", "r", january), (None, "s", january), ("a", None, february)) == second
    assert add(3, ("b", "r", january), ("z", "r", future)) == second
    kept = {r[0]: r[1] for r in spark.table(totals_table(table)).groupBy(LOAD_BATCH).agg(F.sum("ending_headcount")).collect()}
    assert kept == {"s-1": 1, "s-2": 3, "s-3": 3}
    # Without counts of the batch before, as in tables of an older release, all employees seen are counted.
    replace_rows(spark.table(totals_table(table)).limit(0), totals_table(table))
    assert add(4, ("c", "r", january)) == second | {(january, "R"): 3}
