"""Removing people who left long ago from the raw tables and saved exports."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Collection, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplemart.functions.dates import repair_century
from peoplemart.functions.text import WHITE_SPACE
from peoplemart.operators.quality import union_all
from peoplemart.session import settle
from peoplemart.sources.payloads import explode_positions, parse_object_bodies
from peoplemart.sources.schemas import struct

RETENTION_MONTHS = 24
KNOWN_DATES = {"source_headcount": ["period_date"], "source_hires": ["period_date", "hire_date"],
               "source_terminations": ["period_date", "termination_date"]}
EXPORTS = "termination_feeds"
MARKS_PER_PERSON = 32  # places in the bitmap for each expired person; one in so many other people is searched for too
_BITMAP = 32768  # places in each of Spark's bitmaps
_EXPORTED_PEOPLE = struct(("data", T.ArrayType(struct(("employee", struct(("employee_id", T.StringType())))))))
_GAP, _TOKEN = re.compile(r"[ \t\r\n]*"), json.JSONDecoder(parse_int=str, parse_float=str)


def person(employee_id: Column | str) -> Column:
    """The id without white space around it; null if nothing is left."""
    return F.nullif(F.trim(employee_id, F.lit(WHITE_SPACE)), F.lit(""))


def expired_people(tables: Mapping[str, DataFrame], as_of: dt.date, months: int = RETENTION_MONTHS) -> DataFrame:
    """People with a termination date whose known dates all lie before the retention period."""
    def dates(name: str) -> DataFrame:
        ends = F.col("termination_date").isNotNull() if name == "source_terminations" else F.lit(False)
        return tables[name].select(person("employee_id").alias("person"), ends.alias("ended"),
                                   F.greatest(*[repair_century(c) for c in KNOWN_DATES[name]], F.lit(None)).alias("known"))

    return (union_all([dates(name) for name in KNOWN_DATES]).filter("person is not null").groupBy("person")
            .agg(F.max("ended").alias("ended"), F.max("known").alias("known"))
            .filter(F.col("ended") & (F.col("known") < F.add_months(F.lit(as_of), -months))).select("person"))


def without_people(df: DataFrame, expired: DataFrame) -> DataFrame:
    """The rows of all but the ``expired`` people.

    Each expired id marks a place in a bitmap that every task gets.  Rows whose
    id falls on an empty place stay where they are, and only the others, few
    besides those to be removed, are shuffled to be compared with the ids.
    """
    places = _BITMAP * (1 + MARKS_PER_PERSON * expired.count() // _BITMAP)

    def place(who: Column | str) -> Column:
        return F.pmod(F.xxhash64(who), F.lit(places)) + 1

    marks = (expired.groupBy(F.bitmap_bucket_number(place("person")).alias("_bitmap"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("person"))).alias("_marks")))
    who = person("employee_id")
    bit = F.bitmap_bit_position(place(who))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = who.isNotNull() & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = (df.join(F.broadcast(marks), F.bitmap_bucket_number(place(who)) == F.col("_bitmap"), "left")
            .select(*df.columns, marked.alias("_marked")))
    searched = rows.filter("_marked").join(expired, who == F.col("person"), "left_anti")
    return rows.filter("not _marked").unionByName(searched).drop("_marked")


def _members(text: str, at: int, keyed: bool):
    """(key, start, end) of the values of an object or array that opens at ``at``."""
    at = _GAP.match(text, at + 1).end()
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = _TOKEN.raw_decode(text, at)
            at = _GAP.match(text, _GAP.match(text, at).end() + 1).end()
        end = _TOKEN.raw_decode(text, at)[1]
        yield key, at, end
        at = _GAP.match(text, end).end()
        if text[at] == ",":
            at = _GAP.match(text, at + 1).end()


def without_records(body: str, positions: Collection[int]) -> str:
    """A JSON object's text without these records of its ``data`` (from 1); all else stays as written."""
    data = [start for key, start, _ in _members(body, _GAP.match(body).end(), True) if key == "data"][-1]
    records = [(start, end) for _, start, end in _members(body, data, False)]
    gone, kept = set(positions), ""
    for place, (start, end) in enumerate(records, 1):
        if place not in gone:  # with the comma before it, unless it comes first
            kept += body[records[place - 2][1] if kept else start:end]
    return body[:records[0][0]] + kept + body[records[-1][1]:]


@F.pandas_udf(T.StringType())
def _without_records(bodies: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else without_records(b, p) for b, p in zip(bodies, positions)], dtype=object)


def _exported(exports: DataFrame) -> DataFrame:
    return parse_object_bodies(exports, _EXPORTED_PEOPLE, number_text=True)


def count_records(name: str, df: DataFrame) -> DataFrame:
    """How many rows a table has, or for exports how many records its readable bodies hold."""
    if name != EXPORTS:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return _exported(df).agg(F.coalesce(F.sum(F.array_size("doc.data")), F.lit(0)).cast("bigint").alias("rows"))


def without_expired(tables: Mapping[str, DataFrame], as_of: dt.date, months: int = RETENTION_MONTHS) -> dict[str, DataFrame]:
    """The raw tables and saved exports without any row or record of expired people.

    Ids are compared without white space around them.  Rows without an id
    stay, and so do all other records, keys and characters of an export's
    body.  An unreadable body cannot be searched and stays whole.  Doing it
    again with the same date removes nothing more.
    """
    expired = settle(expired_people(tables, as_of, months))

    exports = tables[EXPORTS].withColumn("_text", F.sha2("body", 256))
    found = (explode_positions(_exported(exports).select("_text", "doc.data"), "data", "record")
             .select("_text", "position", person("record.employee.employee_id").alias("person"))
             .join(expired, "person", "left_semi").groupBy("_text").agg(F.collect_set("position").alias("_gone")))
    cut = (exports.join(found, "_text", "left")
           .withColumn("body", F.coalesce(_without_records(F.when(F.col("_gone").isNotNull(), F.col("body")), "_gone"), "body"))
           .select(tables[EXPORTS].columns))
    return {name: cut if name == EXPORTS else without_people(df, expired) for name, df in tables.items()}
