"""Staged inputs of one run: the raw tables of a source folder, cleaned for a run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.operators import staging
from peoplemart.operators.fact import countable_rows, employee_monthly
from peoplemart.session import as_date
from peoplemart.sources.tables import read_source, table_path


class RunInputs:
    """Lazy readers of the raw and staged tables for one source folder and run date."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_date(as_of)

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def fact_sources(self) -> str:
        """What the fact is built from: the run date, and names, sizes and times of the source files.

        Only the folders are listed; no file is opened.
        """
        paths = [table_path(self.source_dir, name) for name in ("source_headcount", "source_hires", "source_terminations")]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        count, total = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
        return f"{self.as_of} {count} {total}"

    def headcount(self) -> DataFrame:
        return staging.stage_headcount(self.raw("source_headcount"), self.as_of)

    def hires(self) -> DataFrame:
        return staging.stage_hires(self.raw("source_hires"), self.as_of)

    def terminations(self) -> DataFrame:
        return staging.stage_terminations(self.raw("source_terminations"))

    def loaded_terminations(self) -> DataFrame:
        """Cleaned terminations, repeats included, with the (UTC) day they were loaded on."""
        day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
        return staging.clean_terminations(self.raw("source_terminations"), day.alias("loaded_on"))

    def trainings(self) -> DataFrame:
        return staging.stage_trainings(self.raw("source_trainings"), self.as_of)

    def surveys(self) -> DataFrame:
        return staging.stage_surveys(self.raw("source_surveys"))

    def fact(self) -> DataFrame:
        """The monthly employee fact, built lazily (not stored)."""
        return employee_monthly(self.headcount(), self.hires(), self.terminations())

    def countable(self) -> DataFrame:
        """The fact's rows for reports that only count employees and termination rows."""
        return countable_rows(self.headcount(), self.hires(), self.terminations())
