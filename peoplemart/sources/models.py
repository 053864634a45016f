"""Stored models: catalog names that always read the newest complete build.

Every build is a managed table of its own, written first.  The model's name
is a view that is then replaced in one step, so ``spark.table("production.employee_monthly")``
reads a whole build, old or new, readers keep theirs while others build, and
a build that stops partway changes nothing.  Older builds stay until they are
dropped: ``for build in old_builds(spark, "production", "employee_monthly"):
spark.sql(f"DROP TABLE {build}")``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_BUILD = "build"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_build(spark: SparkSession, layer: str, name: str, build: str, notes: Mapping[str, str]) -> None:
    """Let the model's name read this build, and keep ``notes`` (short texts by key) with it."""
    properties = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in {**notes, _BUILD: build}.items())
    view = f"CREATE OR REPLACE VIEW `{layer}`.`{name}` TBLPROPERTIES ({properties}) AS SELECT * FROM {build}"
    try:
        spark.sql(view)
    except AnalysisException as clash:
        if clash.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        spark.sql(view)  # somebody else published the first build meanwhile


def write_build(df: DataFrame, layer: str, name: str) -> str:
    """Write ``df`` as a build of a model, which its name does not read yet, and return the build's table."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    build = f"{layer}.{name}_build_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    df.write.saveAsTable(build)
    return build


def store_model(df: DataFrame, layer: str, name: str, notes: Mapping[str, str] | None = None) -> DataFrame:
    """Store ``df`` as the newest build of a model and return that build's rows."""
    build = write_build(df, layer, name)
    publish_build(df.sparkSession, layer, name, build, notes or {})
    return df.sparkSession.table(build)


def model_notes(spark: SparkSession, layer: str, name: str) -> dict[str, str] | None:
    """The notes of the newest build and, as ``build``, its table; None before the first."""
    if not spark.catalog.databaseExists(layer) or not spark.catalog.tableExists(f"{layer}.{name}"):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES `{layer}`.`{name}`").collect())


def old_builds(spark: SparkSession, layer: str, name: str) -> list[str]:
    """Tables of builds that the model's name no longer reads, oldest first."""
    newest = (model_notes(spark, layer, name) or {}).get(_BUILD)
    tables = spark.sql(f"SHOW TABLES IN `{layer}` LIKE '{name}_build_*'").collect()
    return sorted({f"{layer}.{t['tableName']}" for t in tables} - {newest})
