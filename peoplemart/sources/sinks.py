"""Raw tables in the catalog, written as Parquet by the loaders.

Each is an external table placed where the warehouse would put a managed
one, so a new session can attach to the data of an earlier run instead of
failing on an existing folder.  Columns are matched by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peoplemart.session import warehouse_root
from peoplemart.sources.schemas import SOURCE_TERMINATIONS

PRODUCTION_LAYER = "production"
SHAREABLE_LAYER = "shareable"
RAW_LAYER = "raw"
RETAINED_LAYER = "retained"  # raw tables without people whose retention period is over
LOAD_BATCH = "load_batch"  # which load wrote a raw termination; each is a partition


def qualified(layer: str, name: str) -> str:
    return f"{layer}.{name}"


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    return f"{warehouse_root(spark)}/{layer}.db/{name}"


def partition_columns(spark: SparkSession, full_name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(full_name) if c.isPartition]


def replace_rows(df: DataFrame, full_name: str, mode: str = "static") -> None:
    """Overwrite a stored table's rows: every partition ("static") or only the
    partitions the rows fall in ("dynamic").

    The rows are written to the table's own location with the mode as a
    write option, which applies to this write alone, and the table is then
    refreshed; columns are matched by name.
    """
    spark = df.sparkSession
    cols = table_columns(spark, full_name)
    layer, name = full_name.split(".", 1)
    parts = partition_columns(spark, full_name)
    writer = (df.select(*cols).write.mode("overwrite")
              .option("partitionOverwriteMode", mode))
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_location(spark, layer, name))
    spark.catalog.refreshTable(full_name)


def _ddl(schema: T.StructType, partition_by: list[str]) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    return f"({cols}) USING parquet{part}"


def ensure_table(spark: SparkSession, layer: str, name: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> str:
    """Create the layer database and the table if they do not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    full = qualified(layer, name)
    if not spark.catalog.tableExists(full):
        # Partitions are discovered from the files rather than tracked in the
        # catalog: a full overwrite then clears every partition, the NULL one
        # included, and a new session sees an earlier run's partitions.
        key = "spark.sql.hive.manageFilesourcePartitions"
        before = spark.conf.get(key, "true")
        spark.conf.set(key, "false")
        try:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} {_ddl(schema, partition_by or [])} "
                      f"LOCATION '{table_location(spark, layer, name)}'")
        finally:
            spark.conf.set(key, before)
    return full


def ensure_raw_terminations(spark: SparkSession, full_name: str = f"{RAW_LAYER}.source_terminations") -> str:
    """Create the raw terminations table, which full loads replace and streams append to, if there is none."""
    schema = T.StructType([*SOURCE_TERMINATIONS.fields, T.StructField(LOAD_BATCH, T.StringType())])
    return ensure_table(spark, *full_name.split(".", 1), schema, [LOAD_BATCH])


def table_columns(spark: SparkSession, full_name: str) -> list[str]:
    return spark.table(full_name).columns


def overwrite_existing_table(df: DataFrame, full_name: str, allow_empty: bool = False) -> int:
    """Replace the rows of an existing table and return the number loaded.

    The table is never created here.  Columns are matched by name, then
    written in the table's order.  An empty batch is refused unless allowed.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(full_name):
        raise ValueError(f"table {full_name} does not exist; it is never created by a load")
    cols = table_columns(spark, full_name)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks columns of {full_name}: {missing}")
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    seen = Observation("loaded_rows")
    batch = df.select(*cols).observe(seen, F.count(F.lit(1)).alias("rows"))
    if not allow_empty and df.isEmpty():
        raise ValueError(f"refusing to replace {full_name} with an empty batch")
    replace_rows(batch, full_name)
    return int(seen.get["rows"])
