"""Parsing of saved JSON responses held as text in a ``body`` column.

Every document is validated with a strict parser before it is decoded, and
decoded with an explicit schema, so a missing key or an explicit JSON null
becomes a NULL field rather than an error.  Array elements keep their
1-based position in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplemart.functions.json import is_json_array, is_json_object, quote_numbers


def parse_object_bodies(df: DataFrame, schema: T.StructType, body: str = "body",
                        out: str = "doc", number_text: bool = False) -> DataFrame:
    """Rows whose body is one valid JSON object, with the decoded struct in ``out``.

    With ``number_text`` numbers read into text fields keep the characters they were written with.
    """
    text = quote_numbers(body) if number_text else F.col(body)
    return df.filter(is_json_object(body)).withColumn(out, F.from_json(text, schema))


def parse_array_bodies(df: DataFrame, schema: T.ArrayType, body: str = "body",
                       out: str = "doc") -> DataFrame:
    """Rows whose body is one valid JSON array, with the decoded array in ``out``."""
    return df.filter(is_json_array(body)).withColumn(out, F.from_json(F.col(body), schema))


def explode_positions(df: DataFrame, array: Column | str, out: str = "element",
                      position: str = "position") -> DataFrame:
    """One row per array element with its 1-based position; empty or NULL arrays give none."""
    arr = F.col(array) if isinstance(array, str) else array
    keep = [c for c in df.columns]
    exploded = df.select(*keep, F.posexplode(arr).alias("_pos", out))
    return exploded.withColumn(position, (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def read_json_documents(spark, path: str, id_column: str = "file_name") -> DataFrame:
    """Saved JSON files as one (file name, body) row per file.

    Each file is read whole, so a document spread over many lines stays one
    body and an empty file is an empty body; the work spreads over files, and
    the rows feed the same parsers as a table of saved bodies.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    bodies = files.select(F.col("_metadata.file_path").alias(id_column), F.decode("content", "UTF-8").alias("body"))
    # Spark's scans leave out empty files, so those come from the list of files.
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], f"{id_column} string")
    # The two write the slashes after the scheme differently.
    place = F.regexp_replace(id_column, "^([^:/]+):/+", "$1:/").alias("_place")
    empty = (listed.select(id_column, place).join(bodies.select(place), "_place", "left_anti")
             .select(id_column, F.lit("").alias("body")))
    return bodies.unionByName(empty)
