"""Readers of the corpus tables: documents, pages, conversations and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peoplemart.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
