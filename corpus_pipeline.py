"""From raw documents to packed training sequences, in stages that can be stored and resumed.

Every stage is a function of (spark, docs, folder) and works on what the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.language import UNDETERMINED, identify_languages, learn_filters
from peoplemart.llm.mixing import mixed
from peoplemart.llm.near_text import without_near_copies
from peoplemart.llm.packing import pack_documents
from peoplemart.llm.secrets import find_secrets
from peoplemart.llm.sources import DOCUMENT_COLUMNS, read_corpus
from peoplemart.session import checkpoint_root

LEAST_LANGUAGE_SHARE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; the others get the language found, if they had none."""
    found = identify_languages(docs, learn_filters(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return (found.filter(known).withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(*DOCUMENT_COLUMNS))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return without_near_copies(docs).select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by their kind; every document stays."""
    return (find_secrets(docs, redact=True)
            .withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domains, languages and sources get their weights."""
    return mixed(docs).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def _finished(spark: SparkSession, stage: str) -> str | None:
    """The folder of a stage that an earlier run wrote to the end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{stage}-*/_SUCCESS")
    found = mark.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(mark)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns as Parquet.

    The stored stages lie in ``folder``, or in a new one under the checkpoint
    folder.  Given the folder of a run that stopped, a run goes on behind
    the last stage finished there.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = _finished(spark, f"{folder}/{number}")
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4()}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
