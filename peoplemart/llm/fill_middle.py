"""Fill-in-middle examples: texts cut in three by one match of a counted pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.sources import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = "(?s:.)"
PLAIN_PERCENT = 10         # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that begin with the suffix
SEED = 1
_BLOCK = 1024              # units counted as one

#: The query's result in SQL for DuckDB.
FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h
  FROM documents
), numbers AS (
  SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS x, ('0x' || h[9:16])::BIGINT % (n + 1) AS y,
    CASE WHEN n = 0 OR contains(t, '<P>') OR contains(t, '<S>') OR contains(t, '<M>')
           OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
         WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
), cut AS (
  SELECT *, least(x, y) AS a, greatest(x, y) AS b FROM numbers
), parts AS (
  SELECT *, substr(t, 1, a) AS p, substr(t, a + 1, b - a) AS m, substr(t, b + 1) AS s FROM cut
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
         ELSE '<S>' || s || '<P>' || p || '<M>' || m END) AS output_sha256,
  sha256(t) AS restored_sha256
FROM parts
"""


def seeded_draws(id_column: str, seed: int = SEED, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that only the seed and a row's id decide; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def unit_count(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units follow each other in a text.

    Counting makes a string of every match, so long texts are counted in
    blocks of units first and only what is left over unit by unit.
    """
    block = f"(?:{unit}){{{_BLOCK}}}+"
    rest = F.regexp_extract(text, rf"\A(?:{block})*+((?s:.*))\z", 1)
    return (F.regexp_count(text, F.lit(block)) * _BLOCK + F.regexp_count(rest, F.lit(unit))).cast("long")


def fill_in_middle(docs: DataFrame, draws: Sequence[Column], text_column: str = "text", unit: str = CODE_POINT,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``docs`` with ``fim``: how each text was cut, and the text as a training example.

    The first two of the four ``draws`` place the cuts, the third leaves some
    texts plain, and the fourth picks the order of the parts: ``psm`` is
    prefix, suffix, middle, and ``spm`` is suffix, prefix, middle, each part behind
    its mark.  A pattern written for the row takes exactly the counted units
    of prefix and middle, without ever stepping back, so one match yields all
    three parts and their new order.

    ``fim`` has ``form``, ``units`` of the text, ``prefix_units`` and
    ``middle_units`` (null if plain) and ``output``.  ``unit`` is a pattern
    whose matches follow each other without gaps, a code point unless given.
    Null and empty texts and those that hold a mark stay plain; a null text
    counts as empty.  A column named ``fim`` is replaced.
    """
    text, (first, second, plain, order) = F.coalesce(F.col(text_column), F.lit("")), draws
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = (docs.drop("fim").withColumn("_fim_form", form).withColumn("_fim_units", unit_count(text, unit))
           .withColumn("_fim_start", F.least(first % (F.col("_fim_units") + 1), second % (F.col("_fim_units") + 1)))
           .withColumn("_fim_length", F.greatest(first % (F.col("_fim_units") + 1), second % (F.col("_fim_units") + 1))
                       - F.col("_fim_start")))
    pattern = F.concat(F.lit(rf"\A((?:{unit}){{"), "_fim_start", F.lit(rf"}}+)((?:{unit}){{"), "_fim_length",
                       F.lit(r"}+)((?s:.*))\z"))
    arranged = F.when(F.col("_fim_form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    is_cut = F.col("_fim_form") != "plain"
    return cut.withColumn("fim", F.struct(
        F.col("_fim_form").alias("form"), F.col("_fim_units").alias("units"),
        F.when(is_cut, F.col("_fim_start")).alias("prefix_units"),
        F.when(is_cut, F.col("_fim_length")).alias("middle_units"),
        F.when(is_cut, F.regexp_replace(text, pattern, arranged)).otherwise(text).alias("output"))).drop(
            "_fim_form", "_fim_units", "_fim_start", "_fim_length")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with checksums of the example and of the text rebuilt from it."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    cut = fill_in_middle(docs, seeded_draws("doc_id")).select("doc_id", "fim.*")
    return cut.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                      F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
