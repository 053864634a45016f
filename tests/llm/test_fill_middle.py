"""Fill-in-middle examples: compared with SQL, and read back."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import diff, duck_connection
from peoplemart.llm import fill_middle


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_documents_match_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = fill_middle.fill_in_middle_documents(spark, folder).collect()
    assert diff(rows, duck_connection(folder).execute(fill_middle.FILL_IN_MIDDLE_SQL).fetchall()) == ""
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_every_cut_of_odd_texts_is_read_back(spark):
    texts = [None, "", "a", "\n", "a\r\n b\n", "🙂é漢" * 3, "$1 \\ {2}+", "<P", "P> <", "has <S> mark", "x\n" * 3000]
    rows = [(i, t, a, b, "x") for i, t in enumerate(texts) for a in (0, 1, 5) for b in (0, 3, 2 ** 32 - 1)]
    docs = spark.createDataFrame(rows + [(None, "null id", 1, 2, "x")], "doc_id long, text string, a long, b long, fim string")
    for order in (0, 99):
        cut = fill_middle.fill_in_middle(docs, [F.col("a"), F.col("b"), F.lit(0), F.lit(order)])
        back = cut.withColumn("back", fill_middle.restored(F.col("fim.output"), F.col("fim.form"))).collect()
        for r in back:
            text, fim = r["text"] or "", r["fim"]
            assert r["back"] == text and fim["units"] == len(text)
            if not text or "<S>" in text:
                assert fim["form"] == "plain" and fim["prefix_units"] is None and fim["output"] == text
                continue
            a, b = sorted((r["a"] % (len(text) + 1), r["b"] % (len(text) + 1)))
            parts = {"P": text[:a], "M": text[a:b], "S": text[b:]}
            assert fim["output"] == "".join(f"<{k}>{parts[k]}" for k in ("PSM" if order else "SPM"))
    assert fill_middle.fill_in_middle(docs.limit(0), fill_middle.seeded_draws("doc_id")).count() == 0


def test_a_very_long_text(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(
        F.concat(F.lit("ab 🙂"), F.chr(F.col("id") + 10)), 3_000_000).alias("text"))
    cut = fill_middle.fill_in_middle(docs, [F.lit(7_000_001), F.lit(1_000_003), F.lit(0), F.lit(99)])
    row = cut.select("fim.units", "fim.middle_units", F.length("fim.output"), (fill_middle.restored(
        F.col("fim.output"), F.col("fim.form")) == F.col("text"))).first()
    assert tuple(row) == (15_000_000, 5_999_998, 15_000_009, True)


def test_words_as_units(spark):
    docs = spark.createDataFrame([("one two  three four",)], "text string")
    cut = fill_middle.fill_in_middle(docs, [F.lit(1), F.lit(3), F.lit(0), F.lit(99)], unit=r"\s*+\S++")
    assert cut.first()["fim"]["output"] == "<P>one<S> four<M> two  three"
