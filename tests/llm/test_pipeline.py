"""The stages from documents to packed sequences, on rows made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of to in that with from this have", "de": "der und die nicht mit auf eine ist das von"}


def text(lang, seed, n=80):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def rows():
    docs = [(i, text(lang, i), lang, f"src{i % 12}", None) for i in range(120) for lang in [("en", "de")[i % 2]]]
    # Repeats of whole rows, of ids and of texts, nulls in every column, and a made-up credential.
    key = "".join(random.Random(1).choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))
    return docs + [docs[0], docs[0], (1, text("en", "other"), "en", None, None), (500, docs[4][1] + " also", None, "src1", 3),
                   (501, f"{text('en', 'key')} id={key} {text('en', 'end')}", "en", "src1", 0), (502, None, "en", "src1", 0),
                   (503, "", None, None, None), (504, "12 34 ?!", "de", "src2", 0), (None, text("de", "no id"), "de", "src2", 0)]


def apply(spark, name, rows):
    stage = dict(pipeline.STAGES)[name]
    out = stage(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert name == "pack" or out.columns == list(pipeline.DOCUMENT_COLUMNS)
    return out.collect()


def test_languages_reject_texts_without_any(spark, rows):
    kept = apply(spark, "language", rows)
    assert len(kept) == len(rows) - 3 and not {502, 503, 504} & {r["doc_id"] for r in kept}
    assert {r["doc_id"]: r["lang"] for r in kept}[500] == "en"


def test_one_near_copy_stays_and_no_text_is_lost(spark, rows):
    kept = [(r["doc_id"], r["text"]) for r in apply(spark, "near copies", rows)]
    want = {(r[0], r[1]) for r in rows} - {(500, rows[4][1] + " also")}
    assert len(kept) == len(want) and set(kept) == want


def test_secrets_are_replaced_and_all_documents_stay(spark, rows):
    kept = apply(spark, "secrets", rows)
    texts = {r["doc_id"]: r["text"] for r in kept}
    assert len(kept) == len(rows) and texts[501] == f"{text('en', 'key')} id=[random] {text('en', 'end')}" and texts[502] is None
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept)


def test_mixing_repeats_only_what_it_was_given(spark, rows):
    mixed = apply(spark, "mix", rows)
    assert {(r["doc_id"], r["text"]) for r in mixed} <= {r[:2] for r in rows} and len(mixed) > 50


def test_packing_keeps_every_id_once(spark, rows):
    pieces = apply(spark, "pack", rows)
    assert sum(r["length"] for r in pieces) == sum(r["doc_tokens"] for r in pieces if r["start"] == 0)
    assert sum(r["start"] == 0 for r in pieces) == len(rows)


def test_no_documents(spark):
    for name, _ in pipeline.STAGES:
        assert apply(spark, name, []) == []


def test_a_stopped_run_goes_on_behind_its_last_stage(spark, rows, tmp_path, monkeypatch):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    calls, stages = [], list(pipeline.STAGES)

    def stopping(*args):
        raise RuntimeError("stopped for the test")

    def counted(name, stage):
        return name, lambda *args: calls.append(name) or stage(*args)

    monkeypatch.setattr(pipeline, "STAGES", [counted(*s) for s in stages[:2]] + [("secrets", stopping)])
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(pipeline, "STAGES", [counted(*s) for s in stages])
    packed = pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").toPandas()
    assert calls == [name for name, _ in stages]
    ends = (packed["offset"] + packed["length"]).groupby(packed["sequence_id"]).max().to_numpy()
    assert len(ends) and (np.isin(ends, 2 ** np.arange(12))).all() and len(os.listdir(f"{tmp_path}/run")) == 5
