"""Exact copies: the code of fingerprints, and groups compared with SQL and with plain Python."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from oracle import diff, duck_connection
from peoplemart.llm import exact_copies as copies


@pytest.mark.parametrize("gaps", [[], [0], [0, 0, 0], [1, 5, 0, 1 << 40], list(range(3000))])
def test_codes_are_read_back(gaps):
    shift, code = copies.golomb_encode(np.array(gaps, np.int64))
    assert copies.golomb_decode(shift, len(gaps), code).tolist() == gaps


def test_codes_are_short():
    gaps = np.random.default_rng(1).geometric(1 / 5000, 10_000)
    assert len(copies.golomb_encode(gaps)[1]) * 8 < 14 * len(gaps)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_documents_match_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = copies.exact_copies_of_documents(spark, folder).collect()
    assert diff(rows, duck_connection(folder).execute(copies.EXACT_COPIES_SQL).fetchall()) == ""


def test_groups_match_plain_python(spark):
    texts = [f"text {i % 700}" for i in range(9000)] + ["same"] * 5000 + ["", None, "Same", "same ", "é", "é"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    rows += [(3, "same", "x", "y"), (13_999, "same", "x", "y"), (13_999, "same", "x", "y"), (None, "same", "x", "y"),
             (None, "no id", "x", "y"), (None, "no id", "x", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept string").repartition(7)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    got = defaultdict(list)
    for r in copies.exact_copies(df).collect():
        got[r["text_sha256"]].append(r)
    assert {k: sorted(map(str, v)) for k, v in groups.items()} == {
        k: sorted(str(r["doc_id"]) for r in v) for k, v in got.items()}
    for key, members in got.items():
        last = max((i for i in groups[key] if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in members} == {(last, len(members))}
        assert [r["doc_id"] for r in members if r["kept"]] == [last]
    assert copies.exact_copies(df.limit(0)).count() == 0


def test_few_texts_without_a_copy_are_suspects(spark):
    digests = [(i, hashlib.sha256(str(i).encode()).digest()) for i in range(20_000)]
    rows = spark.createDataFrame(digests, "id long, digest binary")
    marked = copies.suspects_marked(rows).toPandas()
    assert len(marked) == 20_000 and marked.row.is_unique and marked.suspect.mean() < 0.01
