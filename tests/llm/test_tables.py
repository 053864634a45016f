"""Chat text, archive audits, shards, mixing and vectors, on small rows made up for the tests."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from peoplemart.llm import chat, mixing, near_vectors, sharding, vector_search, warc
from peoplemart.llm.components import connected_components

TURNS = "conv_id long, turn long, role string, text string, blocks string"


def test_chat_is_read_back(spark):
    marks = ["<|/>", "<|+>", "<|@user|>", "␛", "␛l|", "\\### Assistant: </turn> ok", "<", "|>", ""]
    rows = [(1, i, "assistant" if i % 3 else "us|>er", t, "x") for i, t in enumerate(marks)]
    rows += [(2, 0, None, None, "x"), (2, 0, "assistant", "a", "x"), (2, 0, "assistant", "a", "x"), (None, 1, "user", "b", "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS))
    got = {r["conv_id"]: r for r in formatted.select(
        "conv_id", "blocks", chat.read_turns().alias("turns"), chat.learned_text().alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r[2], r[3]) for r in rows[:9]]
    assert got[1]["learned"] == "".join(r[3] for r in rows[:9] if r[2] == "assistant")
    assert [tuple(t) for t in got[2]["turns"]] == [("", ""), ("assistant", "a"), ("assistant", "a")]
    assert [b["role"] for b in got[1]["blocks"]] == ["us|>er", "assistant"] * 3
    assert got[None]["learned"] == ""
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], TURNS))).count() == 0


def test_audit_finds_each_kind_of_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"page {i} " * 300) for i in range(2500)]
                                  + [(None, None, None), (7, "http://a.example/7", "repeated")],
                                  "page_id long, url string, html string")
    index = warc.record_index(warc.warc_records(pages)).cache()
    broken = F.when(F.col("record_id") == 1203, F.lit("0")).otherwise(F.col("digest"))
    replica = index.filter("record_id is null or record_id != 2400").withColumn("digest", broken)
    found = {(r["file"], r["record_id"]): r["finding"] for r in warc.audit_copies(index, replica).collect()}
    assert found == {(1, 1203): "altered", (2, 2400): "missing"}
    assert [r["finding"] for r in warc.audit_copies(replica, index).collect()].count("extra") == 1
    assert warc.audit_copies(index, index).count() == 0
    assert warc.audit_copies(index.limit(0), index.limit(0)).count() == 0


def test_lost_and_longer_records_do_not_blame_those_behind_them(spark):
    pages = [(i, f"http://a.example/{i}", f"page {i} " * 300) for i in range(1000)] + [(5, "http://a.example/5", "again")]
    schema = "page_id long, url string, html string"
    def index(rows):
        return warc.record_index(warc.warc_records(spark.createDataFrame(rows, schema)))
    damaged = [p if p[0] != 300 else (300, p[1], p[2] + "longer") for p in pages if p[0] != 100] + [(700, "u", "new")]
    found = warc.audit_copies(index(pages), index(damaged)).collect()
    assert sorted((r["record_id"], r["finding"]) for r in found) == [(100, "missing"), (300, "altered"), (700, "extra")]
    back = warc.audit_copies(index(damaged), index(pages)).collect()
    assert sorted((r["record_id"], r["finding"]) for r in back) == [(100, "extra"), (300, "altered"), (700, "missing")]


def test_hilbert_curve_visits_neighbours(spark):
    for dimensions in (2, 3):
        cells = [f"c{k}" for k in range(dimensions)]
        points = spark.createDataFrame(list(itertools.product(range(8), repeat=dimensions)), cells)
        rows = points.withColumn("at", sharding.hilbert_index([F.col(c) for c in cells], 3)).collect()
        path = np.array([r[:-1] for r in sorted(rows, key=lambda r: r["at"])])
        assert sorted(r["at"] for r in rows) == list(range(8 ** dimensions))
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_runs_that_prune(spark):
    rows = [(i, f"s{i % 10}" if i % 7 else None, i % 100, i % 3, "x") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, source string, size long, key long, shard string")
    ordered = sharding.along_curve(df, ("source", "size"), ("id",))
    cut = sharding.cut_shards(ordered, 16).toPandas()
    assert cut.shard.value_counts().agg(["min", "max"]).tolist() == [312, 313]
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in cut.groupby("shard"))
    few = cut[(cut.source == "s3") & (cut["size"] < 20)].shard.nunique()
    assert few <= 4
    assert sharding.cut_shards(sharding.along_curve(df.limit(0), ("source", "size"), ("id",))).count() == 0
    together = sharding.along_curve(df, ("source", "size"), ("id",), together="key").toPandas()
    assert (together.groupby("key").position.agg(np.ptp) == together.groupby("key").size() - 1).all()
    some = df.withColumn("key", F.when(F.col("key") > 0, F.col("key")))
    assert sharding.along_curve(some, ("source", "size"), ("id",), together="key").count() == 5000


def test_texts_with_a_long_common_beginning_get_cells_of_their_own(spark):
    urls = [f"https://archive.example/crawl/{k % 8}" for k in range(800)] + [None]
    df = spark.createDataFrame([(u, i) for i, u in enumerate(urls)], "url string, id long")
    assert sharding.quantile_values(df, "url", 4) == [urls[1], urls[3], urls[5]]
    placed = sharding.along_curve(df, ("url",), ("id",), bits=5).toPandas().dropna()
    assert (placed.groupby("url").curve.nunique() == 1).all() and placed.curve.nunique() == 8
    # A frequent value holds several quantiles and is named once.
    assert sharding.quantile_values(df.withColumn("url", F.lit("same")), "url", 4) == ["same"]


def test_shards_hold_sizes_and_checksums_of_whole_texts(spark, tmp_path):
    texts = ["a", "é" * 5000, None, "", "a", "a", "🙂 x"] * 11
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.sharded_documents(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    data = [(t or "").encode() for t in texts]
    assert got["size"].tolist() == [len(d) + 8 for d in data]
    assert got.text_crc32.tolist() == [zlib.crc32(d) for d in data]
    counts = got.groupby("shard").slot.agg(["count", "max"])
    assert len(counts) == 24 and set(counts["count"]) == {3, 4} and (counts["max"] == counts["count"] - 1).all()


def budgets(spark, leaves, weights, epochs, budget):
    df = spark.createDataFrame(leaves, "d string, s string, tokens long")
    return {(r["d"], r["s"]): r["budget"] for r in mixing.leaf_budgets(df, ("d", "s"), weights, epochs, budget).collect()}


def test_shortages_go_to_siblings_before_relatives(spark):
    leaves = [("a", "1", 10), ("a", "2", 1000), ("b", "3", 1000), ("b", "4", 1000)]
    got = budgets(spark, leaves, {}, 1, 400.0)
    assert got == pytest.approx({("a", "1"): 10, ("a", "2"): 190, ("b", "3"): 100, ("b", "4"): 100})
    leaves[1] = ("a", "2", 20)
    got = budgets(spark, leaves, {"b/3": 3.0}, 1, 400.0)
    assert got == pytest.approx({("a", "1"): 10, ("a", "2"): 20, ("b", "3"): 277.5, ("b", "4"): 92.5})


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "big" if i % 10 else "small", "z") for i in range(4000)] + [(4000, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, epoch string")
    mixed = mixing.mix_sources(docs, ("source",), {"": 0.0}, F.lit(5), max_epochs=3).toPandas()
    counts = mixed.groupby("source").size()
    assert counts["small"] == 1200 and abs(counts["big"] - 2801) <= 1
    assert mixed[mixed.source == "big"].doc_id.is_unique
    assert mixed.groupby("doc_id").epoch.max()[0] == 2
    assert mixing.mix_sources(docs.limit(0), ("source",), {}, F.lit(5)).count() == 0


def test_names_with_slashes_are_leaves_of_their_own(spark):
    names = [("a/b", "c"), ("a", "b/c"), ("a\\", "/c"), ("a\\/", "c"), ("", "x"), (None, "x")]
    docs = spark.createDataFrame([(i, *names[i % 6]) for i in range(600)], "doc_id long, d string, s string")
    mixed = mixing.mix_sources(docs, ("d", "s"), {}, F.lit(5), max_epochs=1).toPandas()
    assert len(mixed) == 600 and mixed.doc_id.is_unique
    fewer = mixing.mix_sources(docs, ("d", "s"), {"a\\/b/c": 0.0}, F.lit(5), max_epochs=1).toPandas()
    assert len(fewer) == 500 and not (fewer.d == "a/b").any()


def test_a_prefix_ends_nearest_to_the_budget(spark):
    rng = np.random.default_rng(4)
    sizes = {i: int(n) for i, n in enumerate(rng.integers(1, 400, 3000))}
    docs = spark.createDataFrame([(i, "s", n) for i, n in sizes.items()], "doc_id long, s string, size long")
    total = sum(sizes.values())
    for share in (0.3, 1.0, 2.45):
        mixed = mixing.mix_sources(docs, ("s",), {}, F.col("size"), budget=share * total).toPandas()
        assert abs(mixed.tokens.sum() - share * total) <= 200
        assert (mixed.groupby("doc_id").epoch.count() - int(share)).isin([0, 1]).all()


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def vectors(spark, n=900):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(n, 16))
    rows[:300] = rows[0] + rng.normal(size=(300, 16)) * 0.02
    rows[300:340] = rows[300]
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    odd = [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, [None] * 16, 1),
           (n + 4, rows[0].tolist(), None), (n + 5, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")


def test_near_vectors_match_all_pairs(spark):
    rows, df = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    got = near_vectors.near_duplicate_vectors(df).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == (near.sum(axis=1) - 1).tolist() + [0] * 6
    assert got.component_id.tolist() == near.argmax(axis=1).tolist() + list(range(900, 906))
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_repeated_vector_ids(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [0.01, 1.0]
    df = spark.createDataFrame([(1, a, 0), (1, a, 0), (1, b, 0), (2, c, 0), (3, a, 0)], "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, near_vectors.near_duplicate_vectors(df).select("vec_id", "n_links", "component_id", "kept").collect()))
    assert got == [(1, 1, 1, True), (1, 2, 1, False), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False)]


def test_pairs_in_a_dense_label_are_found(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=64) + rng.normal(size=(2500, 64)) * 0.28
    rows = np.vstack([base, base + rng.normal(size=base.shape) * 0.18])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)],
                               "vec_id long, embedding array<double>, label int")
    group = near_vectors.near_duplicate_vectors(df).toPandas().set_index("vec_id").component_id
    assert len(near) > 1000
    assert (group[near[:, 0]].to_numpy() == group[near[:, 1]].to_numpy()).mean() > 0.998


def test_nearest_vectors_reach_their_recall(spark):
    rows, df = vectors(spark)
    got = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    every = np.vstack([rows, rows[:1]])
    ids, hits = np.append(np.arange(900), 904), 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = np.where(ids == query, -np.inf, every @ rows[query])
        best = ids[np.lexsort((ids, -scores))][:20]
        hits += len(set(best) & set(found.vec_id))
        assert len(found) == 20 and found["rank"].tolist() == list(range(1, 21))
        assert found.score.is_monotonic_decreasing
    assert hits >= 0.9 * 20 * 45
    few = vector_search.nearest_neighbours(df.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert vector_search.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_five_times_the_vectors_cost_a_query_less_than_twice():
    rng = np.random.default_rng(7)
    compared, recall = [], []
    for n in (16_000, 80_000):
        centres = rng.normal(size=(n // 40, 32))
        rows = np.repeat(centres, 40, axis=0) + rng.normal(size=(n, 32)) * 0.15
        rng.shuffle(rows)
        forest = vector_search.fit_forest(rows[:20_000], n)
        leaves = forest.leaves(rows)
        held = np.bincount(leaves.ravel(), minlength=4 * (forest.inner + 1))
        assert held.max() < 4000
        hits = looked = 0
        for query, opened in enumerate(forest.search(rows[:100], held=dict(enumerate(held.tolist())), wanted=21)):
            best = np.argsort(-(rows @ rows[query]))[:20]
            found = np.isin(leaves, opened).any(axis=1)
            hits, looked = hits + found[best].sum(), looked + found.sum()
        compared.append(looked / 100)
        recall.append(hits / 2000)
    assert min(recall) >= 0.95 and compared[1] < 2 * compared[0], (recall, compared)


def test_small_tables_give_all_candidates(spark):
    _, df = vectors(spark)
    found = vector_search.nearest_neighbours(df.filter("vec_id between 600 and 620"), F.lit(True))
    assert [r["count"] for r in found.groupBy("query_id").count().collect()] == [20] * 21
