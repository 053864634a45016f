"""Near-duplicate embeddings by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.components import connected_components, named_classes, roots
from peoplemart.llm.ordering import with_positions
from peoplemart.llm.sources import read_corpus
from peoplemart.llm.vectors import matrix, unit_rows, usable
from peoplemart.session import settle

SIMILARITY = 0.98
PASSES = 8      # independent orders of the vectors in one round
WINDOW = 64     # neighbours after each vector that a pass compares it with
_HASH_BITS = 48
_BLOCK = 2048   # rows compared in one task
_SEED = 20240229


def _projected(passes: int, number: int):
    """Add each pass's concatenated sign hashes of random projections, as one number."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.asarray(v, float) for v in batch["vector"]]
            codes = np.zeros((len(rows), passes), np.int64)
            lengths = np.array([len(v) for v in rows])
            for length in np.unique(lengths):
                at = lengths == length
                planes = np.random.default_rng([_SEED, length, number]).normal(size=(length, passes * _HASH_BITS))
                bits = (np.stack([v for v, k in zip(rows, at) if k]) @ planes > 0)
                codes[at] = bits.reshape(-1, passes, _HASH_BITS) @ (1 << np.arange(_HASH_BITS)[::-1])
            yield batch.assign(codes=list(codes))
    return project


def _window_links(window: int, similarity: float):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        run = block.groupby(["pass", "label", "length"], dropna=False).ngroup().to_numpy()
        found_a, found_b = [], []
        for group in np.unique(run):
            at = np.flatnonzero(run == group)
            rows = unit_rows(matrix(block["vector"].iloc[at]))
            for start in range(0, len(at), 256):
                near = rows[start:start + 256] @ rows[start:start + 256 + window].T >= similarity
                a, b = np.nonzero(near)
                ahead = (b > a) & (b - a <= window)
                found_a.append(at[start + a[ahead]])
                found_b.append(at[start + b[ahead]])
        root = roots(np.concatenate(found_a), np.concatenate(found_b), len(block))
        ids, linked = block["id"].to_numpy(), root != np.arange(len(block))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})
    return links


def window_links(vectors: DataFrame, similarity: float = SIMILARITY, passes: int = PASSES,
                 window: int = WINDOW, number: int = 0) -> DataFrame:
    """Links (a, b) that connect similar vectors of (id, label, vector), found in sorted passes.

    Every pass sorts the vectors of a label by the concatenated signs of
    random projections and compares each with its next ``window``
    neighbours.  The order is cut into blocks of equal size that overlap by a
    window, whatever the labels' sizes.  A block returns links that connect
    what it found similar, at most one for each row.  Every ``number`` of a
    round has projections of its own.
    """
    coded = (vectors.withColumn("length", F.size("vector"))
             .mapInPandas(_projected(passes, number), "id long, label string, vector array<double>, "
                                              "length int, codes array<long>"))
    ordered = with_positions(coded.select("id", "label", "vector", "length",
                                          F.posexplode("codes").alias("pass", "code")),
                             "pass", "label", "length", "code", "id")
    block, tail = F.floor(F.col("position") / _BLOCK), F.col("position") % _BLOCK < window
    blocks = F.when(tail & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    return (ordered.withColumn("block", F.explode(blocks)).groupBy("block")
            .applyInPandas(_window_links(window, similarity), "a long, b long").distinct())


def window_components(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) of the vectors (id, label, vector) that are linked with others.

    In a large or dense label one round of passes misses many pairs.  Rounds
    with new projections follow until one joins nothing more.
    """
    groups = settle(connected_components(window_links(vectors, similarity)))
    for number in count(1):
        a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group")) for x in "ab")
        joined = settle(window_links(vectors, similarity, number=number).join(a, "a", "left").join(b, "b", "left")
                        .select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
                        .filter("a != b"))
        if joined.isEmpty():
            return groups
        groups = settle(connected_components(joined.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b")))))


def _count_links(similarity: float):
    def count_task(task: pd.DataFrame) -> pd.DataFrame:
        ids, totals = [], []
        for _, group in task.groupby("component"):
            rows, copies = unit_rows(matrix(group["vector"])), group["copies"].to_numpy()
            left = (group["chunk"] == group["i"]).to_numpy()
            right = (group["chunk"] == group["j"]).to_numpy()
            near = rows[left] @ rows[right].T >= similarity
            if (group["i"] == group["j"]).all():
                np.fill_diagonal(near, False)
                ids.append(group["id"])
                totals.append(near @ copies)
            else:
                ids += [group["id"][left], group["id"][right]]
                totals += [near @ copies[right], near.T @ copies[left]]
        return pd.DataFrame({"id": np.concatenate(ids), "links": np.concatenate(totals)})
    return count_task


def component_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, links): how many vectors of its own component each vector is similar to.

    ``vectors`` has (id, vector, copies, component).  Small components share a
    task; large ones are cut into chunks, and every two chunks are one task.
    Only counts leave a task, never pairs.
    """
    sizes = vectors.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / (_BLOCK // 2)).alias("chunks"))
    tasks = max(1, vectors.count() // _BLOCK)
    chunk = F.pmod(F.xxhash64("id"), "chunks")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda k: F.struct(
        F.least(k, "chunk").alias("i"), F.greatest(k, "chunk").alias("j")))
    return (vectors.join(sizes, "component").withColumn("chunk", chunk)
            .withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("pair")
            .withColumn("task", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                        .otherwise(-1 - F.col("component")))
            .groupBy("task", "i", "j").applyInPandas(_count_links(similarity), "id long, links long")
            .groupBy("id").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``similarity``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable over links, and
    one row with that id is kept.

    Equal vectors of a label are one vector with a number of copies from the
    start, so a group of copies costs no more than its rows.  Rounds of
    sorted passes find what connects the others, until a round joins nothing
    more; then all vectors of a component are
    compared, so that the counts are whole however many neighbours a vector
    has.  A vector that is null, zero or holds null or non-finite numbers, or
    has no label or id, links with nothing and is kept.  Vectors of different
    lengths never link.  Ids may repeat.  Other columns are ignored, whatever their names.
    """
    # Rows are numbered, as ids may repeat; the numbers are stored with the rows.
    rows = settle(df.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                            F.col(label_column).cast("string").alias("label"),
                            F.col(vector_column).cast("array<double>").alias("vector")))
    able = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    keyed = rows.filter(able).withColumn("key", F.struct(F.xxhash64("label", "vector"), F.hash("vector", "label")))
    firsts = settle(keyed.groupBy("key").agg(F.min(F.struct("id", "row"))["row"].alias("first"),
                                             F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    members = settle(keyed.join(firsts, "key", "left").select(
        "row", "id", F.coalesce("first", "row").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"), "label",
        F.when(F.col("row") == F.coalesce("first", "row"), F.col("vector")).alias("vector")))
    distinct = members.filter("vector is not null").select(F.col("row").alias("id"), "copies", "label", "vector")

    components = window_components(distinct.select("id", "label", "vector"), similarity)
    linked = settle(distinct.join(components, F.col("id") == F.col("node"))
                    .select("id", "vector", "copies", "component"))
    found = settle(component_links(linked, similarity).withColumnRenamed("id", "_linked"))
    placed = (named_classes(members.select("row", "id", "first", "copies"), components)
              .join(found, F.col("first") == F.col("_linked"), "left")
              .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.col("class_id").alias("component_id"), "kept"))
    alone = rows.filter(~able).select("id", F.lit(0).cast("long").alias("n_links"),
                                      F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    return placed.unionByName(alone).withColumnRenamed("id", id_column)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near copies."""
    return near_duplicate_vectors(read_corpus(spark, folder, "embeddings"))
