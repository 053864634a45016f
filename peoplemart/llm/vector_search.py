"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.sources import read_corpus
from peoplemart.llm.vectors import matrix, usable
from peoplemart.session import settle

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000  # most vectors that the trees are fitted on
TREES = 4
LEAF_ROWS = 640       # vectors in a leaf, as long as the sample can fit so many leaves
_LEAF_SAMPLE = 16     # fewest sampled vectors that a leaf is fitted on
TARGET_RECALL = 0.97
_BLOCK = 2048         # vectors, and queries, compared in one task
_SEED = 20240229


@dataclass
class Forest:
    """Complete binary trees of equal depth: a plane and an offset for each inner node.

    ``visits`` is the number of leaves, over all trees, that a search opens.
    """
    planes: np.ndarray   # trees x inner nodes x dimensions
    offsets: np.ndarray  # trees x inner nodes
    visits: int

    @property
    def inner(self) -> int:
        return self.planes.shape[1]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, numbered over the whole forest."""
        out = np.zeros((len(rows), len(self.planes)), np.int64)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            node = np.zeros(len(rows), np.int64)
            sides = rows @ planes.T > offsets
            while len(node) and node[0] < self.inner:
                node = 2 * node + 1 + sides[np.arange(len(rows)), node]
            out[:, tree] = node - self.inner + tree * (self.inner + 1)
        return out

    def search(self, rows: np.ndarray, visits: int | None = None, held: Mapping[int, int] | None = None,
               wanted: int = 0) -> list[list[int]]:
        """For each query the leaves to open, nearest first.

        One queue serves all trees.  A node's priority is the squared
        distance that the query would have to move over the planes above it
        to get there.  ``held`` is the number of vectors in each leaf; a
        search goes on until the leaves opened in one tree hold ``wanted``.
        """
        margins = (rows @ self.planes.reshape(-1, rows.shape[1]).T).reshape(len(rows), *self.offsets.shape) - self.offsets
        found = []
        for query in margins.tolist():
            queue, leaves, opened = [(0.0, tree, 0) for tree in range(len(query))], [], [0] * len(query)
            while queue and (len(leaves) < (visits or self.visits) or max(opened) < wanted):
                cost, tree, node = heapq.heappop(queue)
                if node >= self.inner:
                    leaves.append(node - self.inner + tree * (self.inner + 1))
                    opened[tree] += (held or {}).get(leaves[-1], 0)
                    continue
                margin = query[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (cost, tree, near))
                heapq.heappush(queue, (cost + margin * margin, tree, 4 * node + 3 - near))
            found.append(leaves)
        return found


def _halves(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A unit vector between the centres of two groups that grow from two random rows."""
    if len(rows) > 1:
        centres = rows[rng.choice(len(rows), 2, replace=False)]
        for _ in range(4):
            first = ((rows - centres[0]) ** 2).sum(1) < ((rows - centres[1]) ** 2).sum(1)
            if first.all() or not first.any():
                break
            centres = np.stack([rows[first].mean(0), rows[~first].mean(0)])
        between = centres[0] - centres[1]
        if between.any():
            return between / np.linalg.norm(between)
    plane = rng.normal(size=rows.shape[1])
    return plane / np.linalg.norm(plane)


def fit_forest(sample: np.ndarray, total: int, neighbours: int = NEIGHBOURS, trees: int = TREES,
               target: float = TARGET_RECALL) -> Forest:
    """Split the sample at medians; open as many leaves as its own queries need for ``target``.

    The trees get deeper with the ``total`` of rows to index, so that leaves
    keep their size, until leaves are fitted on 16 vectors of the sample.
    """
    rng = np.random.default_rng(_SEED)
    depth = max(0, round(math.log2(max(1, min(total / LEAF_ROWS, len(sample) / _LEAF_SAMPLE)))))
    inner = 2 ** depth - 1
    planes, offsets = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
    for tree in range(trees):
        parts = {0: np.arange(len(sample))}
        for node in range(inner):
            members = parts.pop(node)
            rows = sample[members]
            few = rows if len(rows) <= 500 else rows[rng.choice(len(rows), 500, replace=False)]
            planes[tree, node] = _halves(few, rng)
            sides = rows @ planes[tree, node]
            offsets[tree, node] = np.median(sides) if len(rows) else 0
            parts[2 * node + 1] = members[sides <= offsets[tree, node]]
            parts[2 * node + 2] = members[sides > offsets[tree, node]]
    forest = Forest(planes, offsets, trees * (inner + 1))
    if len(sample) < 2:
        return forest

    queries = np.arange(min(200, len(sample)))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    # As near as the neighbours among all rows are a part of them in the sample.
    among = math.ceil(neighbours * min(1, len(sample) / total))
    best = np.argsort(-scores, axis=1)[:, :min(among, len(sample) - 1)]
    leaves = forest.leaves(sample)
    ranks = np.full((len(queries), trees * (inner + 1)), np.iinfo(np.int64).max)
    for query, order in enumerate(forest.search(sample[queries])):
        ranks[query, order] = np.arange(len(order))
    needed = np.sort(np.take_along_axis(ranks, leaves[best].reshape(len(queries), -1), 1)
                     .reshape(len(queries), -1, trees).min(axis=2), axis=None)
    forest.visits = int(needed[min(len(needed) - 1, int(target * len(needed)))]) + 1
    return forest


def _best(scores: np.ndarray, keep: int) -> np.ndarray:
    """Mask of each row's ``keep`` largest scores and whatever nearly ties with the last of them."""
    if scores.shape[1] <= keep:
        return np.isfinite(scores)
    last = np.partition(scores, -keep, axis=1)[:, -keep]
    return np.isfinite(scores) & (scores >= last[:, None] - 1e-9 * np.abs(last[:, None]))


def _reranked(neighbours: int):
    """Each query's nearest vectors within one leaf, by exact inner products."""
    def rerank(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, found = [], []
        if len(vectors) and len(queries):
            rows, own = matrix(vectors["vector"]), vectors["id"].to_numpy()
            asked, asking = matrix(queries["vector"]), queries["id"].to_numpy()
            for start in range(0, len(asked), 256):
                block = asked[start:start + 256]
                with np.errstate(invalid="ignore"):
                    scores = block @ rows.T
                scores[asking[start:start + 256, None] == own] = -np.inf
                for query, best in enumerate(_best(scores, neighbours)):
                    # Summed in one fixed order, so that equal vectors get equal scores.
                    exact = np.einsum("nd,d->n", rows[best], block[query], optimize=False)
                    order = np.lexsort((own[best], -exact))[:neighbours]
                    ids.append(asking[start + query])
                    found.append([{"loss": -s, "id": i} for s, i in zip(exact[order], own[best][order])])
        return pd.DataFrame({"query_id": ids, "found": found})
    return rerank


def _with_leaves(pick):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=list(pick(matrix(batch["vector"]))))
    return add


def _in_blocks(rows: DataFrame, own: str, other: str, sizes: DataFrame) -> DataFrame:
    """Deal the rows of each leaf into blocks and repeat them for every block of the other side."""
    return (rows.join(F.broadcast(sizes), "leaf")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.ceil(F.col(own + "_rows") / _BLOCK)))
            .withColumn(other, F.explode(F.sequence(
                F.lit(0).cast("long"), F.ceil(F.col(other + "_rows") / _BLOCK) - 1)))
            .select("leaf", "id", "vector", own, other))


def nearest_neighbours(df: DataFrame, queries: Column, id_column: str = "vec_id",
                       vector_column: str = "embedding", neighbours: int = NEIGHBOURS,
                       sample_rows: int = SAMPLE_ROWS, target_recall: float = TARGET_RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the vectors with the largest inner product for each query.

    ``queries`` is a condition on ``df`` that picks the rows to search for;
    every other row of ``df`` is a candidate.  Nearest come first, equal
    scores by the smaller id.

    The trees are fitted on at most ``sample_rows`` vectors, the first under
    a hash of their ids.  There the number of leaves that a search opens is
    set: enough to find ``target_recall`` of the sample's own neighbours.
    Every vector is then indexed, and leaves are compared in blocks of equal
    size, so neither a full leaf nor many queries meet in one task.  Leaves hold
    about 640 vectors whatever the table's size, up to 40 times
    ``sample_rows``; give a larger sample for larger tables, or leaves grow.

    Vectors that are null, zero or hold null or non-finite numbers, rows
    without an id, and vectors of another length than most take no part.
    An id that comes several times is several candidates, but none of them
    for itself, and is returned once.  Other columns are ignored.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), queries.alias("asks"),
                     F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & usable("vector"))
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
              .select("vector").toLocalIterator()]
    lengths = [len(v) for v in sample] or [1]
    length = max(set(lengths), key=lengths.count)
    sample = np.array([v for v in sample if len(v) == length]).reshape(-1, length)
    rows = rows.filter(F.size("vector") == length)
    forest = fit_forest(sample, rows.count(), neighbours, target=target_recall)

    schema = "id long, vector array<double>, leaves array<long>"
    indexed = settle(rows.select("id", "vector").mapInPandas(_with_leaves(forest.leaves), schema)
                     .select("id", "vector", F.explode("leaves").alias("leaf")))
    held = dict(indexed.groupBy("leaf").agg(F.count_distinct("id")).collect())
    search = partial(forest.search, held=held, wanted=neighbours + 1)  # one may be the query itself
    asked = settle(rows.filter("asks").select("id", "vector").dropDuplicates(["id"])
                   .mapInPandas(_with_leaves(search), schema)
                   .select("id", "vector", F.explode("leaves").alias("leaf")))
    # One row per leaf of the forest: its size does not grow with the data.
    sizes = settle(indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("vectors_rows"))
                   .join(asked.groupBy("leaf").agg(F.count(F.lit(1)).alias("queries_rows")), "leaf"))
    keys = ("leaf", "vectors", "queries")
    found = (_in_blocks(indexed, "vectors", "queries", sizes).groupBy(*keys)
             .cogroup(_in_blocks(asked, "queries", "vectors", sizes).groupBy(*keys))
             .applyInPandas(_reranked(neighbours), "query_id long, found array<struct<loss:double,id:long>>"))
    # A vector found in several trees comes several times, in a row once sorted.
    merged = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("hits"))
    first = F.filter("hits", lambda hit, i: (i == 0) | (hit != F.col("hits")[F.greatest(i - 1, F.lit(0))]))
    return (merged.select("query_id", F.posexplode(F.slice(first, 1, neighbours)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_column),
                    (F.lit(0.0) - F.col("hit.loss")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
