"""Connected components of a graph, held as a table of links or within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplemart.session import settle


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For rows 0 to n-1 the smallest row that the links (a, b) connect each with."""
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
    return root


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
    return row[0], row[1] or 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link, the component being its smallest node.

    Every pass ties each node's larger neighbours to its smallest neighbour,
    then each node's smaller neighbours likewise, until the links are stars
    around the smallest node.  Passes grow with the logarithm of the graph's
    diameter, and each is a few shuffles of two-number rows that are stored
    under the checkpoint folder.  Minima are combined before the shuffle; the
    links of one node then meet in one task, as rows of two numbers that
    can spill.  Links of a node to itself or to null are ignored; no links
    give no rows.
    """
    now = settle(links.filter(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, state = None, _state(now)
    while state != before:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(least, "u")
        now = settle(tied.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(now)
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component"))
                               .distinct())


def named_classes(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with ``class_id``, the smallest id of the row's component, and ``kept``, true for one row of each.

    Rows have an ``id``, which may repeat, their own number ``row``, and
    ``first``, the number of the equal row that stands for them in ``components`` (node, component).
    """
    placed = settle(rows.join(components, F.col("first") == F.col("node"), "left")
                    .withColumn("component", F.coalesce("component", "first")).drop("node"))
    # Stored first, so that adaptive execution can split a large class in the join.
    names = settle(placed.groupBy("component").agg(F.min(F.struct("id", "row")).alias("name"), F.count(F.lit(1)).alias("size"))
                   .filter("size > 1").drop("size"))
    return placed.join(names, "component", "left").withColumns({
        "class_id": F.coalesce("name.id", "id"),
        "kept": F.coalesce(F.col("name.row") == F.col("row"), F.lit(True))}).drop("name", "component")
