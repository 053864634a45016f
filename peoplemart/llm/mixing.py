"""Mixing of sources to target weights through a tree of budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peoplemart.llm.sources import read_corpus
from peoplemart.session import settle

LEVELS = ("domain", "lang", "source")
#: Sources of each domain; all others belong to the domain "web".
DOMAINS = {"books": ("src1", "src2", "src3", "src4", "src5"),
           "reference": ("src6", "src7", "src8", "src9")}
#: Weights of tree nodes by their path; a node that is not named weighs 1 among its siblings.
#: A slash or backslash within a name has a backslash before it.
WEIGHTS = {"web": 5.0, "books": 3.0, "reference": 2.0, "web/en": 3.0, "books/en": 2.0}
MAX_EPOCHS = 4
SEED = 20240229
_BROADCAST_LEAVES = 200_000


def estimated_tokens(text: str = "text") -> Column:
    """One token per four bytes and one for the end of the document."""
    return F.coalesce(F.floor(F.octet_length(text) / 4), F.lit(0)) + 1


def domain_of(source: str, domains: Mapping[str, Sequence[str]] = DOMAINS, rest: str = "web") -> Column:
    named = F.coalesce(*[F.when(F.col(source).isin(list(members)), name)
                         for name, members in domains.items()], F.lit(rest))
    return named


def _path(*names: str) -> Column:
    """Names joined by slashes, so that different names always give different paths; null is an empty name."""
    plain = [F.coalesce(F.col(n).cast("string"), F.lit("")) for n in names]
    return F.concat_ws("/", *[F.replace(F.replace(n, F.lit("\\"), F.lit("\\\\")), F.lit("/"), F.lit("\\/")) for n in plain])


def _shared_out(nodes: DataFrame) -> DataFrame:
    """Divide each parent's ``given`` among its nodes (``parent``, ``capacity``, ``weight``).

    A node gets its weight's share but no more than its capacity, and what
    it cannot take goes to its siblings by their weights.  With the nodes in
    the order of capacity per weight, the level that all others rise to is
    the largest of the levels that follow from filling the first ones up.
    """
    siblings = Window.partitionBy("parent")
    filling = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("level", (F.col("given") - before) / weights)
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("budget", F.least("capacity", F.col("weight") * F.col("level"))))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float],
                 max_epochs: int, budget: float | None = None) -> DataFrame:
    """The leaves (``levels`` and ``tokens``) with the ``budget`` of tokens to take from each.

    A leaf offers ``max_epochs`` times its tokens.  The budget (all tokens,
    unless given) is divided from the top of the tree down.  No node is given
    more than the leaves below it offer, so a shortage is made up by siblings
    first, and by relatives further up only when all siblings are used up.
    Nodes of weight 0 get nothing.
    """
    named = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    tree = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    root = tree.agg(F.least(F.sum("capacity"), F.lit(budget) if budget is not None
                            else F.sum("tokens").cast("double")).alias("given"))
    given = root.withColumn("parent", F.lit(""))
    for depth in range(1, len(levels) + 1):
        parent = F.concat(F.lit("/" if depth > 1 else ""), _path(*levels[:depth - 1]))
        path = _path(*levels[:depth])
        nodes = (tree.groupBy(parent.alias("parent"), path.alias("path")).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("weight", F.coalesce(named[F.col("path")], F.lit(1.0)) if weights else F.lit(1.0))
                 .filter("weight > 0"))
        shared = settle(_shared_out(nodes.join(given, "parent")))
        given = shared.select(F.concat(F.lit("/"), "path").alias("parent"), F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"),
                       F.concat(F.lit("/"), _path(*levels)) == F.col("parent"), "left").drop("parent").fillna(
                           0.0, ["budget"])


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, float], tokens: Column,
                id_column: str = "doc_id", max_epochs: int = MAX_EPOCHS, budget: float | None = None,
                seed: int = SEED) -> DataFrame:
    """``docs`` repeated or left out so that the tree's nodes hold tokens by their weights.

    Adds ``tokens`` and ``epoch``.  A leaf passes through its documents in
    whole epochs, and of the last epoch takes a prefix, in an order that
    only the seed, the epoch and the id decide, up to the document that ends
    nearest to the budget.

    For that prefix the order is cut into as many slices as each then has
    rows, and their tokens are summed first; rows are ordered only within the
    one slice where the budget ends, so no task holds a whole leaf.  Null in a level's column counts as empty text.
    Rows that repeat an id are separate documents.  Columns named ``tokens``
    and ``epoch`` are replaced.
    """
    rows = docs.withColumn("tokens", tokens.cast("long")).withColumn("_leaf", _path(*levels))
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    leaves = settle(rows.groupBy("_leaf", *names).agg(
        F.sum("tokens").alias("tokens"), F.ceil(F.sqrt(F.count(F.lit(1)))).alias("slices")))
    plan = settle(leaf_budgets(leaves, levels, weights, max_epochs, budget)
                  .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                  .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                  .select("_leaf", "slices", "epochs", "rest"))
    # One row per leaf; beyond a checked number the join shuffles instead.
    few = plan.count() <= _BROADCAST_LEAVES
    planned = rows.join(F.broadcast(plan) if few else plan, "_leaf")
    order = F.xxhash64(F.lit(seed), "epochs", id_column)
    planned = planned.withColumn("_order", order).withColumn("_slice", F.pmod("_order", "slices"))

    so_far = Window.partitionBy("_leaf").orderBy("_slice")
    ends = (planned.groupBy("_leaf", "_slice", "rest").agg(F.sum("tokens").alias("_tokens"))
            .withColumn("_end", F.sum("_tokens").over(so_far))
            .filter(F.col("_end") > F.col("rest")).groupBy("_leaf")
            .agg(F.min(F.struct("_slice", (F.col("_end") - F.col("_tokens")).alias("before"))).alias("_cut")))
    ends = settle(ends)
    cut = planned.join(F.broadcast(ends) if few else ends, "_leaf")
    whole = cut.filter(F.col("_slice") != F.col("_cut._slice")).withColumn(
        "_copies", F.col("epochs") + (F.col("_slice") < F.col("_cut._slice")).cast("int"))
    within = Window.partitionBy("_leaf").orderBy("_order", id_column, "tokens").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("_cut.before") + F.sum("tokens").over(within) - F.col("tokens") / 2
    partly = cut.filter(F.col("_slice") == F.col("_cut._slice")).withColumn(
        "_copies", F.col("epochs") + (middle < F.col("rest")).cast("int"))
    return (whole.unionByName(partly).filter("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)))
            .select(*[c for c in docs.columns if c not in ("tokens", "epoch")], "tokens", "epoch"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents mixed by domain, language and source."""
    return mix_sources(docs.withColumn("domain", domain_of("source")), LEVELS, WEIGHTS, estimated_tokens())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a document that the mix takes, with its place in the tree."""
    return mixed(read_corpus(spark, folder, "documents")).select(
        "doc_id", *LEVELS, "tokens", "epoch")
