"""Near-duplicate documents by dart signatures, banded joins and an exact check."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.components import connected_components, named_classes, roots
from peoplemart.llm.darts import dart_signatures
from peoplemart.llm.shingles import mix, shingle_hashes, slices
from peoplemart.llm.sources import read_corpus
from peoplemart.session import settle

BANDS, ROWS = 20, 5
SIMILARITY = 0.8
_BLOCK = 512       # texts of a band in one block; a task compares two blocks
_COLUMNS = 4096    # shingles counted at once
_BUCKETS = 2 ** 16  # counts that tell rare from common shingles


def band_hashes(texts: list[str | None], bands: int = BANDS, rows: int = ROWS) -> list:
    """For each text one hash per band of its dart signature; None without words.

    Every distinct shingle weighs the same, however often it occurs, so two
    texts share bands by the similarity of their sets, which also links them.
    """
    out: list = []
    for start, end in slices(texts):
        hashes, owner = shingle_hashes(texts[start:end])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        signature, there = dart_signatures(hashes, np.ones(len(hashes)), owner, end - start, bands * rows)
        folded = np.broadcast_to(np.arange(bands, dtype=np.uint64), (end - start, bands))
        for column in range(rows):
            folded = mix(folded + signature.reshape(-1, bands, rows)[:, :, column])
        out += [list(x) if ok else None for x, ok in zip(folded.view(np.int64), there)]
    return out


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(bands=band_hashes(batch["text"].tolist()))


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, sets = batch["text"].tolist(), []
        for start, end in slices(texts):
            hashes, owner = shingle_hashes(texts[start:end])
            cuts = np.searchsorted(owner, np.arange(1, end - start))
            sets += [np.unique(x).view(np.int64) for x in np.split(hashes, cuts)]
        yield pd.DataFrame({"id": batch["id"], "shingles": sets})


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of texts that share a band with one of its leaders.

    A band's leaders are the smallest id and the first ids under two hashed
    orders.  Comparing members with leaders first keeps the pairs in
    proportion to the members and joins most groups; ``links_within_bands``
    compares the members that are then still apart.
    """
    members = signed.select("id", F.explode("bands").alias("band"))
    hashed = [F.min(F.struct(F.xxhash64("id", F.lit(salt)).alias("order"), F.col("id").alias("id")))["id"]
              for salt in ("first", "second")]
    leaders = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                           F.array(F.min("id"), *hashed).alias("leaders"))
               .filter("n > 1").select("band", F.array_distinct("leaders").alias("leaders")))
    return (members.join(leaders, "band").select("id", F.explode("leaders").alias("leader"))
            .filter("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
            .distinct())


def shingle_sets(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, shingles) of every text in ``pairs``.

    ``texts`` (id, doc, copy) says which document holds a text; a document's
    id may stand for several texts, so the checksum ``copy`` picks the right one.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(texts, "id")
    return (docs.join(wanted.select("id", "doc", "copy"), "doc").filter(F.md5("text") == F.col("copy")).select("id", "text")
            .mapInPandas(_shingled, "id long, shingles array<long>")
            .dropDuplicates(["id"]))


def similar_pairs(sets: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those pairs whose sets of five-word shingles have at least this Jaccard similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
            .filter(F.col("shared") >= similarity * (F.col("sizes") - F.col("shared")))
            .select("a", "b"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets have in common; the diagonal is not filled."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column, owner = (np.cumsum(common) - 1)[column][common[column]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    return shared


def _block_links(similarity: float):
    def links(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("band", ignore_index=True)
        ids, component, band = (task[c].to_numpy() for c in ("id", "component", "band"))
        sets, found = task["shingles"].to_numpy(), []
        for at in np.split(np.arange(len(task)), np.flatnonzero(band[1:] != band[:-1]) + 1):
            shared, sizes = shared_counts(list(sets[at])), np.array([len(s) for s in sets[at]])
            near = shared >= similarity * (sizes[:, None] + sizes - shared)
            a, b = np.nonzero(near & (component[at][:, None] < component[at]))
            found.append((at[a], at[b]))
        root = roots(*(np.concatenate(x) for x in zip(*found)), len(task))
        linked = root != np.arange(len(task))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})
    return links


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles of a task's texts fall in each bucket."""
    total = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        for shingles in batch["shingles"]:
            total += np.bincount(shingles % _BUCKETS, minlength=_BUCKETS)
    yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})


def _rarest(counts: np.ndarray, similarity: float):
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for shingles in batch["shingles"]:
                needed = len(shingles) - math.ceil(similarity * len(shingles) - 1e-9) + 1
                found.append(shingles[np.lexsort((shingles, counts[shingles % _BUCKETS]))[:needed]])
            yield pd.DataFrame({"id": batch["id"], "bands": found})
    return pick


def rare_shingles(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, bands): so many of each text's rarest shingles that any two similar texts share one.

    Similar texts differ in no more than a part of their shingles, so in
    any order that all texts follow they meet within one more than that part.
    With the rare ones first, texts that only have common passages do not
    meet.  Shingles are counted in a fixed number of buckets.
    """
    counts = np.zeros(_BUCKETS, np.int64)
    for bucket, n in sets.mapInPandas(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return sets.mapInPandas(_rarest(counts, similarity), "id long, bands array<long>")


def _sized(members: DataFrame) -> DataFrame:
    """Bands with members in several components: their size, largest component and how many are in others."""
    return (members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.max("compared").alias("compared"))
            .groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total"),
                                 F.max("compared").alias("compared"))
            .select("band", "total", F.col("main.n").alias("n"), F.col("main.component").alias("main"), "compared",
                    (F.col("total") - F.col("main.n")).alias("others"))
            .filter("others > 0 and total > compared"))


def links_within_bands(signed: DataFrame, sets: DataFrame, groups: DataFrame,
                       similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect similar texts which share a band but are in different ``groups``.

    All members of a band are compared, except within its largest group:
    that is cut into blocks, the other members too, and every two blocks
    that can hold a new link are one task.  Small bands share tasks.  A task
    returns links that connect what it found similar, at most one for each
    row, never all pairs.

    Bands with many members outside the largest group hold texts that have
    common passages but are not similar.  Their members are dealt anew by
    their rare shingles, which loses no similar pair.
    """
    # Two members of a band have been compared with each other, as one of them leads.
    members = (signed.select("id", F.explode("bands").alias("band"))
               .join(groups, F.col("id") == F.col("node"), "left")
               .select("id", "band", F.coalesce("component", "id").alias("component"), F.lit(2).alias("compared")))
    bands = settle(_sized(members))
    crowded = bands.filter(F.col("others") > _BLOCK)
    if not crowded.isEmpty():
        dealt = settle(members.join(crowded, "band", "left_semi").select("id", "component").distinct())
        rare = (rare_shingles(sets.join(dealt, "id", "left_semi"), similarity).join(dealt, "id")
                .select("id", F.explode("bands").alias("band"), "component", F.lit(1).alias("compared")))
        members = settle(members.join(crowded, "band", "left_anti").unionByName(rare))
        bands = _sized(members)
    blocks = [F.ceil(F.col(n) / _BLOCK).alias(b) for n, b in (("others", "other_blocks"), ("n", "main_blocks"))]
    bands = bands.select("band", "total", "main", *blocks)
    of_main, order = F.col("component") == F.col("main"), F.xxhash64("id")
    block = F.when(of_main, F.col("other_blocks") + F.pmod(order, "main_blocks")).otherwise(
        F.pmod(order, "other_blocks"))
    last = F.col("other_blocks") - 1 + F.when(of_main, 0).otherwise(F.col("main_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.struct(
        F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    apart = settle(members.join(bands, "band").withColumn("block", block)
                   .withColumn("pair", F.explode(F.when(F.col("total") <= _BLOCK, whole).otherwise(pairs)))
                   .select("id", "component", "band", "total", "pair.*"))
    tasks = max(1, apart.count() // _BLOCK)
    task = F.when(F.col("total") <= _BLOCK, F.pmod("band", F.lit(tasks))).otherwise(F.col("band"))
    return (apart.withColumn("task", task).join(sets, "id")
            .groupBy("task", "i", "j").applyInPandas(_block_links(similarity), "a long, b long").distinct())


def _classes(docs: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    """(id, copy, class_id, kept) for every row; ``copy`` is a checksum of the text."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Rows are numbered, as ids may repeat; the numbers are stored with the signatures.
    signed = settle(rows.select(F.monotonically_increasing_id().alias("row"), "id", F.md5("text").alias("copy"), "text")
                    .mapInPandas(_signed, "row long, id long, copy string, bands array<long>"))
    linked = signed.filter("bands is not null and id is not null")
    firsts = settle(linked.groupBy("copy").agg(F.min(F.struct("id", "row"))["row"].alias("first"),
                                               F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times"))
    copies = settle(linked.join(firsts, "copy", "left").withColumn("first", F.coalesce("first", "row"))
                    .withColumn("bands", F.when(F.col("row") == F.col("first"), F.col("bands"))))
    texts = copies.filter("bands is not null").select(F.col("row").alias("id"), F.col("id").alias("doc"), "copy", "bands")
    pairs = settle(candidate_pairs(texts))
    sets = settle(shingle_sets(rows.withColumnRenamed("id", "doc"), texts, pairs))
    groups = settle(connected_components(similar_pairs(sets, pairs, similarity)))
    more = settle(links_within_bands(texts, sets, groups, similarity))
    if not more.isEmpty():
        groups = connected_components(more.unionByName(groups.select(
            F.col("node").alias("a"), F.col("component").alias("b"))))
    placed = named_classes(copies.select("row", "id", "copy", "first"), groups)
    alone = signed.filter("bands is null or id is null").select(
        "id", "copy", F.col("id").alias("class_id"), F.lit(True).alias("kept"))
    return placed.select("id", "copy", "class_id", "kept").unionByName(alone)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id, kept) for every row: its group of near copies and whether it stays.

    Equal texts are one text from the start.  Different texts are linked when
    their sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``; groups are the connected texts, named by their smallest
    id, and one row with that id is kept.  Candidates come from the bands of
    dart signatures: two texts at a similarity of 0.8 share one with a
    probability over 0.999.  Texts that share a band end in one group if
    similar links connect them.

    Texts that are null or hold no word are no copies of anything: each is
    its own class and kept.  A null id cannot name a class, so such rows get
    a null class and are kept.  Ids may repeat, with the same text or with
    others.  Other columns are ignored, whatever their names.
    """
    return _classes(docs, id_column, text_column, similarity).select(F.col("id").alias(id_column), "class_id", "kept")


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """Those rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that repeat both id and text it does not matter which stays.
    """
    found = (_classes(docs, id_column, text_column, similarity).filter("id is not null").groupBy("id", "copy")
             .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("kept").alias("_kept")).filter("_kept < _rows"))
    found = settle(found.select(F.col("id").alias("_id"), F.col("copy").alias("_copy"), "_kept"))
    same = (F.col(id_column) == F.col("_id")) & (F.md5(text_column) == F.col("_copy"))
    rest = docs.join(found, same, "left_anti")
    repeated = found.filter("_kept > 0")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same).dropDuplicates(["_id", "_copy"]).select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
