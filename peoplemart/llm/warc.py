"""WARC records of web pages, and an audit that finds where two copies of an archive differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.session import settle

RECORDS_PER_FILE = 1000
RANGE_BITS = 16  # the tree's lowest ranges span 64 KiB of a file
FAN_OUT_BITS = 4


def warc_records(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """(file, record_id, record) for each page of (page_id, url, html): WARC/1.1 resource records.

    A file holds the pages of 1000 consecutive ids; pages without an id go by
    their url to files with negative numbers.  A null page is an empty
    record, a null url an empty target.  Repeated pages are repeated records.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit(""))
    unique = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), url))
    uuid = F.regexp_replace(unique, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    header = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                      F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "), url,
                      F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    file = F.coalesce(F.floor(F.col("page_id") / RECORDS_PER_FILE),
                      -1 - F.pmod(F.xxhash64(url), F.lit(RECORDS_PER_FILE)))
    return pages.select(file.alias("file"), F.col("page_id").alias("record_id"), F.concat(
        header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def record_index(records: DataFrame) -> DataFrame:
    """(file, record_id, offset, length, digest) of records laid one after another in each file.

    Records are hashed where they are read, so only the index is shuffled.
    """
    rows = records.select("file", "record_id", F.octet_length("record").cast("long").alias("length"),
                          F.sha2("record", 256).alias("digest"))
    before = (Window.partitionBy("file").orderBy("record_id", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Hash the ordered children in each range of ``2**bits`` bytes of a file."""
    child = F.struct("start", "length", "digest")
    joined = F.transform(F.array_sort(F.collect_list(child)),
                         lambda c: F.concat_ws(":", c["start"], c["length"], c["digest"]))
    start = F.shiftleft(F.shiftright("start", bits), bits)
    return (nodes.groupBy("copy", "file", start.alias("start"))
            .agg(F.sum("length").alias("length"), F.sha2(F.array_join(joined, "\n"), 256).alias("digest")))


def _differing(nodes: DataFrame) -> DataFrame:
    """Ranges of a file that one copy lacks or whose hashes differ."""
    return (nodes.groupBy("file", "start").agg(F.countDistinct("copy").alias("copies"),
                                               F.min("digest").alias("low"), F.max("digest").alias("high"))
            .filter((F.col("copies") < 2) | (F.col("low") != F.col("high"))).select("file", "start"))


def audit_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica's index differs from the original's.

    Both are indexes (file, record_id, offset, length, digest).  Record
    hashes are the leaves of a tree over each file: ranges of 64 KiB, of 16
    such ranges, and so on, each hashed from its ordered children.  The roots
    are compared first, and only branches that differ are followed down to
    the records, so an intact file costs one comparison.

    Returns file, offset, record_id and ``finding``: ``altered``, ``missing``
    from the replica, or ``extra`` in it, with both digests.  A lost or longer
    record moves all those behind it, so records are matched by id and digest
    first, and one that only lies elsewhere in the file is found intact.
    Records that share an id, or have none, are matched in their order.  Equal
    or empty indexes give no rows.
    """
    def leaves(index: DataFrame, copy: str) -> DataFrame:
        return index.select(F.lit(copy).alias("copy"), "file", F.col("offset").alias("start"),
                            "length", "digest", "record_id")

    records = settle(leaves(original, "original").unionByName(leaves(replica, "replica")))
    last = records.agg(F.max("start")).first()[0] or 0
    levels = [records]
    bits = [RANGE_BITS]
    while True:
        levels.append(settle(_parents(levels[-1], bits[-1])))
        if last >> bits[-1] == 0:
            break
        bits.append(bits[-1] + FAN_OUT_BITS)

    branches = _differing(levels[-1])
    for nodes, span in zip(reversed(levels[:-1]), reversed(bits)):
        parent = F.shiftleft(F.shiftright(nodes["start"], span), span)
        below = nodes.join(branches.select(F.col("file").alias("_file"), F.col("start").alias("_start")),
                           nodes["file"].eqNullSafe(F.col("_file")) & (parent == F.col("_start")), "left_semi")
        branches = _differing(below)

    def of(copy: str, value: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("copy") == copy, value)))

    def unmatched(own: str, other: str) -> Column:
        """Places in one copy for which the other has no equal record, not even elsewhere."""
        here, there = F.array_except(own, other), F.array_except(other, own)
        return F.transform(F.filter(here, lambda _, k: k >= F.size(there)),
                           lambda place: F.struct(place.alias("offset"), F.col("digest").alias("digest")))

    copies = ("original", "replica")
    places = (below.groupBy("file", "record_id", "digest").agg(*[of(c, F.col("start")).alias(c) for c in copies])
              .select("file", "record_id", unmatched(*copies).alias("lost"), unmatched(*copies[::-1]).alias("new"))
              .filter("size(lost) + size(new) > 0").groupBy("file", "record_id")
              .agg(*[F.array_sort(F.flatten(F.collect_list(c))).alias(copy) for c, copy in zip(("lost", "new"), copies)])
              .select("file", "record_id", F.explode(F.arrays_zip(*copies)).alias("at")))
    finding = (F.when(F.col("at.replica").isNull(), "missing").when(F.col("at.original").isNull(), "extra")
               .otherwise("altered"))
    return places.select("file", F.coalesce("at.original.offset", "at.replica.offset").alias("offset"), "record_id",
                         finding.alias("finding"), F.col("at.original.digest").alias("original_digest"),
                         F.col("at.replica.digest").alias("replica_digest"))
