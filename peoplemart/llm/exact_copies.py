"""Exact copies of texts, found by an exchange of Golomb-coded fingerprints.

A sender is a part of the rows, an owner a range of fingerprints.  Senders
give every owner the sorted fingerprints in its range as a Golomb code of
their gaps.  The owner answers with one bit for each: whether another sender
has it too.  Only rows with such a bit, or with a fingerprint that their own
sender holds twice, are suspects; they are shuffled to compare all 32 bytes
of the texts' SHA-256 digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.sources import read_corpus
from peoplemart.session import settle

SPARE_BITS = 8       # one of 2**8 texts without a copy becomes a suspect
_DIGEST_BYTES = 32
_SENDER_BITS = 20    # a sender holds at most 2**20 rows
_MESSAGES = "sender long, owner int, first int, count int, shift int, code binary, ids array<long>, digests binary"
_ROWS = "id long, row long, digest binary, suspect boolean"


def golomb_encode(gaps: np.ndarray) -> tuple[int, bytes]:
    """(shift, code) of numbers from 0 up, with a divisor of ``2**shift`` near their mean.

    The code holds all quotients in unary, then all remainders, so that both
    can be read at once.
    """
    shift = max(0, int(math.log2(max(1.0, 0.69 * float(gaps.mean()))))) if len(gaps) else 0
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(gaps) else 0, np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(np.concatenate([unary, remainders.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(shift: int, count: int, code: bytes) -> np.ndarray:
    """The ``count`` numbers of a code made with this shift."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count] + 1
    start = int(ends[-1]) if count else 0
    remainders = bits[start:start + count * shift].reshape(count, shift).astype(np.int64)
    return (np.diff(ends, prepend=0) - 1 << shift) + remainders @ (1 << np.arange(shift, dtype=np.int64))


def _prints(digests: bytes | np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` bits of each digest as a number."""
    heads = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)[:, :8]
    return (np.ascontiguousarray(heads).view(">u8").ravel() >> np.uint64(64 - width)).astype(np.int64)


def _range_starts(width: int, owners: int) -> np.ndarray:
    return np.array([-(-(k << width) // owners) for k in range(owners + 1)], np.int64)


def _messages_of(sender: int, ids: pa.Array, digests: np.ndarray, width: int, starts: np.ndarray) -> pa.RecordBatch:
    prints = _prints(digests, width)
    order = np.argsort(prints, kind="stable")
    prints, digests = prints[order], digests[order]
    edges = np.searchsorted(prints, starts).astype(np.int32)
    owners = np.flatnonzero(edges[1:] > edges[:-1])
    coded = []
    for owner in owners:
        own = np.unique(prints[edges[owner]:edges[owner + 1]])
        coded.append((len(own), *golomb_encode(np.diff(own, prepend=starts[owner]))))
    cuts = np.append(edges[owners], len(prints)).astype(np.int32)
    counts, shifts, codes = zip(*coded)
    packed = pa.Array.from_buffers(pa.binary(), len(owners), [
        None, pa.py_buffer((cuts * _DIGEST_BYTES).tobytes()), pa.py_buffer(digests.tobytes())])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(owners), sender)), pa.array(owners.astype(np.int32)), pa.array(cuts[:-1]),
        pa.array(counts, pa.int32()), pa.array(shifts, pa.int32()), pa.array(codes, pa.binary()),
        pa.ListArray.from_arrays(pa.array(cuts), ids.take(pa.array(order))), packed],
        ["sender", "owner", "first", "count", "shift", "code", "ids", "digests"])


def _sent(width: int, owners: int):
    """Sort rows (id, digest) by fingerprint and write one message to each owner."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = _range_starts(width, owners)
        sender, held, rows = TaskContext.get().partitionId() << _SENDER_BITS, [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            digests = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, _DIGEST_BYTES)
            return _messages_of(sender, table["id"].combine_chunks(), digests, width, starts)

        for batch in batches:
            if held and rows + len(batch) > 1 << _SENDER_BITS:
                yield flush()
                sender, held, rows = sender + 1, [], 0
            if len(batch):
                held.append(batch)
                rows += len(batch)
        if held:
            yield flush()
    return send


def _answered(width: int, owners: int):
    """For every sender one bit per fingerprint: whether another sender has it too."""
    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        start = _range_starts(width, owners)[messages["owner"].iloc[0]]
        prints = [start + np.cumsum(golomb_decode(s, n, c))
                  for s, n, c in zip(messages["shift"], messages["count"], messages["code"])]
        _, place, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
        repeated = np.split(times[place] > 1, np.cumsum(messages["count"])[:-1])
        return messages[["sender", "owner"]].assign(bitmap=[np.packbits(r).tobytes() for r in repeated])
    return answer


def _received(width: int):
    """Rows again, each marked as a suspect or not."""
    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, first, ids, digests, bitmap in zip(*(batch.column(c) for c in (
                    "sender", "first", "ids", "digests", "bitmap"))):
                data = digests.as_py()
                prints = _prints(data, width)
                _, place, times = np.unique(prints, return_inverse=True, return_counts=True)
                elsewhere = np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8))[place] > 0
                row = (sender.as_py() << _SENDER_BITS) + first.as_py() + np.arange(len(prints))
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(row), pa.Array.from_buffers(pa.binary(), len(prints), [
                        None, pa.py_buffer((np.arange(len(prints) + 1, dtype=np.int32) * _DIGEST_BYTES).tobytes()),
                        pa.py_buffer(data)]),
                    pa.array((times[place] > 1) | elsewhere)], ["id", "row", "digest", "suspect"])
    return receive


def suspects_marked(rows: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """(id, row, digest, suspect) of rows (id, digest); ``row`` numbers them.

    A row whose digest comes again anywhere is always a suspect.  Fingerprints
    have ``spare_bits`` more bits than it takes to number the rows, and the
    number of owners grows with the root of the rows, so that neither
    the messages of a sender nor the fingerprints at an owner become many.
    A sender names a fingerprint once, however many of its rows share it.
    """
    count = rows.count()
    width = min(62, max(1, count).bit_length() + spare_bits)
    owners = math.isqrt(count) // 64 + 1
    sent = settle(rows.select(F.col("id").cast("long"), "digest").mapInArrow(_sent(width, owners), _MESSAGES))
    answers = (sent.select("sender", "owner", "count", "shift", "code").groupBy("owner")
               .applyInPandas(_answered(width, owners), "sender long, owner int, bitmap binary"))
    return (sent.select("sender", "owner", "first", "ids", "digests").join(settle(answers), ["sender", "owner"])
            .mapInArrow(_received(width), _ROWS))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are the same, byte for byte; a null text counts
    as empty.  Of equal texts the row with the largest id is kept, null being
    the smallest; of rows that also repeat the id, one.  Other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    marked = settle(suspects_marked(docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))))
    suspects = marked.filter("suspect")
    # Stored first, so that adaptive execution can split a large group in the join.
    groups = settle(suspects.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"),
                                                   F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    placed = suspects.join(groups, "digest", "left").select(
        "id", F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"), "digest")
    alone = marked.filter("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return placed.unionByName(alone).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: The query's result in SQL for DuckDB.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_corpus(spark, folder, "documents"))
