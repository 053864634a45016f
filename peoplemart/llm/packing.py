"""Packing of tokenized documents into training sequences of equal attention cost."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peoplemart.llm.sources import read_corpus

SEQUENCE_TOKENS = 2048
POOL_SEQUENCES = 512   # sequences that are filled together
END_OF_DOCUMENT = 1
END_OF_TEXT = "<|endoftext|>"  # one token wherever a text holds it
#: Words with the space before them, numbers, other signs and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def tokenizer(ranks_file: str) -> Callable[[str], list[int]]:
    """A byte-level tokenizer from a file of base64 tokens and their ids.

    ``END_OF_TEXT`` has the id after the last one of the file.  The fast
    library gives up on runs of about a million spaces; such texts go to the slower one,
    which reads the same vocabulary from the ``.json`` file beside this one.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: max(ranks.values()) + 1})

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            slower = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
            return slower.encode(text, add_special_tokens=False).ids
    return encode


def attention_cost(tokens: np.ndarray | int, width: int = SEQUENCE_TOKENS) -> np.ndarray | float:
    """Estimated cost of a piece: linear layers, and attention within the piece.

    The quadratic part is scaled so that it equals the linear part for a
    piece that fills a sequence.
    """
    return tokens + tokens * tokens / width


def pack(lengths: list[int], width: int = SEQUENCE_TOKENS) -> tuple[list[tuple], list[tuple], int]:
    """(placed pieces, pieces left over, sequences filled) for documents of these lengths.

    A piece is (document, start, length), a placed piece also has its
    sequence and offset there.  What exceeds a full sequence is cut off into
    sequences of its own.  The rest goes, longest first, to the sequence of
    lowest cost that has room for it; when none has room for it whole, it is
    cut at the end of the one with the lowest cost.  All sequences are
    filled; fewer than ``width`` tokens are left over.
    """
    placed, rests, full = [], [], 0
    for document, length in enumerate(lengths):
        cut = length - length % width
        for start in range(0, cut, width):
            placed.append((document, start, width, full, 0))
            full += 1
        if length > cut:
            rests.append((document, cut, length - cut))
    open_sequences = sum(r[2] for r in rests) // width
    room = np.full(open_sequences, width)
    cost = np.zeros(open_sequences)
    left = []
    for document, start, length in sorted(rests, key=lambda r: -r[2]):
        while length:
            fits = room >= length
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf))) if len(room) else 0
            if not len(room) or not room[at]:
                left.append((document, start, length))
                break
            part = min(length, int(room[at]))
            placed.append((document, start, part, full + at, width - int(room[at])))
            room[at] -= part
            cost[at] += attention_cost(part, width)
            start, length = start + part, length - part
    return placed, left, full + open_sequences


def _powers_of_two(pieces: list[tuple], first: int) -> list[tuple]:
    """Place leftover pieces in sequences as long as the powers of two that add up to them."""
    total, placed, sequence, offset = sum(p[2] for p in pieces), [], first, 0
    size = 1 << (total.bit_length() - 1) if total else 0
    for document, start, length in pieces:
        while length:
            part = min(length, size - offset)
            placed.append((document, start, part, sequence, offset))
            start, length, offset = start + part, length - part, offset + part
            if offset == size:
                total, sequence, offset = total - size, sequence + 1, 0
                size = 1 << (total.bit_length() - 1) if total else 0
    return placed


def _packed(ranks_file: str, width: int, end_id: int):
    def pieces(documents: list[tuple], placed: list[tuple], base: int) -> pa.RecordBatch:
        rows = [(documents[d][0], documents[d][2] + start, length,
                 documents[d][1][4 * start:4 * (start + length)], documents[d][3], base + sequence, offset)
                for d, start, length, sequence, offset in placed]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_file)
        base = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []  # (id, ids as bytes, ids before them, ids of the document)
        held = 0
        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = array("I", encode(text or ""))
                ids.append(end_id)
                pool.append((doc_id, ids.tobytes(), 0, len(ids)))
                held += len(ids)
                if held >= POOL_SEQUENCES * width:
                    placed, left, used = pack([len(p[1]) // 4 for p in pool], width)
                    yield pieces(pool, placed, base)
                    base += used
                    pool = [(pool[d][0], pool[d][1][4 * s:4 * (s + n)], pool[d][2] + s, pool[d][3])
                            for d, s, n in left]
                    held = sum(n for _, _, n in left)
        placed, left, used = pack([len(p[1]) // 4 for p in pool], width)
        yield pieces(pool, placed + _powers_of_two(left, used), base)
    return run


def pack_documents(docs: DataFrame, ranks_file: str | None = None, width: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``width`` tokens.

    Every document (``doc_id``, ``text``) is its text's token ids followed by
    ``end_id``; a null text is empty.  A row is one piece: the document, the
    number of its ids before the piece, the piece's length and ids
    (little-endian unsigned 32-bit numbers), the document's length, and the
    sequence and offset where it lies.

    Each partition fills pools of sequences one after the other and carries
    what is left over into the next, so a task holds one pool at a time and
    nothing is shuffled.  Only the last tokens of a partition make short
    sequences, whose lengths are powers of two and need no padding.
    Sequence numbers are unique but not consecutive.  Documents that share an
    id are packed separately; other columns are ignored.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names, and must exist on every worker.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packed(path, width, end_id), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids in place of them."""
    return (pack_documents(read_corpus(spark, folder, "documents"))
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
