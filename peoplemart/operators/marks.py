"""A small filter that tells which rows can have a partner, before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 19  # log2 of the most 64-bit words that every task gets


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is surely none of ``keys``, and the rows whose key may be one.

    Each of ``keys``, a table of one column, marks one of 32 million places,
    and rows are looked up where they are read.  A place can be marked by
    another key, so the second part holds some rows too many, more of them the
    more keys there are, but it never lacks one.
    """
    def word(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - WORD_BITS)

    def bit(value: Column) -> Column:
        return F.xxhash64(value).bitwiseAND(63).cast("int")

    known = F.col(keys.columns[0])
    marks = F.broadcast(keys.groupBy(word(known).alias("_marked_word"))
                        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(known))).alias("_marks")))
    placed = df.withColumns({"_word": word(key), "_bit": bit(key)})
    marked = (F.col("_word") == F.col("_marked_word")) & (F.getbit("_marks", F.col("_bit")) == 1)
    return (placed.join(marks, marked, "left_anti").select(*df.columns),
            placed.join(marks, marked, "left_semi").select(*df.columns))
