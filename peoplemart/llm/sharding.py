"""Shards along a Hilbert curve, so that files can be skipped by several columns at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peoplemart.llm.ordering import with_positions
from peoplemart.llm.sources import read_corpus
from peoplemart.session import settle

SHARDS = 24
BITS = 5  # a dimension is cut into 2**BITS cells


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _xor(parts: Sequence[Column]) -> Column:
    return reduce(Column.bitwiseXOR, parts)


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Distance along the Hilbert curve of a point given by cell numbers below ``2**bits``.

    From the highest bit down, the rotations and exchanges that the curve
    makes within each part are undone; the Gray code of what remains,
    interleaved bit by bit, is the distance.
    """
    axes = range(len(cells))

    def undo(axis: int, bit: int) -> Callable[[Column], Column]:
        def step(point: Column) -> Column:
            swap = point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)
            inverted = [point[k].bitwiseXOR(bit - 1) if k == 0 else point[k] for k in axes]
            swapped = [point[k].bitwiseXOR(swap) if axis and k in (0, axis) else point[k] for k in axes]
            return F.when(point[axis].bitwiseAND(bit) != 0, F.array(*inverted)).otherwise(F.array(*swapped))
        return step

    def interleaved(code: Column) -> Column:
        flips = _xor([F.when(code[len(cells) - 1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0)
                      for b in range(1, bits)] or [F.lit(0)])
        return _let(flips, lambda flip: sum(
            F.shiftleft(F.shiftright(code[k].bitwiseXOR(flip), b).bitwiseAND(1).cast("long"),
                        b * len(cells) + len(cells) - 1 - k) for k in axes for b in range(bits)))

    point = F.array(*[c.cast("int") for c in cells])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            point = _let(point, undo(axis, bit))
    gray = _let(point, lambda p: F.array(*[_xor([p[j] for j in range(k + 1)]) for k in axes]))
    return _let(gray, interleaved)


def quantile_values(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts - 1`` values of a column that cut its rows into parts of about equal size.

    Rows are counted per distinct value, and the running count over the
    sorted values shows in which value each quantile falls.  Values are
    compared whole, so texts with a long common beginning are told apart.
    """
    part = "_part"
    counts = settle(df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
                    .repartitionByRange(column).withColumn(part, F.spark_partition_id()))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy(part).agg(F.sum("_rows").alias("_sum"))
              .select(part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
                      F.sum("_sum").over(Window.partitionBy()).alias("_all")))
    upto = F.col("_start") + F.sum("_rows").over(Window.partitionBy(part).orderBy(column))
    reached = (counts.join(F.broadcast(starts), part).withColumn("_upto", upto)
               .filter(F.floor(F.col("_upto") * parts / F.col("_all"))
                       > F.floor((F.col("_upto") - F.col("_rows")) * parts / F.col("_all"))))
    return sorted(r[0] for r in reached.select(column).collect())[:parts - 1]


def along_curve(df: DataFrame, dimensions: Sequence[str], tie_breakers: Sequence[str],
                together: str | None = None, bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``, the distance along the Hilbert curve, and each row's ``position`` by it.

    Every dimension is cut into cells at its own quantiles; null falls into
    the first.  Rows that agree in ``together`` take the smallest distance
    among them, so they follow one another; rows with a null there keep their own.
    """
    cells = [F.coalesce(sum([(F.col(d) >= F.lit(cut)).cast("int") for cut in quantile_values(df, d, 2 ** bits)],
                            F.lit(0)), F.lit(0)) for d in dimensions]
    placed = df.withColumn("curve", hilbert_index(cells, bits))
    order = ["curve", *tie_breakers]
    if together:
        # Stored first, so that adaptive execution can split a hot key in the join.
        first = settle(placed.filter(F.col(together).isNotNull()).groupBy(together)
                       .agg(F.min("curve").alias("_first"), F.count(F.lit(1)).alias("_rows"))
                       .filter("_rows > 1").drop("_rows"))
        placed = (placed.join(first, together, "left")
                  .withColumn("curve", F.coalesce("_first", "curve")).drop("_first"))
        order.insert(1, together)
    return with_positions(placed, *order)


def cut_shards(ordered: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Cut rows with a gapless ``position`` into runs whose row counts differ by one at most.

    Adds ``shard`` and ``slot``, the place within the shard.
    """
    rows = ordered.count()
    shard = F.expr(f"cast(position * {shards} div {max(rows, 1)} as int)")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("position") - start)


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text.

    Documents are ordered by source, language and length, and equal texts
    follow one another.  The texts are read once and never shuffled.  A null
    text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(read_corpus(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")))
    ordered = along_curve(rows, ("source", "lang", "size"), ("doc_id", "source", "lang"), together="text_key")
    return cut_shards(ordered, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
