"""Global row numbers of a sorted table, without bringing rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.session import settle

_ROW_BITS = 33  # bits that monotonically_increasing_id gives to the row within a partition


def with_positions(df: DataFrame, *order: str, position: str = "position") -> DataFrame:
    """``df`` with each row's place (from 0, gapless) in the order of the given columns.

    Rows are dealt to partitions by ranges of the order and numbered within
    them; each partition then starts where the rows of those before it end.
    The numbered rows are stored under the checkpoint folder, so a partition
    that is computed again keeps its numbers.  One number per partition is
    broadcast.  Give an order without ties where the places must repeat.
    """
    local = "_local_row"
    ranged = settle(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(local, F.monotonically_increasing_id()))
    part = F.shiftright(local, _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(position, F.col("_start") + F.col(local) - F.shiftleft("_part", _ROW_BITS))
            .drop("_part", "_start", local))
