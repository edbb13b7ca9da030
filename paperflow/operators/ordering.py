"""Positions of rows in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperflow.session import ensure_reliable_checkpoints

# Bits of monotonically_increasing_id that count rows within a partition.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str = "at") -> DataFrame:
    """``rows`` with their position (0, 1, ...) in the given order, stored in the checkpoint folder.

    Rows are sorted in ranges, so no task sees more than its range.  Only the number of rows in
    each range is summed up in one place.  Rows that are equal in ``order`` are numbered in any order.
    """
    ensure_reliable_checkpoints(rows.sparkSession)
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(name, F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(name, ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    bases = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
             .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    return (placed.withColumn("_part", part).join(F.broadcast(bases), "_part")
            .withColumn(name, F.col("_base") + F.col(name).bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop("_part", "_base"))
