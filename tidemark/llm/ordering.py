"""Places of rows in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

_PART_BITS = 33


def numbered(rows: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Add ``name``, each row's place in the order of the columns ``order`` (nulls first), from 0 without gaps.

    Tasks sort ranges of rows; only one row for each range is numbered together.
    Equal rows get their places in any order.
    """
    row = F.monotonically_increasing_id()
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, row), "numbered_rows")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(F.shiftright(name, _PART_BITS).alias("range")).count()
              .select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    inside = F.col(name).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return (placed.withColumn("range", F.shiftright(name, _PART_BITS)).join(F.broadcast(ranges), "range")
            .withColumn(name, F.col("before") + inside).drop("range", "before"))
