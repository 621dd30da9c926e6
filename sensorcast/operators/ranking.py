"""Number all rows of a table in order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.workspace import saved


def numbered(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add each row's place, from 1, in the order of all rows.

    Spark deals the rows to tasks by range and each task sorts its own, so a
    place is the number of rows in earlier ranges plus that within its range.
    Rows that ``order`` leaves equal get different places in any order.
    """
    rows = F.struct(*df.columns).alias("row")
    placed = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order).select(rows, F.monotonically_increasing_id().alias("at")),
        "ranking",
    )
    part = F.shiftright("at", 33)  # a row's partition; the lower bits count within it
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = placed.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("part")).select("row.*", place.cast("long").alias(name))
