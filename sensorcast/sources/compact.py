"""Raw reading tables rewritten by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(readings: DataFrame, time: Column, path: str) -> DataFrame:
    """Write ``readings`` without redelivered rows to ``path``, partitioned by the date of ``time``.

    All columns stay as they are.  Rows whose ``time`` is null lie under a null
    date.  Large dates are split over several files, small ones share a task.
    Returns per date the rows read and kept and the stations kept.
    """
    dated = readings.withColumn("date", time.cast("date"))
    dated.dropDuplicates(["seq"]).hint("rebalance", F.col("date")).write.partitionBy("date").parquet(path)
    stored = readings.sparkSession.read.schema(dated.schema).parquet(path)
    kept = stored.groupBy("date").agg(F.count("*").alias("rows_kept"), F.countDistinct("station").alias("stations"))
    read = dated.groupBy(F.col("date").alias("read_date")).agg(F.count("*").alias("rows_read"))
    return read.join(kept, F.col("read_date").eqNullSafe(F.col("date"))).select(
        "date", "rows_read", "rows_kept", "stations")
