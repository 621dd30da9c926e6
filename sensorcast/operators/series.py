"""Splitting very long series into chunks so no task holds a whole series.

Most stations have a few thousand readings a year, but one station may hold
a large share of all rows.  Window work partitioned by station alone would
put that station in one task.  Here a *hot* series (more than
``rows_per_chunk`` rows) is cut into consecutive time chunks of roughly
``rows_per_chunk`` rows; every other series is a single chunk 0.

The cut uses only small tables: a per-station count (a partial
aggregation), a per-(station, slice) count for hot stations, and the chunk
map built from it.  Their size is bounded by the number of hot stations
times the slices per station, and is checked before broadcasting.
Every chunk of a hot series holds at least ``min_chunk_rows`` rows, so
window code only ever needs context from the neighbouring chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.times import epoch_hour

DEFAULT_ROWS_PER_CHUNK = 1_000_000
SLICES_PER_CHUNK = 4
BROADCAST_ROW_LIMIT = 2_000_000


@dataclass
class Chunked:
    """Rows with a ``_chunk`` column, plus per-chunk row counts and starting positions."""

    rows: DataFrame
    chunks: DataFrame  # keys, _chunk, _rows, _offset, _last_chunk; hot stations only


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def chunk_series(df: DataFrame, keys=("station",), ts: str = "timestamp",
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, min_chunk_rows: int = 96) -> Chunked:
    """Assign each row a chunk of its series; hot series get several time-ordered chunks."""
    hour = epoch_hour(F.col(ts))
    per_series = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(hour).alias("_h0"), F.max(hour).alias("_h1")
    )
    hot = per_series.filter(F.col("_n") > rows_per_chunk).persist()
    n_hot = hot.count()
    spark = df.sparkSession
    if n_hot == 0:
        hot.unpersist()
        empty = spark.createDataFrame([], df.select(*keys).schema.add("_chunk", "long").add("_rows", "long")
                                      .add("_offset", "long").add("_last_chunk", "long"))
        return Chunked(df.withColumn("_chunk", F.lit(0).cast("long")), empty)
    # Time slices of about rows_per_chunk / SLICES_PER_CHUNK rows on average.
    slice_hours = F.greatest(
        F.lit(1).cast("long"),
        F.floor((F.col("_h1") - F.col("_h0") + 1) * F.lit(rows_per_chunk / SLICES_PER_CHUNK) / F.col("_n")).cast("long"),
    )
    hot_w = hot.select(*keys, "_h0", slice_hours.alias("_width"))
    with_slice = df.join(_maybe_broadcast(hot_w, n_hot), list(keys), "left").withColumn(
        "_slice", F.when(F.col("_width").isNotNull(), F.floor((hour - F.col("_h0")) / F.col("_width")).cast("long"))
    )
    slices = with_slice.filter(F.col("_slice").isNotNull()).groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_c")
    )
    # Consecutive slices are grouped until about rows_per_chunk rows; a group
    # smaller than min_chunk_rows joins the group before it (or after it, at the start).
    ws = Window.partitionBy(*keys).orderBy("_slice")
    groups = slices.withColumn(
        "_g", F.floor(F.coalesce(F.sum("_c").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                      / F.lit(rows_per_chunk)).cast("long")
    )
    sizes = groups.groupBy(*keys, "_g").agg(F.sum("_c").alias("_gs"))
    wg = Window.partitionBy(*keys).orderBy("_g")
    merged = sizes.withColumn(
        "_chunk",
        F.greatest(F.sum(F.when(F.col("_gs") >= min_chunk_rows, 1).otherwise(0)).over(
            wg.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1)).cast("long") - 1,
    )
    slice_map = groups.join(merged.select(*keys, "_g", "_chunk"), [*keys, "_g"]).select(*keys, "_slice", "_chunk")
    n_slices = slice_map.persist().count()
    rows = with_slice.join(_maybe_broadcast(slice_map, n_slices), [*keys, "_slice"], "left").withColumn(
        "_chunk", F.coalesce(F.col("_chunk"), F.lit(0).cast("long"))
    ).drop("_slice", "_width", "_h0")
    chunk_rows = slice_map.join(slices, [*keys, "_slice"]).groupBy(*keys, "_chunk").agg(F.sum("_c").alias("_rows"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunk_rows.select(
        *keys, "_chunk", "_rows",
        F.coalesce(F.sum("_rows").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.max("_chunk").over(Window.partitionBy(*keys)).alias("_last_chunk"),
    )
    return Chunked(rows, chunks)


def chunk_window(keys=("station",), order=("timestamp", "seq")):
    return Window.partitionBy(*keys, "_chunk").orderBy(*order)


def positions(df: DataFrame, keys=("station",), order=("timestamp", "seq"),
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Row position 1, 2, ... within each series, computed per chunk plus the chunk's offset."""
    ch = chunk_series(df, keys, order[0], rows_per_chunk)
    n_chunks = ch.chunks.persist().count()
    local = F.row_number().over(chunk_window(keys, order))
    out = ch.rows.withColumn("_local", local).join(
        _maybe_broadcast(ch.chunks.select(*keys, "_chunk", "_offset"), n_chunks), [*keys, "_chunk"], "left"
    )
    return out.withColumn("position", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_local", "_offset", "_chunk"
    )
