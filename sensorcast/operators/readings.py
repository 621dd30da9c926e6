"""Operators on raw reading feeds: copies, time order, latest rows, buckets.

Every reading carries a landing sequence number ``seq``; rows that share a
``seq`` are redelivered copies of one reading, so "a repeated seq counts
once" is a drop of duplicates on ``(station, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.operators.series import DEFAULT_ROWS_PER_CHUNK, positions
from sensorcast.functions.times import (
    epoch_hour,
    hour_index_to_timestamp,
    nearest_hour_index,
    parse_reading_time,
)

AIR_COLUMNS = ("station", "seq", "timestamp", "aqi", "pm25", "pm10", "city", "country", "received_at")
WEATHER_MEASURES = ("temperature", "humidity", "pressure", "wind_speed")


def distinct_readings(df: DataFrame, keys=("station",)) -> DataFrame:
    """One row per reading: redelivered copies (same seq) collapse to one."""
    return df.dropDuplicates([*keys, "seq"])


def parse_weather_times(weather: DataFrame) -> DataFrame:
    """Type the weather feed's timestamp text; ``valid`` is false where it cannot be read.

    Copies of one reading collapse to one row.
    """
    parsed = distinct_readings(weather).withColumn("timestamp", parse_reading_time(F.col("timestamp")))
    return parsed.select(
        "station",
        "seq",
        "timestamp",
        F.col("timestamp").isNotNull().alias("valid"),
        *WEATHER_MEASURES,
        "received_at",
    )


def unreadable_weather_times(weather: DataFrame) -> DataFrame:
    """The weather rows whose time text cannot be read, with a reason, for quarantine."""
    return (
        weather.withColumn("parsed", parse_reading_time(F.col("timestamp")))
        .filter(F.col("parsed").isNull())
        .drop("parsed")
        .withColumn(
            "reason",
            F.when(F.col("timestamp").isNull(), F.lit("missing time")).otherwise(F.lit("unreadable time")),
        )
    )


def with_hour_bucket(df: DataFrame, ts: str = "timestamp", name: str = "bucket_hour") -> DataFrame:
    """Add the epoch hour of the nearest hour (half hours to the even hour)."""
    return df.withColumn(name, nearest_hour_index(F.col(ts)))


def dedupe_hourly(air: DataFrame, keys=("station",), ts: str = "timestamp") -> DataFrame:
    """One reading per (station, hour bucket): the last by (timestamp, seq).

    ``readings`` counts the distinct readings that fell in the bucket.  The
    data is hash-partitioned once on (station, bucket); the copy removal and
    the per-bucket choice both reuse that partitioning, and a busy station
    spreads over many buckets, so no task holds a whole station.
    """
    cols = [c for c in air.columns]
    b = with_hour_bucket(air, ts).repartition(*keys, "bucket_hour")
    b = b.dropDuplicates([*keys, "bucket_hour", "seq"])
    order = F.struct(F.col(ts), F.col("seq"))
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    agg = b.groupBy(*keys, "bucket_hour").agg(
        F.max_by(payload, order).alias("kept"), F.count(F.lit(1)).alias("readings")
    )
    return agg.select(
        *keys,
        hour_index_to_timestamp(F.col("bucket_hour")).alias("bucket"),
        "bucket_hour",
        *[F.col(f"kept.{c}").alias(c) for c in cols if c not in keys],
        "readings",
    )


def series_positions(df: DataFrame, keys=("station",), order=("timestamp", "seq"),
                     rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Number each series' distinct readings 1, 2, ... in (timestamp, seq) order.

    A raw feed can hold one very busy station, so long series are split into
    time chunks: each chunk is numbered in its own task and shifted by the
    row count of the chunks before it.
    """
    distinct = distinct_readings(df, keys).select(*keys, "seq", "timestamp")
    if rows_per_chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return distinct.select("*", F.row_number().over(w).cast("long").alias("position"))
    return positions(distinct, keys, order, rows_per_chunk).select(*keys, "seq", "timestamp", "position")


def latest_reading(df: DataFrame, keys=("station",), order=("timestamp", "seq")) -> DataFrame:
    """Each series' newest row by (timestamp, seq); NULL measures are kept as NULL.

    Planned as a partial aggregation, so a very busy station is reduced
    map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    kept = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(kept.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def last_readings(df: DataFrame, n: int = 168, keys=("station",)) -> DataFrame:
    """Each series' ``n`` newest distinct readings; position 1 is the newest.

    ``dense_rank`` gives copies of one reading the same rank, so the
    per-partition group limit still cuts every series to ``n`` ranks before
    the shuffle; copies follow each other after it, and all but the first go.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    ranked = df.withColumn("position", F.dense_rank().over(w)).filter(F.col("position") <= n)
    marked = ranked.withColumn("_before", F.lag("position").over(w))
    return marked.filter(~F.col("position").eqNullSafe(F.col("_before"))).drop("_before")


def time_range(df: DataFrame, as_of: str, lookback_days: int = 7, ts: str = "timestamp") -> DataFrame:
    """Rows with as_of - lookback <= ts <= as_of, both ends inclusive.

    The bounds are literals, so the filter is pushed into the Parquet scan.
    """
    hi = F.lit(as_of).cast("timestamp_ntz")
    lo = hi - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    return df.filter(F.col(ts).between(lo, hi))


def scan_latest_batch(df: DataFrame, received: str = "received_at") -> DataFrame:
    """Rows of the most recent landing batch: the latest clock hour of ``received_at``."""
    hour = epoch_hour(F.col(received))
    latest = df.agg(F.max(hour).alias("_latest_hour"))
    return df.join(F.broadcast(latest), hour == F.col("_latest_hour"), "inner").drop("_latest_hour")


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns a frame lacks are NULL for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def completeness(air: DataFrame, keys=("station",),
                 columns=("timestamp", "aqi", "pm25", "pm10", "city", "country")) -> DataFrame:
    """Per series: rows, NULL cells over ``columns`` and the filled percentage."""
    nulls: Column = sum((F.col(c).isNull().cast("long") for c in columns[1:]),
                        F.col(columns[0]).isNull().cast("long"))
    # Counted before copies collapse, so that a task holds two numbers of a reading instead of all its text.
    counted = distinct_readings(air.select(*keys, "seq", nulls.alias("_nulls")), keys)
    per_station = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("_nulls").alias("null_cells"))
    cells = F.col("rows") * len(columns)
    return per_station.select(
        *keys, "rows", "null_cells",
        (F.lit(100.0) * (F.lit(1.0) - F.col("null_cells") / cells)).alias("completeness_pct"),
    )
