"""Pairing air and weather readings that fall in the same hour.

This is a bucket equi-join on (station, nearest hour), not an as-of join:
10:29 and 10:31 round to different hours and do not meet.  Both sides are
hash-partitioned once on (station, bucket); copy removal, the optional
one-per-hour reduction and the join all reuse that partitioning.  A busy
station spreads over its many hours, and AQE splits any skewed bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.times import parse_reading_time
from sensorcast.operators.readings import WEATHER_MEASURES, with_hour_bucket

AIR_SIDE = ("seq", "timestamp", "aqi", "pm25", "pm10", "city", "country")
JOINED_COLUMNS = ("station", "seq", "timestamp", "aqi", "pm25", "pm10", "city", "country",
                  "weather_seq", *WEATHER_MEASURES)


def typed_weather(weather: DataFrame) -> DataFrame:
    """Weather rows with a readable time; time given as text becomes TIMESTAMP_NTZ."""
    if dict(weather.dtypes)["timestamp"] == "string":
        weather = weather.withColumn("timestamp", parse_reading_time(F.col("timestamp")))
    return weather.filter(F.col("timestamp").isNotNull())


def _bucketed(df: DataFrame, keys) -> DataFrame:
    """Rows with a time, dealt by series and hour bucket."""
    b = with_hour_bucket(df.filter(F.col("timestamp").isNotNull()))
    # As the bucket cannot be null, the join need not check it, which would read each time text many times over.
    return b.withColumn("bucket_hour", F.coalesce("bucket_hour", F.lit(0))).repartition(*keys, "bucket_hour")


def _last_of_hour(df: DataFrame, keys) -> DataFrame:
    """The last reading by (timestamp, seq) of each series and hour bucket; of copies any one."""
    rest = [c for c in df.columns if c not in keys]
    last = _bucketed(df, keys).groupBy(*keys, "bucket_hour").agg(
        F.max_by(F.struct(*rest), F.struct("timestamp", "seq")).alias("last"))
    return last.select(*keys, "bucket_hour", "last.*")


def join_nearest_hour(air: DataFrame, weather: DataFrame, keys=("station",), dedupe: bool = False) -> DataFrame:
    """Pair air and weather readings of a station whose times round to the same hour.

    ``weather`` is the raw feed with its time as text.  Without ``dedupe``
    every pair in a bucket is a row (k air and m weather readings give k*m
    rows).  With ``dedupe`` each side first keeps its last reading per
    bucket, so a bucket gives at most one row.
    """
    w = typed_weather(weather)
    air = air.select(*keys, *AIR_SIDE)
    w = w.select(*keys, "seq", "timestamp", *WEATHER_MEASURES)
    if dedupe:
        a, wt = _last_of_hour(air, keys), _last_of_hour(w, keys)
    else:
        a, wt = (_bucketed(side, keys).dropDuplicates([*keys, "bucket_hour", "seq"]) for side in (air, w))
    a = a.select(*keys, "bucket_hour", *AIR_SIDE)
    wt = wt.select(*keys, "bucket_hour", F.col("seq").alias("weather_seq"), *WEATHER_MEASURES)
    joined = a.join(wt, [*keys, "bucket_hour"], "inner")
    return joined.select(*keys, *JOINED_COLUMNS[1:])
