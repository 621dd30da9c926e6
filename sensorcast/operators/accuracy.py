"""How logged forecasts turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.times import nearest_hour_index
from sensorcast.operators.readings import dedupe_hourly
from sensorcast.sources.tables import HORIZONS


def forecast_accuracy(forecast_log: DataFrame, air: DataFrame) -> DataFrame:
    """Errors of all forecasts by model family, month of the forecast and horizon.

    A forecast is compared with the last reading of the hour it was made for.
    Repeated log rows count once, and forecasts without such a reading only
    count as made.
    """
    horizons = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(int(h[:-1])).alias("hours"),
                 F.col(f"predicted_aqi_{h}").alias("predicted")) for h in HORIZONS
    ])).alias("forecast")
    forecasts = forecast_log.dropDuplicates().select(
        "station", "timestamp", "model_used", F.trunc("timestamp", "month").alias("month"), horizons)
    due = nearest_hour_index(F.col("timestamp")) + F.col("forecast.hours")  # whole days keep the hour even or odd
    actual = dedupe_hourly(air.select("station", "seq", "timestamp", "aqi")).select("station", "bucket_hour", "aqi")
    error = F.col("forecast.predicted") - F.col("aqi")
    return (
        forecasts.withColumn("bucket_hour", due).join(actual, ["station", "bucket_hour"], "left")
        .groupBy("model_used", "month", F.col("forecast.horizon").alias("horizon"))
        .agg(F.count("forecast.predicted").alias("forecasts"), F.count(error).alias("scored"),
             F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))
    )
