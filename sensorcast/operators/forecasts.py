"""Views over the forecast and alert logs used by monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.bands import band_label
from sensorcast.functions.formulas import mean_of_present
from sensorcast.functions.times import hours_between
from sensorcast.operators.alerts import HORIZON_COLUMNS, distinct_forecasts

SUMMARY_DAYS = ((24, "Tomorrow (24h)"), (48, "Day 2 (48h)"), (72, "Day 3 (72h)"))


def _average(df: DataFrame) -> F.Column:
    return mean_of_present(*[F.col(c) for c in HORIZON_COLUMNS])


def forecast_log_view(forecast_log: DataFrame, n: int = 100, keys=("station",)) -> DataFrame:
    """The ``n`` newest forecasts per station; position 1 is the newest.

    Repeated rows share their ``dense_rank``, so the per-partition group
    limit trims each station to ``n`` ranks before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc(), F.col("run_id").desc())
    ranked = forecast_log.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    distinct = ranked.dropDuplicates()
    w2 = Window.partitionBy(*keys).orderBy(
        F.col("timestamp").desc(), F.col("run_id").desc(), *[F.col(c).desc_nulls_last() for c in
                                                              ("predicted_aqi_24h", "predicted_aqi_48h",
                                                               "predicted_aqi_72h", "model_used",
                                                               "model_timestamp", "current_aqi")]
    )
    return (
        distinct.withColumn("position", F.row_number().over(w2))
        .filter(F.col("position") <= n)
        .select(
            "run_id", "station", "timestamp", *HORIZON_COLUMNS, "model_used", "model_timestamp", "current_aqi",
            _average(distinct).alias("predicted_aqi_3day_avg"),
            F.col("position").cast("int").alias("position"),
        )
    )


def alert_log_view(alerts: DataFrame, n: int = 50, keys=("station",)) -> DataFrame:
    """The ``n`` newest alerts per station, newest first; ties go by level, then message, both descending."""
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc() for c in ("timestamp", "run_id", "rule_order", "level", "message")]
    )
    return (
        alerts.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(
            "station", "run_id", "timestamp", "rule_order", "level", "day", "message", "recommendation",
            "severity", F.col("position").cast("int").alias("position"),
        )
    )


def forecast_freshness(forecast_log: DataFrame, as_of: str, keys=("station",)) -> DataFrame:
    """Per station: last forecast time, fractional hours since it, and forecast count."""
    per = distinct_forecasts(forecast_log).groupBy(*keys).agg(
        F.max("timestamp").alias("last_forecast"), F.count(F.lit(1)).alias("forecasts")
    )
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return per.select(
        *keys, "last_forecast", hours_between(as_of_ts, F.col("last_forecast")).alias("hours_since"), "forecasts"
    )


def forecast_deltas(forecast_log: DataFrame, keys=("station",)) -> DataFrame:
    """Each station's latest forecast against its current reading, with a short model name."""
    rest = [c for c in forecast_log.columns if c not in keys]
    latest = forecast_log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct("timestamp", "run_id")).alias("r")
    ).select(*keys, "r.*")
    avg = _average(latest)
    return latest.select(
        *keys,
        "timestamp",
        "current_aqi",
        avg.alias("average_aqi"),
        (avg - F.col("current_aqi")).alias("avg_delta"),
        "predicted_aqi_24h",
        (F.col("predicted_aqi_24h") - F.col("current_aqi")).alias("delta_24h"),
        F.replace(F.col("model_used"), F.lit("_MultiOutput"), F.lit("")).alias("model_name"),
        "model_timestamp",
    )


def forecast_summary(forecast_log: DataFrame) -> DataFrame:
    """One row per forecast and horizon with its day label, value and band label."""
    forecasts = distinct_forecasts(forecast_log)
    entries = F.array(
        *[
            F.struct(F.lit(h).alias("horizon_hours"), F.lit(day).alias("day"), F.col(c).alias("aqi"))
            for (h, day), c in zip(SUMMARY_DAYS, HORIZON_COLUMNS)
        ]
    )
    return forecasts.select(
        "run_id", "station", "timestamp", _average(forecasts).alias("average_aqi"), "current_aqi",
        "model_used", "model_timestamp", F.inline(entries),
    ).select(
        "run_id", "station", "timestamp", F.col("horizon_hours").cast("int").alias("horizon_hours"), "day",
        "aqi", band_label(F.col("aqi")).alias("category"), "average_aqi", "current_aqi", "model_used",
        "model_timestamp",
    )
