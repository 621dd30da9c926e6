"""Flattening landed service responses into reading rows.

Landed payloads are rows of (station, fetched_at, http_status, body) where
``body`` is the raw JSON text.  Each flattener returns the kept reading rows
and, separately, the rejected payloads with a reason, so that bad responses
are quarantined rather than silently lost.  Fields are read by JSON path with
declared output types: no inference, and malformed text never raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


AIR_ROW_COLUMNS = ("station", "timestamp", "aqi", "pm25", "pm10", "city", "country")
AIR_ROWS = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ("aqi", "pm25", "pm10")]
    + [T.StructField(c, T.StringType()) for c in ("city", "country")]
)
WEATHER_ROW_COLUMNS = ("station", "timestamp", "temperature", "humidity", "pressure", "wind_speed")


def valid_json(body: Column) -> Column:
    """Whether a text is one whole JSON value of any kind, with nothing after it."""
    # Spark's parser ignores what follows a value, so the text is read as part of a list with a known end.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), F.lit("array<string>"),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(listed) == 2) & (F.try_element_at(listed, F.lit(2)) == "end"), F.lit(False))


def _number(c: Column) -> Column:
    return c.try_cast("double")


def _air_reason(status_ok: Column) -> Column:
    return (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("missing body"))
        .when(~valid_json(F.col("body")), F.lit("invalid json"))
        .when(~status_ok, F.lit("status not ok"))
    )


def _field(path: str) -> Column:
    return F.get_json_object(F.col("body"), path)


def flatten_air_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) from landed air-quality responses.

    Kept: HTTP 200 with a JSON object body whose ``status`` is exactly
    ``ok``.  ``aqi`` is ``data.aqi`` as a number (numeric text is cast,
    anything else is NULL); ``pm25``/``pm10`` are ``data.iaqi.<name>.v``,
    NULL when absent.  Fields are read by path, so extra keys, key order and
    unexpected shapes elsewhere in the body do not matter.
    """
    status_ok = F.coalesce(_field("$.status") == F.lit("ok"), F.lit(False))
    parsed = payloads.withColumn("_reason", _air_reason(status_ok))
    readings = parsed.filter(F.col("_reason").isNull()).select(
        "station",
        F.col("fetched_at").alias("timestamp"),
        _number(_field("$.data.aqi")).alias("aqi"),
        _number(_field("$.data.iaqi.pm25.v")).alias("pm25"),
        _number(_field("$.data.iaqi.pm10.v")).alias("pm10"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country"),
    )
    rejects = parsed.filter(F.col("_reason").isNotNull()).select(
        "station", "fetched_at", "http_status", "body", F.col("_reason").alias("reason")
    )
    return readings, rejects


def flatten_weather_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) from landed weather responses.

    Kept: HTTP 200 with a body that is valid JSON.  Measures are ``main.temp``,
    ``main.humidity``, ``main.pressure`` and ``wind.speed``; each is NULL
    when its key or object is absent, as in a body that is no object.
    """
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("missing body"))
        .when(~valid_json(F.col("body")), F.lit("invalid json"))
    )
    parsed = payloads.withColumn("_reason", reason)
    readings = parsed.filter(F.col("_reason").isNull()).select(
        "station",
        F.col("fetched_at").alias("timestamp"),
        _number(_field("$.main.temp")).alias("temperature"),
        _number(_field("$.main.humidity")).alias("humidity"),
        _number(_field("$.main.pressure")).alias("pressure"),
        _number(_field("$.wind.speed")).alias("wind_speed"),
    )
    rejects = parsed.filter(F.col("_reason").isNotNull()).select(
        "station", "fetched_at", "http_status", "body", F.col("_reason").alias("reason")
    )
    return readings, rejects
