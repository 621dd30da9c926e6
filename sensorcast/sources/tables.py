"""Declared schemas of the stored tables and readers that apply them.

Every read passes an explicit schema, so no job infers types from data and
a missing or empty table still yields a typed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURES = ("aqi", "pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed")
HORIZONS = ("24h", "48h", "72h")
METRIC_NAMES = ("rmse", "mae", "r2")

AIR_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

WEATHER_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FORECAST_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("predicted_aqi_24h", T.DoubleType()),
        T.StructField("predicted_aqi_48h", T.DoubleType()),
        T.StructField("predicted_aqi_72h", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
        T.StructField("model_timestamp", T.StringType()),
        T.StructField("current_aqi", T.DoubleType()),
    ]
)

REGISTRY_METRICS = tuple(
    f"{split}_{h}_{m}"
    for split in ("train", "test")
    for h in ("overall",) + HORIZONS
    for m in METRIC_NAMES
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_file", T.StringType()),
        T.StructField("scaler_file", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("num_features", T.IntegerType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in REGISTRY_METRICS]
    + [T.StructField("test_rmse", T.DoubleType()), T.StructField("test_r2", T.DoubleType())]
)

FEATURE_CATALOG = T.StructType(
    [
        T.StructField("feature_set_name", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("num_features", T.IntegerType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ]
)

STORED_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_file", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("fill_values", T.ArrayType(T.DoubleType())),
        T.StructField("deviations", T.ArrayType(T.DoubleType())),
    ]
    + [
        T.StructField(name, kind)
        for h in HORIZONS
        for name, kind in ((f"intercept_{h}", T.DoubleType()), (f"coefficients_{h}", T.ArrayType(T.DoubleType())))
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("tree_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("horizon", T.StringType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

SCHEMAS = {
    "air_readings": AIR_READINGS,
    "weather_readings": WEATHER_READINGS,
    "air_payloads": PAYLOADS,
    "weather_payloads": PAYLOADS,
    "forecast_log": FORECAST_LOG,
    "model_registry": MODEL_REGISTRY,
    "feature_catalog": FEATURE_CATALOG,
    "stored_models": STORED_MODELS,
    "tree_nodes": TREE_NODES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def scan_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every stored air reading, repeats included, with the declared types."""
    return read_table(spark, root, "air_readings")
