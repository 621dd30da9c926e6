"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``air_readings.parquet``, ``weather_readings.parquet``, ...) and returns a
DataFrame.  Queries that write (ingest, snapshots, logs, registry, streams)
do so in a fresh folder under the session's shared checkpoint directory and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.explain import linear as xl
from sensorcast.functions.bands import band_color, band_label, band_name
from sensorcast.functions.formulas import mean_of_present
from sensorcast.models.linear import BASELINE, coefficient_table
from sensorcast.functions.times import parse_reading_time
from sensorcast.operators import forecasts as fc
from sensorcast.operators import profile, readings, registry
from sensorcast.operators.accuracy import forecast_accuracy as _forecast_accuracy
from sensorcast.operators.catalog import resolve_snapshot, snapshot_retention as _snapshot_retention
from sensorcast.operators.correlation import correlations
from sensorcast.operators.features import FEATURES, HORIZON_LABELS, build_features as _build_features
from sensorcast.operators.features import features_from_joined, newest_features
from sensorcast.operators.join import JOINED_COLUMNS, join_nearest_hour as _join_nearest_hour
from sensorcast.operators.prepare import (
    align_features as _align_features,
    feature_names,
    fit_means,
    fit_means_and_scaler,
    impute_mean as _impute_mean,
    sample_rows as _sample_rows,
    sanitize_values as _sanitize_values,
    select_features as _select_features,
    split_train_test as _split_train_test,
    standardize as _standardize,
    training_rows as _training_rows,
)
from sensorcast.sources.compact import compact
from sensorcast.sources.payloads import AIR_ROWS, flatten_air_payloads, flatten_weather_payloads
from sensorcast.sources.store import append, append_if_any, copy_table, ingest
from sensorcast.sources.store import read_feature_snapshot as _read_snapshot
from sensorcast.sources.store import write_feature_snapshot as _write_snapshot
from sensorcast.sources.tables import FORECAST_LOG, read_table, table_path
from sensorcast.workspace import new_run_dir, saved

LOOKBACK_AS_OF = "2024-07-01 00:00:00"
FRESHNESS_AS_OF = "2025-01-01 00:00:00"
INFERENCE_AS_OF = "2025-01-01 00:00:00"


def _air(spark, root):
    return read_table(spark, root, "air_readings")


def _weather(spark, root):
    return read_table(spark, root, "weather_readings")


def _features(spark, root):
    return _build_features(_air(spark, root), _weather(spark, root))


def _newest_features(spark, root):
    """Each station's newest row of the feature table."""
    return newest_features(_join_nearest_hour(_air(spark, root), _weather(spark, root), dedupe=True))


def _features_read_often(spark, root):
    """The feature table for jobs that compute it more than once: the feeds are joined once."""
    return features_from_joined(saved(_join_nearest_hour(_air(spark, root), _weather(spark, root), dedupe=True), "joined"))


# ---- scans, sources and sinks -------------------------------------------------

def scan_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every stored air reading with its declared types."""
    return _air(spark, root)


def time_range(spark: SparkSession, root: str) -> DataFrame:
    """Air readings of the week ending 2024-07-01 00:00, both ends inclusive."""
    return readings.time_range(_air(spark, root), LOOKBACK_AS_OF, 7)


def scan_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return readings.scan_latest_batch(_air(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored air readings plus freshly flattened payload rows, by column name."""
    fresh, _ = flatten_air_payloads(read_table(spark, root, "air_payloads"))
    return readings.union_batches(_air(spark, root), fresh).select(*readings.AIR_COLUMNS)


def _ingest(spark, root, kind):
    work = new_run_dir(spark, f"ingest_{kind}")
    flatten = flatten_air_payloads if kind == "air" else flatten_weather_payloads
    rows, rejects = flatten(read_table(spark, root, f"{kind}_payloads"))
    ingest(rows, rejects, f"{work}/{kind}_readings", f"{work}/quarantine_{kind}")
    return spark.read.parquet(f"{work}/{kind}_readings")


def ingest_air_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flatten air payloads, append them to a raw table (rejects to quarantine), read it back."""
    return _ingest(spark, root, "air")


def ingest_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "weather")


def write_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table as a snapshot next to a copy of the catalog; return the catalog."""
    work = new_run_dir(spark, "feature_snapshot")
    copy_table(spark, table_path(root, "feature_catalog"), f"{work}/feature_catalog", "feature_catalog")
    return _write_snapshot(spark, _features(spark, root), f"{work}/features", f"{work}/feature_catalog")


def read_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The catalog entry a load resolves to (newest overall)."""
    return resolve_snapshot(read_table(spark, root, "feature_catalog"))


def snapshot_retention(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot_retention(read_table(spark, root, "feature_catalog"))


# ---- readings ---------------------------------------------------------------

def series_positions(spark: SparkSession, root: str) -> DataFrame:
    return readings.series_positions(_air(spark, root))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    return readings.latest_reading(_air(spark, root))


def last_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.last_readings(_air(spark, root), 168)


def dedupe_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    out = readings.dedupe_hourly(_air(spark, root))
    return out.select("station", "bucket", "seq", "timestamp", "aqi", "pm25", "pm10", "city", "country", "readings")


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return readings.completeness(_air(spark, root))


def parse_weather_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather times; unreadable ones are also written to a quarantine table."""
    weather = _weather(spark, root)
    append(readings.unreadable_weather_times(weather), f"{new_run_dir(spark, 'weather_times')}/quarantine")
    return readings.parse_weather_times(weather)


def band_name_query(spark: SparkSession, root: str) -> DataFrame:
    air = readings.distinct_readings(_air(spark, root))
    return air.select("station", "seq", "aqi", band_name(F.col("aqi")).alias("band_name"))


def band_label_color(spark: SparkSession, root: str) -> DataFrame:
    air = readings.distinct_readings(_air(spark, root))
    return air.select("station", "seq", "aqi", band_label(F.col("aqi")).alias("label"),
                      band_color(F.col("aqi")).alias("color"))


def join_nearest_hour(spark: SparkSession, root: str) -> DataFrame:
    return _join_nearest_hour(_air(spark, root), _weather(spark, root))


# ---- features -----------------------------------------------------------------

def build_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def station_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Each station's newest joined reading, its band, and its change against the 24-row mean."""
    return _newest_features(spark, root).select(
        "station", "timestamp", "aqi", band_label(F.col("aqi")).alias("band_label"),
        F.col("aqi_rolling_mean_24").alias("aqi_mean_24"),
        (F.col("aqi") - F.col("aqi_rolling_mean_24")).alias("delta_24"),
        "temperature", "humidity", "pressure", "wind_speed",
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(_features(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.feature_summary(_features_read_often(spark, root))


def feature_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.feature_summary_approx(_features(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return _select_features(_features(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return _training_rows(_features(spark, root))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with missing features filled by their means."""
    rows = _training_rows(_features_read_often(spark, root))
    return _impute_mean(rows, fit_means(rows, feature_names(rows)))


def sanitize_values(spark: SparkSession, root: str) -> DataFrame:
    return _sanitize_values(_features(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Training rows, imputed, each feature with mean 0 and population deviation 1."""
    rows = _training_rows(_features_read_often(spark, root))
    means, scaler = fit_means_and_scaler(rows, feature_names(rows))
    return _standardize(_impute_mean(rows, means), scaler)


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    return _split_train_test(_training_rows(_features(spark, root))).select("station", "seq", "split")


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return _sample_rows(_features_read_often(spark, root), 100, 42).select("station", "seq")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows as arrays in the best registered model's feature order."""
    best = registry.best_model(read_table(spark, root, "model_registry")).first()
    if best is None:
        raise ValueError("no registered model has a test_overall_rmse")
    aligned = _align_features(_features(spark, root), list(best["feature_columns"]), best["num_features"])
    return aligned.select("station", "seq", F.lit(best["model_file"]).alias("model_file"), "feature_values",
                          F.col("num_features").cast("int").alias("num_features"))


# ---- scoring ------------------------------------------------------------------

def _sanitized(spark, root):
    return _sanitize_values(_features(spark, root))


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Three horizon forecasts per feature row from the fixed linear baseline."""
    return BASELINE.score(_sanitized(spark, root), keep=["station", "seq"])



# ---- training -----------------------------------------------------------------

def _train_frame(spark, root):
    """All training rows with gaps filled, the feature names and the means that fill them."""
    rows = _training_rows(_features(spark, root))
    feats = feature_names(rows)
    train = rows.select("station", "seq", *feats, *HORIZON_LABELS).persist()
    means = fit_means(train, feats)
    return _impute_mean(train, means), feats, means


def _tree_importances(spark, forecaster) -> DataFrame:
    rows = []
    for h, m in forecaster.models.items():
        imp = m.featureImportances.toArray()
        rows += [(h, f, float(v)) for f, v in zip(forecaster.features, imp)]
    return spark.createDataFrame(rows, "horizon string, feature string, importance double")


# ---- explanations -------------------------------------------------------------

def explain_linear(spark: SparkSession, root: str) -> DataFrame:
    return xl.explain_linear(_sanitized(spark, root), BASELINE)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return xl.feature_importance(explain_linear(spark, root))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return xl.top_features(feature_importance(spark, root))


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    attributions = explain_linear(spark, root)
    return xl.attribution_summary(attributions, xl.feature_importance(attributions))


def attribution_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return xl.attribution_breakdown(xl.linear_attributions(_sanitized(spark, root), BASELINE))


def explain_any_model(spark: SparkSession, root: str) -> DataFrame:
    """Kernel Shapley estimates for 20 sampled feature rows against 50 background rows."""
    from sensorcast.explain.kernel import explain_any_model as _kernel

    rows = _sanitize_values(_features_read_often(spark, root))
    feats = feature_names(rows)
    explained = saved(_sample_rows(rows, 20, 42), "explained")
    background = saved(_sample_rows(rows, 50, 7), "background")
    return _kernel(explained, background, lambda df, keep: BASELINE.score(df, keep=keep), feats)


# ---- alerts and forecast monitoring -------------------------------------------

def _log(spark, root):
    return read_table(spark, root, "forecast_log")


def forecast_log_view(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_log_view(_log(spark, root), 100)


def forecast_freshness(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_freshness(_log(spark, root), FRESHNESS_AS_OF)


def forecast_deltas(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_deltas(_log(spark, root))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_summary(_log(spark, root))


# ---- registry -----------------------------------------------------------------

def _registry(spark, root):
    return read_table(spark, root, "model_registry")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    return registry.best_model(_registry(spark, root))


def latest_model(spark: SparkSession, root: str) -> DataFrame:
    return registry.latest_model(_registry(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return registry.model_leaderboard(_registry(spark, root))


def model_retention(spark: SparkSession, root: str) -> DataFrame:
    return registry.model_retention(_registry(spark, root), 3, protect_best=False)


def version_fields(spark: SparkSession, root: str) -> DataFrame:
    return registry.version_fields(_registry(spark, root))


# ---- composite jobs -----------------------------------------------------------


# ---- streaming ----------------------------------------------------------------


# ---- upkeep and checks of forecasts and readings ------------------------------

def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the logged forecasts by model family, month and horizon."""
    return _forecast_accuracy(_log(spark, root), _air(spark, root))


def compact_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both reading tables by date without redelivered rows; returns rows read and kept per date."""
    work = new_run_dir(spark, "compact_readings")
    air = compact(_air(spark, root), F.col("timestamp"), f"{work}/air_readings")
    weather = compact(_weather(spark, root), parse_reading_time(F.col("timestamp")), f"{work}/weather_readings")
    return air.select(F.lit("air").alias("feed"), "*").unionAll(weather.select(F.lit("weather").alias("feed"), "*"))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of all features with each other and with the three labels."""
    columns = [*FEATURES, *HORIZON_LABELS]
    return correlations(saved(_features(spark, root).select(*columns), "feature_correlation"), columns)
