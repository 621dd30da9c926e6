"""Sinks: raw reading tables, quarantine, feature snapshots, logs and registry.

Tables are Parquet folders under a caller-given root.  Appends add files;
a snapshot rewrite replaces only that snapshot's folder.  Catalog and
registry rows are appended only after the data they describe is written,
so a reader never sees an entry without its data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.catalog import resolve_snapshot
from sensorcast.sources.tables import FEATURE_CATALOG, MODEL_REGISTRY, SCHEMAS


def append(df: DataFrame, path: str, partition_by=None) -> None:
    """Append rows to the Parquet table at ``path``, creating it if absent."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with ``schema``; an empty typed frame when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def ingest(readings: DataFrame, rejects: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append flattened readings to their raw table and rejected payloads to quarantine."""
    append(readings, table_path)
    append(rejects, quarantine_path)


def append_if_any(df: DataFrame, path: str) -> bool:
    """Append ``df`` unless it is empty; returns whether anything was written."""
    if df.isEmpty():
        return False
    append(df, path)
    return True


def snapshot_name(now: dt.datetime) -> str:
    return "features_" + now.strftime("%Y%m%d_%H%M")


def write_feature_snapshot(spark: SparkSession, features: DataFrame, store_dir: str, catalog_path: str,
                           name: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Write ``features`` as a named snapshot, then append its catalog row.

    The row count is observed during the write itself (no second pass).
    Writing an existing name replaces that snapshot's data.  Returns the
    catalog after the append.
    """
    now = now or dt.datetime.now()
    name = name or snapshot_name(now)
    filename = f"{name}.parquet"
    obs = Observation("snapshot")
    observed = features.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").parquet(f"{store_dir}/{filename}")
    rows = obs.get["rows"]
    entry = spark.createDataFrame(
        [(name, filename, now, int(rows), len(features.columns), list(features.columns))], FEATURE_CATALOG
    )
    append(entry, catalog_path)
    return read_or_empty(spark, catalog_path, FEATURE_CATALOG)


def read_feature_snapshot(spark: SparkSession, catalog: DataFrame, store_dir: str,
                          name: str | None = None) -> DataFrame | None:
    """Load the snapshot the catalog resolves (newest of a name, or newest overall); None if none."""
    row = resolve_snapshot(catalog, name).first()
    if row is None:
        return None
    return spark.read.parquet(f"{store_dir}/{row['filename']}")


def registry_row(spark: SparkSession, model_name: str, created_at: dt.datetime, feature_columns: list[str],
                 metrics: dict[str, float], scaler: bool = False) -> DataFrame:
    """One registry row: files named after the family and the minute version."""
    version = created_at.strftime("%Y%m%d_%H%M")
    values = {
        "model_name": model_name,
        "model_file": f"{model_name}_{version}.joblib",
        "scaler_file": f"scaler_{version}.joblib" if scaler else None,
        "created_at": created_at,
        "feature_columns": list(feature_columns),
        "num_features": len(feature_columns),
        **{k: (None if v is None else float(v)) for k, v in metrics.items()},
    }
    return spark.createDataFrame([tuple(values.get(f.name) for f in MODEL_REGISTRY.fields)], MODEL_REGISTRY)


def copy_table(spark: SparkSession, src: str, dest: str, name: str) -> None:
    """Copy a stored table into a working location with its declared schema."""
    spark.read.schema(SCHEMAS[name]).parquet(src).write.mode("overwrite").parquet(dest)
