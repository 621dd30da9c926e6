"""Queries over the feature-snapshot catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.ranking import numbered


def resolve_snapshot(catalog: DataFrame, name: str | None = None) -> DataFrame:
    """The newest catalog entry, of one exact name or overall (at most one row)."""
    rows = catalog if name is None else catalog.filter(F.col("feature_set_name") == F.lit(name))
    return rows.orderBy(
        F.col("created_at").desc(), F.col("filename").desc(), F.col("feature_set_name").desc()
    ).limit(1)


def snapshot_retention(catalog: DataFrame, keep_last: int = 5) -> DataFrame:
    """Keep flags per snapshot name: the ``keep_last`` most recently written names."""
    latest = catalog.groupBy("feature_set_name").agg(
        F.max_by(F.struct("created_at", "filename"), F.struct("created_at", "filename")).alias("l")
    ).select("feature_set_name", "l.filename", "l.created_at")
    ranked = numbered(latest, F.col("created_at").desc(), F.col("feature_set_name").desc(), name="age_rank")
    ranked = ranked.withColumn("age_rank", F.col("age_rank").cast("int"))
    return ranked.select(
        "feature_set_name", "filename", "created_at", "age_rank", (F.col("age_rank") <= keep_last).alias("keep")
    )
