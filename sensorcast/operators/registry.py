"""Queries over the model registry.

The registry is an append-only table with one row per trained model.  "Exact
repeated rows count once" is a whole-row drop of duplicates.  Ranks over all
models are given by ranges, so no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.ranking import numbered

DEFAULT_METRIC = "test_overall_rmse"


def best_model(registry: DataFrame, metric: str = DEFAULT_METRIC, ascending: bool = True) -> DataFrame:
    """The one model with the best ``metric``; rows without a value are skipped.

    Ties go to the earliest created_at, then the smallest model_file and
    model_name.  An unknown metric raises instead of returning nothing.
    """
    if metric not in registry.columns:
        raise ValueError(f"unknown registry metric: {metric!r}")
    value = F.col(metric).asc() if ascending else F.col(metric).desc()
    return (
        registry.dropDuplicates()
        .filter(F.col(metric).isNotNull())
        .orderBy(value, F.col("created_at").asc(), F.col("model_file").asc(), F.col("model_name").asc())
        .limit(1)
    )


def latest_model(registry: DataFrame, model_name: str | None = None) -> DataFrame:
    """The most recently trained model, optionally of one family."""
    rows = registry if model_name is None else registry.filter(F.col("model_name") == F.lit(model_name))
    return rows.orderBy(
        F.col("created_at").desc(), F.col("model_name").asc(), F.col("model_file").asc(),
        F.col("test_overall_rmse").asc_nulls_last(),
    ).limit(1)


def model_leaderboard(registry: DataFrame) -> DataFrame:
    """All models by test error, falling back to the legacy metric columns."""
    rows = registry.dropDuplicates().select(
        "model_name", "model_file", "created_at",
        F.coalesce("test_overall_rmse", "test_rmse").alias("rmse"),
        F.coalesce("test_overall_r2", "test_r2").alias("r2"),
    )
    ranked = numbered(rows, F.col("rmse").asc_nulls_last(), F.col("created_at"), F.col("model_file"),
                      F.col("model_name"), F.col("r2").asc_nulls_last())
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def model_retention(registry: DataFrame, keep_last: int = 3, protect_best: bool = False,
                    metric: str = DEFAULT_METRIC) -> DataFrame:
    """Keep flags: the ``keep_last`` newest rows across all families, optionally plus the best."""
    rows = registry.dropDuplicates()
    ranked = numbered(rows, F.col("created_at").desc(), F.col("model_file").desc(), F.col("model_name").desc(),
                      name="age_rank").withColumn("age_rank", F.col("age_rank").cast("int"))
    keep = F.col("age_rank") <= keep_last
    if protect_best:
        best = best_model(registry, metric).select(
            F.col("model_file").alias("_bf"), F.col("created_at").alias("_bc"), F.col("model_name").alias("_bn")
        )
        ranked = ranked.join(
            F.broadcast(best),
            (F.col("model_file") == F.col("_bf")) & (F.col("created_at") == F.col("_bc"))
            & (F.col("model_name") == F.col("_bn")),
            "left",
        )
        keep = keep | F.col("_bf").isNotNull()
    return ranked.select("model_name", "model_file", "created_at", "age_rank", keep.alias("keep"))


def version_fields(registry: DataFrame) -> DataFrame:
    """Minute version name, comma-joined feature list and a feature-count check."""
    return registry.dropDuplicates().select(
        "model_file",
        "created_at",
        F.date_format("created_at", "yyyyMMdd_HHmm").alias("version"),
        F.array_join("feature_columns", ",").alias("feature_list"),
        (F.col("num_features") == F.size("feature_columns")).alias("count_ok"),
    )
