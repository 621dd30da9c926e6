"""Window features computed on Arrow batches equal those of Spark's window functions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.operators.features import (
    MEASURES,
    _window_features,
    features_from_joined,
    newest_features,
    series_window,
    window_feature_columns,
)
from sensorcast.operators.readings import latest_reading


@pytest.mark.parametrize("batch", ["7", "90", "10000"])
def test_equals_window_functions(spark, batch):
    # Made-up series, some shorter than a frame, with gaps, zeros and odd numbers.
    draw, rows = np.random.default_rng(1), []
    for station, n in (("a", 1), (None, 30), ("b", 75), ("c", 400), ("d", 5)):
        for i in range(n):
            values = [None if draw.random() < (0.5 if 100 < i < 200 else 0.03) else float(draw.integers(0, 9)) for _ in MEASURES]
            rows.append((station, i, *values))
    rows[60] = (*rows[60][:2], *[float("nan"), float("inf")] * 3, 1.0)
    df = spark.createDataFrame(rows, "station string, seq long, " + ", ".join(f"{m} double" for m in MEASURES))
    df = df.withColumn("timestamp", F.timestamp_seconds(F.col("seq") / 2).cast("timestamp_ntz")).repartition(3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found = [_window_features(df, ("station",)), df.select("*", *window_feature_columns(series_window()))]
        found = [sorted(map(repr, f.select(sorted(f.columns)).collect())) for f in found]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert found[0] == found[1]


@pytest.mark.parametrize("batch", ["7", "90", "10000"])
def test_newest_features_are_those_of_the_whole_table_and_leave_the_others_behind(spark, batch):
    # Made-up series: one ends with a long gap, one has no index at all.
    rows = [(s, i, None if s == "none" or s == "gap" and i > 60 else float(i % 9), *[1.0 * (i % 7)] * 6, "x", "y")
            for s, n in (("gap", 200), ("none", 20), ("one", 1), ("long", 300)) for i in range(n)]
    df = spark.createDataFrame(rows, "station string, seq long, " + ", ".join(f"{m} double" for m in MEASURES)
                               + ", city string, country string")
    df = df.withColumn("timestamp", F.timestamp_seconds(F.col("seq") * 3600).cast("timestamp_ntz")).repartition(3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found, wanted = (sorted(f.collect()) for f in (newest_features(df), latest_reading(features_from_joined(df))))
        left = _window_features(df, ("station",), newest_only=True).count()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert [r["station"] for r in found] == ["gap", "long", "one"] and list(map(repr, found)) == list(map(repr, wanted))
    assert left <= len(rows) / 7
