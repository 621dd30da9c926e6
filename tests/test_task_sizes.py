"""Steps over whole reading tables keep their tasks even and small."""

import pytest

from sensorcast.operators.readings import completeness, last_readings
from sensorcast.operators.windows import add_window_features


@pytest.fixture(scope="module")
def air(spark):
    """Made-up readings of three stations, one of them delivered twice."""
    rows = [(s, i, i, float(i) if i % 4 else None, None, 1.0, "Town", "Land") for s in "ABC" for i in range(6)]
    columns = "station string, seq long, hour int, aqi double, pm25 double, pm10 double, city string, country string"
    return spark.createDataFrame(rows + rows[-2:], columns).selectExpr(
        "station", "seq", "make_timestamp_ntz(2024, 1, 1, hour, 0, 0) AS timestamp", "aqi", "pm25", "pm10", "city", "country")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_features_keep_the_number_of_tasks_of_a_shuffle(spark, air):
    out = add_window_features(air, ("station",), ("aqi",), (1,), (2,), (1,))
    assert out.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_completeness_sorts_no_text(air):
    out = completeness(air)
    assert "SortAggregate" not in _plan(out)
    assert {(r["station"], r["rows"], r["null_cells"]) for r in out.collect()} == {(s, 6, 8) for s in "ABC"}


def test_last_readings_drop_copies_in_order(air):
    out = last_readings(air, 3)
    assert "Aggregate" not in _plan(out)
    found = sorted((r["station"], r["position"], r["seq"]) for r in out.collect())
    assert found == [(s, i, 6 - i) for s in "ABC" for i in (1, 2, 3)]
