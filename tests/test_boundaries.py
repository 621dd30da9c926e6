"""Boundary cases of the scalar functions, windows and alert rules on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorcast.functions.bands import band_code, band_color, band_label, band_name
from sensorcast.functions.formulas import mean_of_present, whole_number_text
from sensorcast.functions.times import calendar_columns, parse_reading_time, round_to_hour
from sensorcast.operators.features import features_from_joined, series_window, window_feature_columns
from sensorcast.operators.join import join_nearest_hour
from sensorcast.sources.tables import AIR_READINGS, FORECAST_LOG, WEATHER_READINGS

T = dt.datetime


def test_round_to_hour_ties_to_even(spark):
    rows = [(T(2024, 1, 1, 0, 30),), (T(2024, 1, 1, 1, 30),), (T(2024, 1, 1, 2, 30),),
            (T(2024, 1, 1, 2, 30, 0, 1),), (T(2024, 1, 1, 23, 30),), (T(2024, 1, 1, 10, 29, 59),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(round_to_hour(F.col("ts"))).collect()]
    assert got == [T(2024, 1, 1, 0), T(2024, 1, 1, 2), T(2024, 1, 1, 2), T(2024, 1, 1, 3), T(2024, 1, 2, 0),
                   T(2024, 1, 1, 10)]


def test_round_to_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 2, 40),)], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(round_to_hour(F.col("ts"))).first()[0] == T(2024, 3, 10, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reading_time_text(spark):
    texts = [" 2024-01-02 03:04:05 ", "2024-01-02T03:04:05.123", "2024-01-02 03:04:05.1234567", "N/A", "",
             "2024-02-30 10:00:00", "2024-01-01 25:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("t"))).collect()]
    assert got == [T(2024, 1, 2, 3, 4, 5), T(2024, 1, 2, 3, 4, 5, 123000), None, None, None, None, None, None]


def test_calendar_monday_is_zero(spark):
    df = spark.createDataFrame([(T(2024, 1, 6, 10),), (T(2024, 1, 8, 0),)], "ts timestamp_ntz")
    rows = df.select(*calendar_columns(F.col("ts"))).collect()
    assert (rows[0]["day_of_week"], rows[0]["is_weekend"]) == (5, 1)
    assert (rows[1]["day_of_week"], rows[1]["is_weekend"]) == (0, 0)


@pytest.mark.parametrize(
    "aqi,code,name,label,color",
    [
        (None, None, "moderate", None, None),
        (-1.0, None, "good", "Good", "#00e400"),
        (0.0, None, "good", "Good", "#00e400"),
        (50.0, 0, "good", "Good", "#00e400"),
        (50.5, 1, "moderate", "Moderate", "#ffff00"),
        (100.0, 1, "moderate", "Moderate", "#ffff00"),
        (100.5, 2, "unhealthy_sensitive", "Unhealthy for Sensitive Groups", "#ff7e00"),
        (150.5, 3, "unhealthy", "Unhealthy", "#ff0000"),
        (200.5, 4, "very_unhealthy", "Very Unhealthy", "#8f3f97"),
        (300.0, 4, "very_unhealthy", "Very Unhealthy", "#8f3f97"),
        (300.5, 5, "hazardous", "Hazardous", "#7e0023"),
    ],
)
def test_bands(spark, aqi, code, name, label, color):
    df = spark.createDataFrame([(aqi,)], "aqi double")
    r = df.select(band_code(F.col("aqi")), band_name(F.col("aqi")), band_label(F.col("aqi")),
                  band_color(F.col("aqi"))).first()
    assert tuple(r) == (code, name, label, color)


def test_mean_of_present_and_half_even_text(spark):
    df = spark.createDataFrame([(10.0, 20.0, None), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(mean_of_present(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [15.0, None]
    df = spark.createDataFrame([(162.5,), (163.5,), (162.49,)], "v double")
    assert [r[0] for r in df.select(whole_number_text(F.col("v"))).collect()] == ["162", "164", "162"]


def _series(spark, values, extra=None):
    rows = [("S", i, T(2024, 1, 1) + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, seq bigint, timestamp timestamp_ntz, aqi double")


def test_rolling_needs_full_frame_and_change_rate(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None, 8.0])
    for m in ("pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed"):
        df = df.withColumn(m, F.lit(None).cast("double"))
    cols = window_feature_columns(series_window(), present=("aqi",))
    rows = df.select("seq", *cols).orderBy("seq").collect()
    means = [r["aqi_rolling_mean_6"] for r in rows]
    assert means[:5] == [None] * 5 and means[5] == pytest.approx(3.5) and means[6] is None
    assert rows[5]["aqi_rolling_std_6"] == pytest.approx(1.870829, abs=1e-6)
    assert (rows[5]["aqi_rolling_max_6"], rows[5]["aqi_rolling_min_6"]) == (6.0, 1.0)
    assert rows[1]["aqi_lag_1"] == 1.0 and rows[0]["aqi_lag_1"] is None


def test_change_rate_carries_last_value(spark):
    df = _series(spark, [100.0, None, 150.0, 0.0, 10.0])
    for m in ("pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed"):
        df = df.withColumn(m, F.lit(None).cast("double"))
    cols = window_feature_columns(series_window(), present=("aqi",))
    got = [r["aqi_change_rate"] for r in df.select("seq", *cols).orderBy("seq").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == pytest.approx(0.5)
    assert got[3] == pytest.approx(-1.0) and got[4] is None


def test_series_do_not_leak_and_labels_drop_tail(spark):
    rows = []
    for s in ("A", "B"):
        for i in range(100):
            rows.append((s, i if s == "A" else 1000 + i, T(2024, 1, 1) + dt.timedelta(hours=i), float(i + 1),
                         1.0, 1.0, "c", "k", 1, 20.0, 50.0, 1010.0, 3.0))
    joined = spark.createDataFrame(
        rows, "station string, seq bigint, timestamp timestamp_ntz, aqi double, pm25 double, pm10 double, "
              "city string, country string, weather_seq bigint, temperature double, humidity double, "
              "pressure double, wind_speed double")
    f = features_from_joined(joined).collect()
    first_b = [r for r in f if r["station"] == "B" and r["seq"] == 1000][0]
    assert first_b["aqi_lag_1"] is None
    labelled = [r for r in f if r["target_aqi_72h"] is not None]
    assert len(labelled) == 2 * (100 - 72)


def test_join_is_bucketed_many_to_many(spark):
    air = spark.createDataFrame(
        [("S", 1, T(2024, 1, 1, 10, 29), 50.0, 1.0, 1.0, "c", "k", T(2024, 1, 1, 11)),
         ("S", 2, T(2024, 1, 1, 12, 5), 60.0, 1.0, 1.0, "c", "k", T(2024, 1, 1, 13)),
         ("S", 3, T(2024, 1, 1, 12, 10), 61.0, 1.0, 1.0, "c", "k", T(2024, 1, 1, 13)),
         ("S", 3, T(2024, 1, 1, 12, 10), 61.0, 1.0, 1.0, "c", "k", T(2024, 1, 1, 13))],
        AIR_READINGS)
    weather = spark.createDataFrame(
        [("S", 10, "2024-01-01 10:31:00", 20.0, 50.0, 1000.0, 2.0, T(2024, 1, 1, 11)),
         ("S", 11, "2024-01-01T12:01:00", 20.0, 50.0, 1000.0, 2.0, T(2024, 1, 1, 13)),
         ("S", 12, " 2024-01-01 11:59:00 ", 20.0, 50.0, 1000.0, 2.0, T(2024, 1, 1, 13)),
         ("S", 13, "2024-01-01 12:20:00", 20.0, 50.0, 1000.0, 2.0, T(2024, 1, 1, 13)),
         ("S", 14, "N/A", 20.0, 50.0, 1000.0, 2.0, T(2024, 1, 1, 13))],
        WEATHER_READINGS)
    assert join_nearest_hour(air, weather).count() == 6
    one = join_nearest_hour(air, weather, dedupe=True).collect()
    assert [(r["seq"], r["weather_seq"]) for r in one] == [(3, 13)]


def test_join_reads_each_time_text_at_most_twice(spark):
    air, weather = (spark.createDataFrame(spark.sparkContext.parallelize([], 1), s) for s in (AIR_READINGS, WEATHER_READINGS))
    for dedupe in (False, True):
        plan = join_nearest_hour(air, weather, dedupe=dedupe)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") <= 2


def _forecast(spark, rows):
    return spark.createDataFrame(
        [(1, "S", T(2024, 1, 1), a, b, c, "m", "v", cur) for a, b, c, cur in rows], FORECAST_LOG)


def test_chunked_series_match_single_partition(spark, data_dir):
    from sensorcast.operators.features import build_features
    from sensorcast.operators.readings import series_positions
    from sensorcast.sources.tables import read_table
    from tests.compare import mismatch

    root = f"{data_dir}/sf0.001"
    air, weather = read_table(spark, root, "air_readings"), read_table(spark, root, "weather_readings")
    whole = build_features(air, weather).toPandas()
    split = build_features(air, weather, rows_per_chunk=100).toPandas()
    assert mismatch(split, whole) is None
    assert mismatch(series_positions(air, rows_per_chunk=150).toPandas(),
                    series_positions(air, rows_per_chunk=None).toPandas()) is None


def test_weather_bodies_of_any_valid_json_are_kept(spark):
    """Bodies made up for the test: objects, other JSON values, and texts that are not JSON."""
    from sensorcast.sources.payloads import flatten_weather_payloads

    valid = ['{"main": {"temp": 3, "temp": 3}}', "[1, 2]", "7", '"text"', "null", ' {"wind": {"speed": "x"}} ']
    broken = ["", " ", '{"main": {"temp": 3}', '{"main": {}} {}', "{'main': {}}", "1, 2", "1], [2", "NaN", None]
    rows = [(str(i), None, 200, body) for i, body in enumerate(valid + broken)]
    payloads = spark.createDataFrame(rows, "station string, fetched_at timestamp_ntz, http_status int, body string")
    kept, rejects = flatten_weather_payloads(payloads)
    found = {int(r["station"]): r["temperature"] for r in kept.collect()}
    assert found == {0: 3.0, 1: None, 2: None, 3: None, 4: None, 5: None}
    reasons = {rows[int(r["station"])][3]: r["reason"] for r in rejects.collect()}
    assert reasons == {b: "missing body" if b is None else "invalid json" for b in broken}
