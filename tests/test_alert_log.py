import datetime as dt

from sensorcast.operators.forecasts import alert_log_view


def test_ties_go_by_level_then_message(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("S", 1, at, 1, level, "d", message, "r", "info")
            for level, message in (("MODERATE", "b"), ("UNHEALTHY", "a"), ("MODERATE", "c"), ("HAZARDOUS", "z"))]
    alerts = spark.createDataFrame(rows, "station string, run_id long, timestamp timestamp_ntz, rule_order int, level string, "
                                         "day string, message string, recommendation string, severity string")
    found = alert_log_view(alerts, 3).orderBy("position").collect()
    assert [(r["level"], r["message"]) for r in found] == [("UNHEALTHY", "a"), ("MODERATE", "c"), ("MODERATE", "b")]
