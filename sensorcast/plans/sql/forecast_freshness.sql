SELECT station, max(timestamp) AS last_forecast,
       epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(timestamp)) / 3600000000.0 AS hours_since,
       count(*) AS forecasts
FROM (SELECT DISTINCT * FROM forecast_log) GROUP BY station
