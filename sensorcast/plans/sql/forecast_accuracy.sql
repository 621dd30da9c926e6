WITH hours AS (
    SELECT *, epoch_us(timestamp) // 3600000000 AS h, epoch_us(timestamp) % 3600000000 AS rest
    FROM (SELECT DISTINCT * FROM air_readings)
), actual AS (
    SELECT station, aqi, h + (rest > 1800000000 OR (rest = 1800000000 AND h % 2 = 1))::INT AS bucket
    FROM hours
    QUALIFY row_number() OVER (PARTITION BY station, bucket ORDER BY timestamp DESC, seq DESC) = 1
), made AS (
    SELECT DISTINCT * FROM forecast_log
), forecasts AS (
    SELECT station, timestamp + INTERVAL 24 HOUR AS due, timestamp, model_used, '24h' AS horizon, predicted_aqi_24h AS predicted FROM made
    UNION ALL SELECT station, timestamp + INTERVAL 48 HOUR, timestamp, model_used, '48h', predicted_aqi_48h FROM made
    UNION ALL SELECT station, timestamp + INTERVAL 72 HOUR, timestamp, model_used, '72h', predicted_aqi_72h FROM made
), dated AS (
    SELECT *, epoch_us(due) // 3600000000 AS h, epoch_us(due) % 3600000000 AS rest FROM forecasts
)
SELECT model_used, date_trunc('month', timestamp)::DATE AS month, horizon, count(predicted) AS forecasts,
       count(predicted - aqi) AS scored, sqrt(avg((predicted - aqi) ** 2)) AS rmse, avg(abs(predicted - aqi)) AS mae,
       avg(predicted - aqi) AS bias
FROM dated d LEFT JOIN actual a ON a.station = d.station
    AND a.bucket = d.h + (d.rest > 1800000000 OR (d.rest = 1800000000 AND d.h % 2 = 1))::INT
GROUP BY ALL
